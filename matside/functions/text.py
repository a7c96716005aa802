"""Clean and normalise wrestler and school names scraped from result pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property; Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Patterns for ranks and annotations in scraped names, such as "#3 Ash, Ann" and "#12 Lake State (10-2)".
RANKED_NAME_PATTERN = r"(?Us)^#\d+\s+[^,]+,."
LEADING_RANK_PATTERN = r"(?U)^#\d+\s*"
SCHOOL_ANNOTATION_PATTERN = r"(?U)\([^)\n]*\)|#\d+\s*"


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def normalize_opponent_name(text: Column) -> Column:
    """Remove a leading rank and convert ``Last, First`` to ``First Last``, splitting on the first comma."""
    name = F.regexp_replace(text, LEADING_RANK_PATTERN, "")
    name_parts = F.split(name, ",", 2)
    reordered_name = F.concat(
        strip_text(F.get(name_parts, 1)), F.lit(" "), strip_text(F.get(name_parts, 0))
    )
    return F.coalesce(reordered_name, name)


def normalize_roster_name(text: Column) -> Column:
    """Convert ``#3 Ash, Ann`` to ``Ann Ash``. Names missing the rank or the comma are unchanged."""
    return F.when(
        text.rlike(RANKED_NAME_PATTERN), normalize_opponent_name(text)
    ).otherwise(text)


def clean_school(text: Column) -> Column:
    """Remove ranks and parenthesised annotations: ``#12 Lake State (10-2)`` becomes ``Lake State``."""
    return strip_text(F.regexp_replace(text, SCHOOL_ANNOTATION_PATTERN, ""))


def school_from_slug(slug: Column) -> Column:
    """Title-case a team slug: ``lake-a&m`` becomes ``Lake A&M``.

    ``initcap`` treats only spaces as word boundaries, so the text is first split where a letter follows a non-letter.
    """
    words = F.split(F.translate(slug, "-", " "), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
