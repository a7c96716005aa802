"""Clean scraped match rows, resolve their dates and sort them chronologically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.functions.dates import resolve_match_date, season_label
from matside.functions.results import is_complete
from matside.operators.skew import index_rows
from matside.schemas import MATCH_COLUMNS


def match_date() -> Column:
    """Return the full date of a scraped row, or null if it cannot be resolved (an *undated* row)."""
    return resolve_match_date(F.col("season"), F.col("date_text"))


def filter_season(df: DataFrame, season: int) -> DataFrame:
    """Return the rows for the given season."""
    return df.filter(F.col("season") == season)


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows with a null or empty value in any scraped column."""
    return raw.filter(is_complete())


def dedup_matches(raw: DataFrame) -> DataFrame:
    """Deduplicate on all match columns, keeping the row with the lowest ``seq``."""
    return (
        raw.groupBy(*MATCH_COLUMNS)
        .agg(F.min("seq").alias("seq"))
        .select("seq", *MATCH_COLUMNS)
    )


def clean_matches(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate the rest, keeping the first occurrence.

    The two sides of a bout are distinct rows, so both are kept.
    """
    return dedup_matches(drop_incomplete(raw))


def project_matches(raw: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``match_date``, keeping undated rows."""
    return raw.select(
        *(
            match_date().alias("match_date") if name == "date_text" else name
            for name in raw.columns
        )
    )


def drop_undated(matches: DataFrame) -> DataFrame:
    """Drop rows with a null ``match_date``, which are not part of any wrestler's history."""
    return matches.filter(F.col("match_date").isNotNull())


def _chronological_order() -> list[Column]:
    return [F.asc_nulls_last("match_date"), F.asc("wrestler_id"), F.asc("seq")]


def sort_matches(matches: DataFrame) -> DataFrame:
    """Sort by date, wrestler and ``seq``, with undated rows last."""
    return matches.orderBy(*_chronological_order())


def index_matches(matches: DataFrame) -> DataFrame:
    """Add a zero-based ``row_index`` in :func:`sort_matches` order."""
    return index_rows(matches, _chronological_order(), "row_index")


def prepare_matches(raw: DataFrame) -> DataFrame:
    """Build the match table: every scraped row with its full date, season label and chronological index."""
    return index_matches(
        project_matches(raw).withColumn("season_label", season_label(F.col("season")))
    )
