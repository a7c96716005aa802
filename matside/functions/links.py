"""Parse ids, seasons and slugs from the results site's URLs and links."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a bigint.
ID_DIGITS = "[0-9]{1,18}"

# URL paths for the three page types, as format strings and regex patterns.
RANKINGS_PATH = "/d1/rankings/dual"
ROSTER_PATH = "/season/%s/team/%s/%s/profile"
PROFILE_PATH = "/wrestler/%s/%s/profile"
ROSTER_PATTERN = "^" + ROSTER_PATH % ("([0-9]{4})", f"({ID_DIGITS})", "([^/]+)") + r"\z"
PROFILE_PATTERN = "^" + PROFILE_PATH % (f"({ID_DIGITS})", "([^/]+)") + r"\z"


class LinkKeys(NamedTuple):
    """The id and slug parsed from a link; each is null if missing."""

    id: Column
    slug: Column


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null otherwise."""
    return F.when(text.rlike(rf"^{ID_DIGITS}\z"), text.try_cast("long"))


def url_path(url: Column) -> Column:
    """Extract the path component of a URL. Unlike ``parse_url``, this accepts unescaped text."""
    return F.regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )


def parse_team_link(href: Column) -> LinkKeys:
    """Parse the id and slug from ``/team/ID/SLUG/...``."""
    segments = F.split(href, "/")
    return LinkKeys(parse_id(F.get(segments, 2)), F.get(segments, 3))


def parse_wrestler_link(href: Column) -> LinkKeys:
    """Parse the id and slug from ``/wrestler/ID/SLUG/...`` or a past season's ``/season/YEAR/wrestler/ID/SLUG/...``."""
    segments = F.split(F.btrim(href, F.lit("/")), "/")
    id_index = F.when(F.array_contains(segments, "season"), 3).otherwise(1)
    return LinkKeys(parse_id(F.get(segments, id_index)), F.get(segments, id_index + 1))
