"""Column expressions for seasons and match dates. A season is identified by the year in which it ends."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default season range for a full build, and the month in which a season starts.
FIRST_SEASON = 2014
LAST_SEASON = 2026
SEASON_START_MONTH = 8

# Matches month/day strings valid in every year: days 1-28, days 29-30 outside February, and day 31 where it exists.
_MONTH_DAY_PATTERN = r"^(?:(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1[0-9]|2[0-8])|(?:0?[13-9]|1[0-2])/(?:29|30)|(?:0?[13578]|1[02])/31)\z"


def parse_season(text: Column) -> Column:
    """Parse exactly four ASCII digits as an int; return null otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.try_cast("int"))


def season_from_heading(heading: Column) -> Column:
    """Extract the leading season from a trimmed heading such as ``2024 Season``; return null if absent."""
    return parse_season(F.substring_index(heading, " ", 1))


def resolve_match_date(
    season: Column, month_day: Column, start_month: int = SEASON_START_MONTH
) -> Column:
    """Convert a season and ``month/day`` string to a date. Months from ``start_month`` on use the previous year.

    Return null if the string is malformed, the date does not exist, or the season does not
    have four digits.
    """
    month, day = (
        F.substring_index(month_day, "/", index).try_cast("int") for index in (1, -1)
    )
    year = season - (month >= start_month).cast("int")
    regular_date = F.when(
        month_day.rlike(_MONTH_DAY_PATTERN), F.make_date(year, month, day)
    )
    leap_day = F.concat(
        (season - int(start_month <= 2)).cast("string"), F.lit("-02-29")
    ).try_cast("date")
    return F.when(
        season.between(1000, 9999),
        regular_date.when(month_day.isin("2/29", "02/29"), leap_day),
    )


def season_from_date(date_col: Column, start_month: int = SEASON_START_MONTH) -> Column:
    """Return the season that contains a date."""
    return F.year(date_col) + (F.month(date_col) >= start_month).cast("int")


def season_label(season: Column) -> Column:
    """Format a season as its start and end years: 2024 becomes ``2023/2024``."""
    return F.concat(
        (season.cast("long") - 1).cast("string"), F.lit("/"), season.cast("string")
    )
