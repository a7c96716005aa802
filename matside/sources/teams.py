"""Default NCAA Division I team reference data, for builds that do not supply their own."""

from pyspark.sql import DataFrame, SparkSession

from matside.schemas import INPUT_SCHEMAS

# Programs that left Division I between 2014 and 2026: site id and slug.
FORMER_TEAMS = (
    (9, "boston-u"),
    (8, "boise-state"),
    (25, "eastern-michigan"),
    (58, "old-dominion"),
    (829, "fresno-state"),
)

# Programs that joined or left in those years: slug, first and last season.
TEAM_ACTIVITY = (
    ("little-rock", 2020, 2026),
    ("liu", 2020, 2026),
    ("presbyterian", 2020, 2026),
    ("cal-baptist", 2023, 2026),
    ("morgan-state", 2024, 2026),
    ("bellarmine", 2025, 2026),
    ("boston-u", 2014, 2014),
    ("boise-state", 2014, 2017),
    ("eastern-michigan", 2014, 2018),
    ("old-dominion", 2014, 2020),
    ("fresno-state", 2018, 2021),
)


def former_teams(spark: SparkSession) -> DataFrame:
    """Return ``FORMER_TEAMS`` as a DataFrame with the ``former_teams`` schema."""
    return spark.createDataFrame(FORMER_TEAMS, INPUT_SCHEMAS["former_teams"])


def team_activity(spark: SparkSession) -> DataFrame:
    """Return ``TEAM_ACTIVITY`` as a DataFrame with the ``team_activity`` schema."""
    return spark.createDataFrame(TEAM_ACTIVITY, INPUT_SCHEMAS["team_activity"])
