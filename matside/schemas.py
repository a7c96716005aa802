"""Schemas of the tables that the library reads and writes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# One row per wrestler per bout: a bout between two listed wrestlers appears once from each side.
MATCH_SCHEMA = StructType(
    _struct_fields(
        season=_INT,
        date_text=_TEXT,
        event=_TEXT,
        weight_class=_TEXT,
        result=_TEXT,
        result_type=_TEXT,
        score=_TEXT,
        opponent=_TEXT,
        opponent_id=_LONG,
        opponent_school=_TEXT,
        wrestler=_TEXT,
        wrestler_id=_LONG,
        wrestler_school=_TEXT,
    )
)
MATCH_COLUMNS = tuple(MATCH_SCHEMA.names)

# The wrestler's school is derived from the team slug; all other columns are scraped from a page.
SCRAPED_COLUMNS = tuple(name for name in MATCH_COLUMNS if name != "wrestler_school")

# CSV header names, in the same order as MATCH_COLUMNS.
CSV_HEADER = (
    "Season",
    "Date",
    "Event",
    "Weight Class",
    "Result",
    "Result Type",
    "Score",
    "Opponent",
    "Opponent ID",
    "Opponent School",
    "Wrestler",
    "Wrestler ID",
    "Wrestler School",
)

# Columns of the feature table, in order.
FEATURE_COLUMNS = (
    "win_streak",
    "loss_streak",
    "recent_win_rate_5",
    "recent_win_rate_10",
    "recent_bonus_rate",
    "weighted_recent_performance",
    "days_since_last_match",
    "matches_this_season",
    "season_win_rate",
    "career_win_rate",
    "opponent_avg_win_rate",
    "strength_of_schedule",
    "performance_vs_strong",
    "opponent_recent_win_rate",
    "form_differential",
    "h2h_matches",
    "h2h_win_rate",
    "h2h_last_result",
    "recent_momentum",
)

INPUT_SCHEMAS = {
    "site_pages": StructType(_struct_fields(url=_TEXT, fetched_at=_TIME, html=_TEXT)),
    "page_recaptures": StructType(
        _struct_fields(
            capture_id=_LONG,
            url=_TEXT,
            fetched_at=_TIME,
            worker=_TEXT,
            http_status=_INT,
            html=_TEXT,
        )
    ),
    "crawl_requests": StructType(
        _struct_fields(team_id=_LONG, team_slug=_TEXT, season=_INT)
    ),
    "former_teams": StructType(_struct_fields(team_id=_LONG, team_slug=_TEXT)),
    "team_activity": StructType(
        _struct_fields(team_slug=_TEXT, first_season=_INT, last_season=_INT)
    ),
    "raw_matches": StructType(_struct_fields(seq=_LONG) + MATCH_SCHEMA.fields),
    "match_feed": StructType(
        _struct_fields(feed_id=_LONG, scraped_at=_TIME) + MATCH_SCHEMA.fields
    ),
    "roster_entries": StructType(
        _struct_fields(
            season=_INT,
            team_id=_LONG,
            team_slug=_TEXT,
            wrestler_id=_LONG,
            wrestler=_TEXT,
            wrestler_slug=_TEXT,
        )
    ),
    "pairings": StructType(
        _struct_fields(
            pairing_id=_LONG,
            bout_date=DateType(),
            wrestler_id=_LONG,
            wrestler=_TEXT,
            opponent_id=_LONG,
            weight_class=_TEXT,
        )
    ),
    "result_files": StructType(
        _struct_fields(file_path=_TEXT, written_at=_TIME, content=_TEXT)
    ),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, expected_schema: StructType, label: str
) -> DataFrame:
    """Select the expected columns from ``df``, or raise :class:`SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )
