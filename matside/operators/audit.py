"""Data quality checks for scraped match rows: completeness, duplicates and consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions.dates import FIRST_SEASON, LAST_SEASON
from matside.functions.results import is_complete, is_loss, is_win
from matside.functions.text import has_text, school_from_slug
from matside.operators.levels import aggregate_by_levels
from matside.operators.prepare import drop_undated, match_date
from matside.operators.skew import find_hot_keys, number_rows, salted_join, get_top_rows
from matside.operators.timeline import BusyIds
from matside.schemas import MATCH_COLUMNS
from matside.sources.scratch import checkpoint
from matside.sources.tables import single_row_df


def count_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of total rows, duplicate rows (counting every copy) and duplicate groups."""
    return (
        raw.groupBy(*MATCH_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS total_rows",
            "coalesce(sum(copies) FILTER (WHERE copies > 1), 0) AS duplicate_rows",
            "count_if(copies > 1) AS duplicate_groups",
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Return each column's data type and its row, non-null and empty-string counts, in a single pass."""
    dtypes = dict(df.dtypes)
    empty_count_sql = {
        name: f"count_if({name} = '')" if dtypes[name] == "string" else "0L"
        for name in columns
    }
    profiles = (
        f"struct('{name}' AS column_name, '{dtypes[name]}' AS data_type, count(*) AS row_count,"
        f" count({name}) AS non_null_count, {empty_count_sql[name]} AS empty_count)"
        for name in columns
    )
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        F.inline("profiles")
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``(column_name, value)`` rows, casting values to strings."""
    string_values = df.select(*(F.col(name).cast("string") for name in columns))
    return string_values.unpivot([], list(columns), "column_name", "value")


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count each non-null value per column. ``place`` ranks a column's values by descending frequency, then by value."""
    counts = (
        unpivot_columns(df, columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    ranked = number_rows(
        checkpoint(counts), ["column_name"], [F.desc("frequency"), "value"], "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def ingest_counts(rosters: DataFrame, matches: DataFrame) -> DataFrame:
    """Count roster rows and match rows per school and season, per season and overall."""
    roster_sizes = rosters.groupBy("season", "team_slug").agg(
        F.expr("count(*) AS roster_rows")
    )
    match_counts = matches.groupBy("season", F.expr("wrestler_school AS school")).agg(
        F.expr("count(*) AS match_rows")
    )
    # A rollup over empty input has no grand total, so always include a placeholder row.
    placeholder = single_row_df(rosters.sparkSession)
    counts = roster_sizes.withColumn("school", school_from_slug(F.col("team_slug")))
    for df in (match_counts, placeholder):
        counts = counts.unionByName(df, allowMissingColumns=True)
    return aggregate_by_levels(
        counts,
        {"team_season": ["season", "school"], "season": ["season"], "all": []},
        F.expr("coalesce(sum(roster_rows), 0) AS roster_rows"),
        F.expr("coalesce(sum(match_rows), 0) AS match_rows"),
    ).filter("level = 'all' OR season IS NOT NULL")


def check_rules(
    raw: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON
) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules that each row violates. It is empty for valid rows."""
    # Join on the unique seq rather than the match columns, so a large duplicate group cannot skew the join.
    first_occurrences = (
        raw.groupBy(*MATCH_COLUMNS)
        .agg(F.min("seq").alias("seq"))
        .selectExpr("seq", "true AS is_first")
    )
    rules = {
        "incomplete": ~is_complete(),
        "bad_date": match_date().isNull(),
        "season_out_of_range": ~F.col("season").between(first_season, last_season),
        "self_bout": F.col("opponent_id") == F.col("wrestler_id"),
        "repeat": F.col("is_first").isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return raw.join(first_occurrences, "seq", "left").select(
        *raw.columns, violations.alias("broken_rules")
    )


def reconcile_mirror_rows(matches: DataFrame) -> DataFrame:
    """Reconcile the rows that two opponents report against each other on each match date.

    ``status`` is the first that applies of ``unlisted`` (one wrestler has no rows of their own at all), ``one_sided``,
    ``count_differs``, ``conflict`` (one wrestler's wins do not match the other's losses) and ``agree``.
    """
    is_low_id = F.col("wrestler_id") < F.col("opponent_id")
    low_won = F.when(is_low_id, is_win()).otherwise(is_loss())
    high_won = F.when(is_low_id, is_loss()).otherwise(is_win())
    sign = F.when(is_low_id, 1).otherwise(-1)
    matchups = (
        drop_undated(matches)
        .filter("wrestler_id != opponent_id")
        .groupBy(
            "match_date",
            F.least("wrestler_id", "opponent_id").alias("low_id"),
            F.greatest("wrestler_id", "opponent_id").alias("high_id"),
        )
        .agg(
            F.count_if(is_low_id).alias("low_rows"),
            F.count_if(~is_low_id).alias("high_rows"),
            F.sum(sign * low_won.cast("int")).alias("disputed_low_wins"),
            F.sum(sign * high_won.cast("int")).alias("disputed_high_wins"),
        )
        # A wrestler with rows in this group is known to be listed, so only one id needs a lookup.
        .withColumn("wrestler_id", F.expr("if(low_rows = 0, low_id, high_id)"))
    )
    listed_ids = matches.selectExpr("wrestler_id", "true AS listed").distinct()
    status_sql = """CASE WHEN listed IS NULL THEN 'unlisted'
                     WHEN low_rows = 0 OR high_rows = 0 THEN 'one_sided'
                     WHEN low_rows != high_rows THEN 'count_differs'
                     WHEN disputed_low_wins != 0 OR disputed_high_wins != 0 THEN 'conflict'
                     ELSE 'agree' END AS status"""
    matchup_keys = ["match_date", "low_id", "high_id"]
    joined = salted_join(
        matchups,
        listed_ids,
        ["wrestler_id"],
        "left",
        spread_by=matchup_keys,
        hot=BusyIds.of(matches).either,
    )
    return joined.selectExpr(*matchup_keys, "low_rows", "high_rows", status_sql)


def map_school_spellings(matches: DataFrame) -> DataFrame:
    """Map each spelling of an opponent's school to the school named in that opponent's own rows.

    Rows are joined on wrestler id and season, never on the school name. A wrestler with several schools in a season
    is ignored for that season. ``is_best`` marks the school with the most ``mentions`` for each spelling.
    """
    known_schools = (
        matches.groupBy(F.col("wrestler_id").alias("opponent_id"), "season")
        .agg(
            F.min("wrestler_school").alias("school"),
            F.max("wrestler_school").alias("other_school"),
        )
        .filter("school = other_school")
    )
    join_keys = ["opponent_id", "season"]
    spellings = (
        matches.filter(has_text(F.col("opponent_school")))
        .groupBy(*join_keys, F.col("opponent_school").alias("spelling"))
        .agg(F.count("*").alias("mentions"))
    )
    joined = salted_join(
        spellings,
        known_schools,
        join_keys,
        spread_by=["spelling"],
        hot=find_hot_keys(matches, *join_keys),
    )
    pairs = checkpoint(
        joined.groupBy("spelling", "school").agg(F.sum("mentions").alias("mentions"))
    )
    best_pairs = get_top_rows(
        pairs, ["spelling"], [F.desc("mentions"), "school"], 1, "place"
    ).drop("mentions")
    return pairs.join(best_pairs, ["spelling", "school"], "left").selectExpr(
        *pairs.columns, "place IS NOT NULL AS is_best"
    )
