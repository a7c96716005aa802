"""Streaming jobs that keep aggregates up to date as late and corrected results arrive.

A correction can apply to a result of any age, so the jobs use the stored archive as their state: each batch is
merged into it, and the aggregates are then updated incrementally from the changes. Both steps are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matside.functions.results import is_bonus, is_loss, is_win
from matside.operators.assemble import WRESTLER_SEASON_KEYS
from matside.operators.merge import MERGED_ORDER, rows_of_bouts
from matside.operators.metrics import compute_current_form, compute_season_form
from matside.operators.prepare import drop_undated, project_matches
from matside.operators.skew import salted_join
from matside.plans.refresh import MatchArchive
from matside.sources.keyed_table import KeyedTable
from matside.sources.scratch import materialize
from matside.streaming.runner import for_each_batch

_WEEKLY_KEY_COLUMNS = ["week_start", "wrestler_school"]
_WEEKLY_COUNT_COLUMNS = ("matches", "wins", "losses", "bonus_wins")


def get_form_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`track_form`."""
    return KeyedTable(spark, f"{output}/form", ["wrestler_id"])


def track_form(
    feed: DataFrame, output: str, raw: DataFrame | None = None
) -> DataStreamWriter:
    """Maintain each wrestler's record, recent form and streaks, bootstrapping from the scraped rows in ``raw``.

    The job also maintains a summary per wrestler and season. Each batch reads only the archive seasons it
    changed, recomputes the affected wrestlers' summaries, and upserts their form from those summaries.
    """
    spark = feed.sparkSession
    archive = MatchArchive(spark, output)
    form_table = get_form_table(spark, output)
    season_table = KeyedTable(spark, f"{output}/season_form", WRESTLER_SEASON_KEYS)
    archive.load(raw)
    if season_table.version == 0:
        season_table.overwrite(
            compute_season_form(project_matches(archive.rows.read()), MERGED_ORDER),
            archive.rows.version,
        )
    if form_table.version == 0:
        form_table.overwrite(
            compute_current_form(season_table.read()), season_table.version
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        archive.merge_feed(batch_df)
        if (processed_version := season_table.source_version) < (
            latest_version := archive.rows.version
        ):
            changed_keys_df = (
                archive.rows.changed_keys(processed_version)
                .select(*WRESTLER_SEASON_KEYS)
                .distinct()
            )
            matches_df = archive.seasons_of(changed_keys_df)
            matches_df = salted_join(
                matches_df,
                changed_keys_df,
                WRESTLER_SEASON_KEYS,
                "left_semi",
                spread_by=MERGED_ORDER,
            )
            matches_df = project_matches(matches_df).select(
                *WRESTLER_SEASON_KEYS,
                "match_date",
                *MERGED_ORDER,
                "result",
                "result_type",
            )
            season_table.upsert(
                compute_season_form(
                    materialize(matches_df, "changed-seasons"), MERGED_ORDER
                ),
                source_version=latest_version,
            )
        if (processed_version := form_table.source_version) < (
            latest_version := season_table.version
        ):
            careers_df = season_table.read().join(
                season_table.changed_keys(processed_version), "wrestler_id", "left_semi"
            )
            form_table.upsert(
                compute_current_form(careers_df), source_version=latest_version
            )

    return for_each_batch(feed, process_batch)


def _get_weekly_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/weeks", _WEEKLY_KEY_COLUMNS)


def _compute_weekly_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute count deltas per week and school. Rows with a ``sign`` of -1 are subtracted."""
    conditions = (F.lit(True), is_win(), is_loss(), is_win() & is_bonus())
    delta_exprs = (
        F.sum(F.col("sign") * condition.cast("int")).alias(name)
        for name, condition in zip(_WEEKLY_COUNT_COLUMNS, conditions)
    )
    matches_df = drop_undated(project_matches(signed_df)).withColumn(
        "week_start", F.trunc("match_date", "week")
    )
    return matches_df.groupBy(*_WEEKLY_KEY_COLUMNS).agg(*delta_exprs)


def tally_weeks(feed: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each school's result counts by bout week (Monday to Sunday). A correction retracts the earlier row."""
    archive = MatchArchive(feed.sparkSession, output)
    weekly_table = _get_weekly_table(feed.sparkSession, output)
    archive.load()
    weekly_table.create(
        _compute_weekly_deltas(archive.rows.read().withColumn("sign", F.lit(1))).schema,
        archive.rows.version,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        archive.merge_feed(batch_df)
        if (processed_version := weekly_table.source_version) < (
            latest_version := archive.rows.version
        ):
            changed_keys_df = archive.rows.changed_keys(processed_version)
            old_df = rows_of_bouts(
                archive.seasons_of(changed_keys_df, processed_version),
                changed_keys_df,
                archive.rows.hot_keys(),
            )
            new_df = archive.rows.changed_rows(processed_version)
            deltas_df = _compute_weekly_deltas(
                old_df.withColumn("sign", F.lit(-1)).unionByName(
                    new_df.withColumn("sign", F.lit(1))
                )
            )
            stored_df = weekly_table.read().select(
                *_WEEKLY_KEY_COLUMNS, F.struct(*_WEEKLY_COUNT_COLUMNS).alias("stored")
            )
            total_exprs = (
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in _WEEKLY_COUNT_COLUMNS
            )
            weekly_table.upsert(
                deltas_df.join(stored_df, _WEEKLY_KEY_COLUMNS, "left").selectExpr(
                    *_WEEKLY_KEY_COLUMNS, *total_exprs
                ),
                source_version=latest_version,
            )

    return for_each_batch(feed, process_batch)


def read_weekly_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts maintained by :func:`tally_weeks`, excluding rows left with no matches after corrections."""
    return _get_weekly_table(spark, output).read().filter("matches > 0")
