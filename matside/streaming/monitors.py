"""Streaming jobs that monitor a running scrape: volumes, fetch sessions, result mismatches and notable wins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from matside.functions.results import (
    ELITE_RATE,
    LOSS,
    STRONG_RATE,
    WIN,
    is_complete,
    is_win,
)
from matside.operators.merge import is_good_capture
from matside.operators.prepare import drop_undated, match_date, project_matches
from matside.operators.skew import salted_join
from matside.sources.keyed_table import KeyedTable
from matside.sources.scratch import materialize
from matside.streaming.runner import (
    append_batch,
    deduplicate_stream,
    for_each_batch,
    read_append_table,
)

HTTP_UNAUTHORIZED = 401

_PAIRS_SCHEMA = "low_feed_id bigint, high_feed_id bigint, match_date date, low_id bigint, high_id bigint, results_agree boolean"
_ALERTS_SCHEMA = (
    "feed_id bigint, match_date date, wrestler_id bigint, opponent_id bigint,"
    " opponent_matches bigint, opponent_win_rate double, is_major boolean"
)


def get_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`count_deliveries`."""
    return KeyedTable(spark, f"{output}/counts", ["scrape_day", "season"])


def count_deliveries(feed: DataFrame, output: str) -> DataStreamWriter:
    """Count the distinct messages per scrape day and season, and how many are incomplete or undated."""
    messages_df = feed.select(
        "feed_id",
        F.col("scraped_at").cast("date").alias("scrape_day"),
        "season",
        (~is_complete()).alias("incomplete"),
        match_date().isNull().alias("undated"),
    )
    counts_df = (
        deduplicate_stream(messages_df, "feed_id")
        .groupBy("scrape_day", "season")
        .agg(
            F.count("*").alias("match_rows"),
            F.count_if("incomplete").alias("incomplete_rows"),
            F.count_if("undated").alias("undated_rows"),
        )
    )
    table = get_counts_table(feed.sparkSession, output)
    table.create(counts_df.schema)
    return counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def get_sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`track_sessions`."""
    return KeyedTable(spark, f"{output}/sessions", ["worker", "session_start"])


def _sessionize_captures(captures: DataFrame, gap: str) -> DataFrame:
    fetched_at = F.col("fetched_at")
    return (
        captures.withColumn("failed", ~is_good_capture())
        .groupBy("worker", F.session_window(fetched_at, gap))
        .agg(
            F.min(fetched_at).alias("session_start"),
            F.max(fetched_at).alias("session_end"),
            F.count("*").alias("fetches"),
            F.count_if("failed").alias("failures"),
            F.min(F.when(F.col("http_status") == HTTP_UNAUTHORIZED, fetched_at)).alias(
                "first_sign_out"
            ),
        )
        .drop("session_window")
    )


def _group_overlapping_sessions(
    new_df: DataFrame, stored_df: DataFrame, gap: str
) -> DataFrame:
    """Return new sessions and the stored sessions within ``gap`` of them. Sessions to merge share a ``session_no``."""
    gap_interval = F.expr(f"INTERVAL '{gap}'")
    bounds = (
        F.min("session_start") - gap_interval,
        F.max("session_end") + gap_interval,
    )
    lower_bound, upper_bound = (new_df.select(bound).scalar() for bound in bounds)
    candidates_df = stored_df.filter(
        (F.col("session_end") >= lower_bound) & (F.col("session_start") <= upper_bound)
    )
    sessions_df = new_df.withColumn("fresh", F.lit(True)).unionByName(
        candidates_df.withColumn("fresh", F.lit(False))
    )
    worker_window = Window.partitionBy("worker").orderBy("session_start", "fresh")
    max_previous_end = F.max("session_end").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens", F.col("session_start") > max_previous_end + gap_interval
        )
        .withColumn("session_no", F.count_if("opens").over(worker_window))
        .withColumn(
            "touched",
            F.bool_or("fresh").over(Window.partitionBy("worker", "session_no")),
        )
        .filter("touched")
    )


def track_sessions(
    captures: DataFrame, output: str, gap: str = "30 minutes"
) -> DataStreamWriter:
    """Sessionize each worker's fetches, ending a session after more than ``gap`` of inactivity.

    The sessions table serves as the state. A batch rewrites only the sessions it extends or merges, however late its
    data arrives, and an already committed batch is skipped on retry. A worker has at most one session per ``gap``
    interval, regardless of how many pages it fetches.
    """
    get_sessions_table(captures.sparkSession, output).create(
        _sessionize_captures(captures, gap).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_sessions_table(batch_df.sparkSession, output)
        if table.source_version > batch_id:
            return
        new_df = materialize(_sessionize_captures(batch_df, gap), "fresh-sessions")
        partial_sessions_df = materialize(
            _group_overlapping_sessions(new_df, table.read(), gap), "session-pieces"
        )
        merged_df = partial_sessions_df.groupBy("worker", "session_no").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("fetches").alias("fetches"),
            F.sum("failures").alias("failures"),
            F.min("first_sign_out").alias("first_sign_out"),
        )
        table.upsert(
            merged_df, replacing=partial_sessions_df, source_version=batch_id + 1
        )

    return for_each_batch(captures, upsert_batch, cache=False)


def pair_mirror_rows(
    feed: DataFrame, output: str, max_hours_apart: int = 48, spread: int = 3
) -> DataStreamWriter:
    """Append each pair of messages that report the same match from opposite sides to ``output/pairs``.

    ``results_agree`` is true for a win paired with a loss, or when both sides report the same other result code. The
    join key includes a time bucket of twice ``max_hours_apart``. To mitigate skew, each side is salted into ``spread``
    buckets and replicated across the other side's salts. This distributes a hot key over several tasks at the cost of
    ``spread`` times the state.
    """
    messages_df = drop_undated(project_matches(feed))

    def build_join_side(
        side: str, other_side: str, condition: str, tolerance_hours: int
    ) -> DataFrame:
        side_df = messages_df.filter(condition).selectExpr(
            "match_date",
            f"wrestler_id AS {side}_id",
            f"opponent_id AS {other_side}_id",
            f"feed_id AS {side}_feed_id",
            f"scraped_at AS {side}_scraped_at",
            f"nullif(result, '') AS {side}_result",
        )
        hour = F.expr(
            f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', {side}_scraped_at)"
        )
        bucket_bounds = (
            F.floor((hour + offset) / max(2 * max_hours_apart, 1))
            for offset in (-tolerance_hours, tolerance_hours)
        )
        return (
            deduplicate_stream(side_df, f"{side}_feed_id")
            .withColumn("period", F.explode(F.sequence(*bucket_bounds)))
            .withColumn(f"{side}_piece", F.pmod(F.hash(f"{side}_feed_id"), spread))
            .withColumn(f"{other_side}_piece", F.explode(F.lit(list(range(spread)))))
        )

    low_df = build_join_side(
        "low", "high", "wrestler_id < opponent_id", tolerance_hours=0
    )
    high_df = build_join_side(
        "high", "low", "wrestler_id > opponent_id", tolerance_hours=max_hours_apart
    )
    inverted_result = f"CASE high_result WHEN '{WIN}' THEN '{LOSS}' WHEN '{LOSS}' THEN '{WIN}' ELSE high_result END"
    pairs_df = (
        low_df.join(
            high_df,
            ["match_date", "low_id", "high_id", "period", "low_piece", "high_piece"],
        )
        .filter(
            f"abs(low_scraped_at - high_scraped_at) <= INTERVAL {max_hours_apart} HOURS"
        )
        .withColumn(
            "results_agree", F.expr(f"coalesce(low_result = {inverted_result}, false)")
        )
        .select(*StructType.fromDDL(_PAIRS_SCHEMA).names)
    )
    return pairs_df.writeStream.format("parquet").option("path", f"{output}/pairs")


def read_mirror_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the pairs written by :func:`pair_mirror_rows`."""
    return read_append_table(
        spark, f"{output}/pairs", StructType.fromDDL(_PAIRS_SCHEMA)
    )


def _build_strong_record_intervals(matches_df: DataFrame) -> DataFrame:
    """Return the date intervals in which a wrestler's cumulative win rate is at least ``STRONG_RATE``.

    Each runs from ``since`` (exclusive) to ``until`` (inclusive), the wrestler's next match date or null if none.
    """
    wrestler_window = Window.partitionBy("wrestler_id").orderBy("match_date")
    daily_totals_df = (
        drop_undated(matches_df)
        .groupBy("wrestler_id", "match_date")
        .agg(F.count("*").alias("bouts"), F.count_if(is_win()).alias("wins"))
    )
    cumulative_bouts = F.sum("bouts").over(wrestler_window)
    return daily_totals_df.select(
        F.col("wrestler_id").alias("opponent_id"),
        F.col("match_date").alias("since"),
        F.lead("match_date").over(wrestler_window).alias("until"),
        cumulative_bouts.alias("opponent_matches"),
        (F.sum("wins").over(wrestler_window) / cumulative_bouts).alias(
            "opponent_win_rate"
        ),
    ).filter(F.col("opponent_win_rate") >= STRONG_RATE)


def alert_strong_wins(feed: DataFrame, output: str, raw: DataFrame) -> DataStreamWriter:
    """Append to ``output/alerts`` each message reporting a win over an opponent who was strong as of the match date.

    Opponent win rates are computed from the scraped rows in ``raw`` once, when the job first starts.
    """
    intervals_table = KeyedTable(
        feed.sparkSession, f"{output}/strong_spells", ["opponent_id"]
    )
    if intervals_table.version == 0:
        intervals_table.overwrite(_build_strong_record_intervals(project_matches(raw)))
    intervals_df = intervals_table.read()

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            salted_join(batch_df, intervals_df, ["opponent_id"], spread_by=["feed_id"])
            .filter("since < match_date AND (until IS NULL OR match_date <= until)")
            .withColumn("is_major", F.col("opponent_win_rate") >= ELITE_RATE)
        )
        append_batch(
            alerts_df.select(*StructType.fromDDL(_ALERTS_SCHEMA).names),
            f"{output}/alerts",
            batch_id,
        )

    wins_df = (
        drop_undated(project_matches(feed))
        .filter(is_win())
        .select("feed_id", "match_date", "wrestler_id", "opponent_id")
    )
    return for_each_batch(deduplicate_stream(wins_df, "feed_id"), write_alerts)


def read_strong_win_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by :func:`alert_strong_wins`."""
    return read_append_table(
        spark, f"{output}/alerts", StructType.fromDDL(_ALERTS_SCHEMA)
    )
