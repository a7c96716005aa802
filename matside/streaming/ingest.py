"""Streaming jobs that ingest match rows from the feed, refetched pages and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from matside.functions.results import is_complete, is_win
from matside.operators.extract import extract_matches
from matside.operators.merge import newest_captures
from matside.operators.prepare import match_date
from matside.schemas import MATCH_SCHEMA, MATCH_COLUMNS
from matside.session import run_together
from matside.sources.csv_import import validate_records, uris_to_file_paths
from matside.sources.keyed_table import KeyedTable
from matside.sources.pages import parse_pages, classify_pages
from matside.sources.scratch import materialize
from matside.sources.tables import empty_df, ensure_min_parallelism
from matside.streaming.runner import (
    append_batch,
    deduplicate_stream,
    for_each_batch,
    read_append_table,
    get_batch_file_uris,
)


def ingest_matches(feed: DataFrame, output: str) -> DataStreamWriter:
    """Deduplicate the feed and append complete rows with a valid date to ``output/matches``.

    Invalid rows go to ``output/quarantine`` with a reason. The state store holds one digest per distinct row.
    """
    reject_reason = F.when(~is_complete(), "incomplete").when(
        F.isnull("match_date"), "bad_date"
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*MATCH_COLUMNS)), 256))
    deduplicated_df = (
        deduplicate_stream(
            feed.select(*MATCH_COLUMNS, digest.alias("digest")), "digest"
        )
        .select(*MATCH_COLUMNS, match_date().alias("match_date"))
        .withColumn("reason", reject_reason)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter("reason IS NULL").drop("reason"),
            f"{output}/matches",
            batch_id,
        )
        append_batch(
            batch_df.filter("reason IS NOT NULL"), f"{output}/quarantine", batch_id
        )

    return for_each_batch(deduplicated_df, write_batch)


def read_ingested_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches written by :func:`ingest_matches`."""
    return read_append_table(
        spark,
        f"{output}/matches",
        StructType(list(MATCH_SCHEMA)).add("match_date", "date"),
    )


def _get_bout_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the bouts table. Each page also has a marker row (null ``position``) to track captures with no bouts."""
    return KeyedTable(spark, f"{output}/bouts", ["url"])


def _parse_capture_bouts(captures: DataFrame) -> DataFrame:
    bouts_df = extract_matches(parse_pages(captures), keep=["capture_id"])
    return bouts_df.unionByName(
        captures.select("url", "capture_id", "fetched_at"), allowMissingColumns=True
    )


def extract_bouts(captures: DataFrame, output: str) -> DataStreamWriter:
    """Upsert bouts from each profile's latest valid capture into ``output/bouts``. Stale captures are never parsed."""
    _get_bout_table(captures.sparkSession, output).create(
        _parse_capture_bouts(empty_df(captures.sparkSession, captures.schema)).schema
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = _get_bout_table(batch_df.sparkSession, output)
        stored_df = (
            table.read()
            .filter("position IS NULL")
            .selectExpr("url", "struct(fetched_at, capture_id) AS stored")
        )
        latest_df = newest_captures(batch_df).join(stored_df, "url", "left")
        updates_df = latest_df.filter(
            "stored IS NULL OR stored < struct(fetched_at, capture_id)"
        )
        updates_df = materialize(updates_df.drop("stored"), "newer-captures")
        table.upsert(_parse_capture_bouts(ensure_min_parallelism(updates_df, "url")))

    profiles_df = (
        classify_pages(captures).filter("kind = 'profile'").select(*captures.columns)
    )
    return for_each_batch(profiles_df, upsert_batch, cache=False)


def read_extracted_bouts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bouts written by :func:`extract_bouts`."""
    return (
        _get_bout_table(spark, output)
        .read()
        .filter("position IS NOT NULL")
        .drop("fetched_at")
    )


def load_result_files(records: DataFrame, output: str, folder: str) -> DataStreamWriter:
    """Append valid records from new CSV files to ``output/matches``, partitioned by season, and quarantine the rest.

    ``records`` is the stream that :func:`~matside.sources.csv_import.scan_lines` reads from ``folder``, which delivers
    each file once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result = validate_records(
            batch_df,
            uris_to_file_paths(
                get_batch_file_uris(batch_df.sparkSession, output, batch_id), folder
            ),
        )
        run_together(
            batch_df.sparkSession,
            lambda: append_batch(
                result.matches, f"{output}/matches", batch_id, "season"
            ),
            lambda: append_batch(result.rejects, f"{output}/quarantine", batch_id),
        )

    return for_each_batch(records, write_batch, cache=False)


def read_season_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return per-season totals for the matches loaded so far by :func:`load_result_files`."""
    matches_df = read_append_table(
        spark,
        f"{output}/matches",
        StructType(list(MATCH_SCHEMA)).add("file_path", "string"),
    )
    return matches_df.groupBy("season").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("match_rows"),
        F.count_distinct("wrestler_id").alias("wrestlers"),
        F.count_if(is_win()).alias("wins"),
    )
