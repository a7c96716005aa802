"""Queries that replay a stored log through a streaming job, with restarts, and return the job's final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.queries.archive import read_raw
from matside.sources import files
from matside.sources.csv_import import scan_lines
from matside.sources.landing import land_files
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import read_table, ensure_min_parallelism
from matside.streaming import ingest, monitors, runner, tallies


def _replay_stream(
    spark: SparkSession, data_dir: str, table_name: str, job: runner.StreamingJob
) -> str:
    output_dir = new_scratch_path(spark, "stream")
    runner.replay(job, read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def stream_ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the match feed, dropping duplicate, incomplete and undated rows."""
    return ingest.read_ingested_matches(
        spark, _replay_stream(spark, data_dir, "match_feed", ingest.ingest_matches)
    )


def stream_extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bouts from the latest successful capture of each profile page."""
    return ingest.read_extracted_bouts(
        spark, _replay_stream(spark, data_dir, "page_recaptures", ingest.extract_bouts)
    )


def stream_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season totals from CSV files delivered to a watched directory in ``written_at`` order."""
    output_dir = new_scratch_path(spark, "stream")
    result_files = read_table(spark, data_dir, "result_files")
    delivery_no, _ = runner.assign_delivery_numbers(
        result_files, F.unix_seconds(F.col("written_at").cast("timestamp"))
    )
    land_files(
        ensure_min_parallelism(result_files, "file_path"),
        f"{output_dir}/staged",
        delivery=delivery_no,
    )
    files.make_folder(spark, f"{output_dir}/inbox")
    records = scan_lines(
        spark, runner.create_rate_limited_reader(spark), f"{output_dir}/inbox"
    )
    runner.run_staged_deliveries(
        partial(ingest.load_result_files, folder=f"{output_dir}/inbox"),
        records,
        output_dir,
    )
    return ingest.read_season_totals(spark, output_dir)


def stream_wrestler_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wrestler's current form, initialized from the archive and updated from the feed."""
    job = partial(tallies.track_form, raw=read_raw(spark, data_dir))
    return tallies.get_form_table(
        spark, _replay_stream(spark, data_dir, "match_feed", job)
    ).read()


def stream_weekly_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by school and week, with corrections applied."""
    return tallies.read_weekly_results(
        spark, _replay_stream(spark, data_dir, "match_feed", tallies.tally_weeks)
    )


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete and undated feed rows per scrape day and season."""
    return monitors.get_counts_table(
        spark, _replay_stream(spark, data_dir, "match_feed", monitors.count_deliveries)
    ).read()


def stream_mirror_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both wrestlers' rows for each bout and flag whether their results agree."""
    return monitors.read_mirror_pairs(
        spark, _replay_stream(spark, data_dir, "match_feed", monitors.pair_mirror_rows)
    )


def stream_strong_win_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each reported win over a strong opponent."""
    job = partial(monitors.alert_strong_wins, raw=read_raw(spark, data_dir))
    return monitors.read_strong_win_alerts(
        spark, _replay_stream(spark, data_dir, "match_feed", job)
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each worker's fetches, reporting the failure count and first sign-out per session."""
    return monitors.get_sessions_table(
        spark,
        _replay_stream(spark, data_dir, "page_recaptures", monitors.track_sessions),
    ).read()
