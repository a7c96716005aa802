"""Queries that export match rows as CSV, import them again and combine sources."""

from pyspark.sql import DataFrame, SparkSession

from matside.functions.dates import LAST_SEASON
from matside.operators import assemble
from matside.operators.merge import MERGED_ORDER
from matside.plans import analysis, build
from matside.queries.crawl import read_coverage
from matside.session import run_together
from matside.sources import csv_export, csv_import
from matside.sources.landing import land_files
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import read_table, ensure_min_parallelism, write_table


def _stage_csv_files(spark: SparkSession, data_dir: str) -> str:
    staging_dir = new_scratch_path(spark, "landed")
    land_files(
        ensure_min_parallelism(
            read_table(spark, data_dir, "result_files"), "file_path"
        ),
        staging_dir,
    )
    return staging_dir


def read_matches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the exported CSV files, numbered in file order."""
    return analysis.import_csv(
        spark, _stage_csv_files(spark, data_dir), new_scratch_path(spark, "import")
    )


def csv_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wrestler's metrics as of the start of their last match day from the exported CSV files."""
    return analysis.csv_to_snapshot(
        spark, _stage_csv_files(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def write_team_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as one CSV file per school and season, then read it back."""
    output_dir = new_scratch_path(spark, "teams")
    csv_export.write_team_csv(read_table(spark, data_dir, "raw_matches"), output_dir)
    return csv_export.read_export_in_order(
        spark, output_dir, ["wrestler_school", "season"], "record_no"
    )


def write_season_csv(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Export the archive partitioned by season, overwrite one season to include the feed, and read it all back."""
    output_dir = new_scratch_path(spark, "seasons")
    raw_matches = read_table(spark, data_dir, "raw_matches")
    csv_export.write_season_csv(raw_matches, output_dir)
    with_feed = raw_matches.unionByName(
        read_table(spark, data_dir, "match_feed").distinct(), allowMissingColumns=True
    )
    csv_export.write_season_csv(with_feed, output_dir, MERGED_ORDER, season=season)
    return csv_export.read_export(spark, output_dir)


def write_full_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as one CSV dataset and read it back, numbering each wrestler's rows in file order."""
    output_dir = new_scratch_path(spark, "full")
    csv_export.write_full_csv(read_table(spark, data_dir, "raw_matches"), output_dir)
    return csv_export.read_export_in_order(
        spark, output_dir, ["wrestler_id"], "match_no"
    )


def union_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the union of the archive, CSV files and crawl, tagging each row with its source."""
    # Staging and parsing both set the session's batch size, so running them concurrently could overwrite either value.
    staging_dir = _stage_csv_files(spark, data_dir)
    csv_df, crawl_df = run_together(
        spark,
        lambda: csv_import.read_matches_csv(spark, staging_dir).matches,
        lambda: read_coverage(spark, data_dir).matches(
            build.materialize_page_rows(read_table(spark, data_dir, "site_pages"))
        ),
    )
    combined = assemble.union_matches(
        archive=read_table(spark, data_dir, "raw_matches"), files=csv_df, crawl=crawl_df
    )
    return write_table(combined, new_scratch_path(spark, "combined"))


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the archive, CSV files and crawl into one table whose ``seq`` preserves each source's bout order."""
    archive = read_table(spark, data_dir, "raw_matches")
    staging_dir = _stage_csv_files(spark, data_dir)
    crawl_inputs = read_table(spark, data_dir, "site_pages"), read_coverage(
        spark, data_dir
    )
    return analysis.combine_sources(
        spark, new_scratch_path(spark, "combined"), archive, staging_dir, crawl_inputs
    )
