"""Queries that clean, validate, prepare and update the archive of scraped rows."""

from pyspark.sql import DataFrame, SparkSession

from matside.operators import audit, merge, prepare
from matside.plans import analysis
from matside.plans.refresh import MatchArchive
from matside.plans.warehouse import MatchWarehouse
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match archive."""
    return read_table(spark, data_dir, "raw_matches")


def project_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with month and day resolved to full dates."""
    return prepare.project_matches(read_raw(spark, data_dir))


def sort_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with full dates, sorted chronologically."""
    return prepare.sort_matches(project_matches(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any scraped column."""
    return prepare.drop_incomplete(read_raw(spark, data_dir))


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all rows, including incomplete ones, keeping the first occurrence."""
    return prepare.dedup_matches(read_raw(spark, data_dir))


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and deduplicate the rest, keeping the first occurrence."""
    return prepare.clean_matches(read_raw(spark, data_dir))


def prepare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the match table, with full dates, season labels and a chronological index."""
    return analysis.prepare_match_table(
        read_raw(spark, data_dir), new_scratch_path(spark, "prepared")
    )


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule violation, and write valid and quarantined rows to separate tables."""
    return analysis.validate_matches(
        read_raw(spark, data_dir), new_scratch_path(spark, "validated")
    )


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that have an exact duplicate."""
    return audit.count_duplicate_rows(read_raw(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each match column."""
    return audit.profile_columns(read_raw(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each result, result type and weight class."""
    return audit.value_counts(
        read_raw(spark, data_dir), "result", "result_type", "weight_class"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster sizes and match row counts per school and season, per season and overall."""
    return audit.ingest_counts(
        read_table(spark, data_dir, "roster_entries"), read_raw(spark, data_dir)
    )


def reconcile_mirror_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two wrestlers' records of each matchup agree."""
    return audit.reconcile_mirror_rows(project_matches(spark, data_dir))


def school_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of an opponent's school to its canonical name."""
    return audit.map_school_spellings(read_raw(spark, data_dir))


def upsert_match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored archive, and return every row with its merge action."""
    archive = MatchArchive(spark, new_scratch_path(spark, "archive"))
    archive.load(read_raw(spark, data_dir))
    archive.merge_feed(read_table(spark, data_dir, "match_feed"))
    return merge.with_merge_action(archive.rows.read())


def load_match_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized match rows and surrogate keys after loading the archive, and again after the feed."""
    warehouse = MatchWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load_archive(read_raw(spark, data_dir))
    initial_matches = warehouse.matches()
    warehouse.apply_feed(read_table(spark, data_dir, "match_feed"))
    return initial_matches.selectExpr("1 AS load_no", "*").union(
        warehouse.matches().selectExpr("2", "*")
    )


def repair_from_mirror_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with missing values filled from the opponent's record of the same bout."""
    return analysis.repair_matches(
        read_raw(spark, data_dir), new_scratch_path(spark, "repaired")
    )
