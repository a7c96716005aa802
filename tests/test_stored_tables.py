"""Test updatable tables, the jobs that merge into them, and the side outputs of batch jobs."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from matside.operators.prepare import match_date
from matside.plans import analysis
from matside.queries import archive as archive_queries
from matside.queries import archive_sql
from matside.schemas import SchemaError
from matside.session import run_together
from matside.sources.scratch import materialize, scratch_scope
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_input_df,
    make_match,
    make_feed_message,
    with_seq,
    write_tables,
)


def make_keyed_df(spark, keys, value=0):
    return spark.range(1).select(
        F.explode(F.lit(keys).cast("array<int>")).alias("key"),
        F.lit(value).alias("value"),
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, tmp_path):
    rows = with_seq(
        [
            make_match(),
            make_match(),
            make_match(result="?"),
            make_match(season=2030, date_text=None),
        ]
    )
    analysis.validate_matches(make_input_df(spark, "raw_matches", rows), str(tmp_path))
    table_names = ("sound", "quarantine", "rule_counts")
    valid_df, quarantine_df, rule_counts_df = (
        spark.read.parquet(str(tmp_path / name)) for name in table_names
    )
    assert sorted(row.seq for row in valid_df.collect()) == [0, 6]
    assert sorted(row.seq for row in quarantine_df.collect()) == [3, 9]
    assert dict(rule_counts_df.collect()) == {
        "repeat": 1,
        "incomplete": 1,
        "bad_date": 1,
        "season_out_of_range": 1,
    }


def test_preparation_reports_undated_rows_and_rejects_invalid_schema(spark, tmp_path):
    raw_df = make_input_df(
        spark, "raw_matches", with_seq([make_match(date_text="TBD"), make_match()])
    )
    prepared_df = analysis.prepare_match_table(raw_df, str(tmp_path))
    assert dict(prepared_df.select("seq", "row_index").collect()) == {3: 0, 0: 1}
    assert spark.read.parquet(str(tmp_path / "undated")).collect() == [
        (0, 1, 2024, "TBD")
    ]
    with pytest.raises(SchemaError, match="score"):
        analysis.prepare_match_table(raw_df.drop("score"), str(tmp_path))


@pytest.mark.parametrize(
    "name", ["count_duplicate_rows", "profile_columns", "ingest_counts"]
)
def test_summaries_return_rows_for_empty_input(spark, tmp_path, name):
    input_dir = write_tables(tmp_path)
    expected = run_sql(input_dir, getattr(archive_sql, name.upper()))
    assert expected
    assert_same_rows(getattr(archive_queries, name)(spark, input_dir), expected)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(urlsplit(materialize(spark.range(1), "probe").inputFiles()[0]).path)

    unscoped_path = create_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            create_scratch_file(),
            *run_together(spark, create_scratch_file),
        ]
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
