"""Tests that results stay correct when tasks fail midway and are retried, as happens on executor loss."""

from pyspark import TaskContext

from matside.operators.skew import index_rows
from matside.sources import csv_export, csv_import
from matside.sources.landing import land_files
from tests import samples
from tests.compare import assert_same_rows


def fail_first_task_attempts(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    return df.repartition(3).mapInArrow(fail_once, df.schema)


def test_row_index_has_no_gaps_or_duplicates(spark, many_files):
    indexed_df = index_rows(
        fail_first_task_attempts(spark.range(500)), ["id"], "number"
    )
    assert sorted(indexed_df.collect()) == [(i, i) for i in range(500)]


def test_files_are_landed_and_exported_once(spark, tmp_path):
    rows = [samples.make_match(wrestler_id=wrestler_id) for wrestler_id in range(9)]
    result_files = [
        {
            "file_path": f"{row['wrestler_id']}.csv",
            "content": samples.to_csv_text([row]),
        }
        for row in rows
    ]
    land_files(
        fail_first_task_attempts(
            samples.make_input_df(spark, "result_files", result_files)
        ),
        str(tmp_path / "landed"),
    )
    loaded_df = csv_import.assign_seq_in_file_order(
        csv_import.read_matches_csv(spark, str(tmp_path / "landed")).matches
    )
    csv_export.write_full_csv(
        fail_first_task_attempts(loaded_df), str(tmp_path / "export")
    )
    assert_same_rows(csv_export.read_export(spark, str(tmp_path / "export")), rows)
