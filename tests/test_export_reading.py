"""Test that exports with many small files are read with few tasks."""

from matside.session import session_settings
from matside.sources import csv_export
from tests.samples import make_input_df, make_match, with_seq


def test_small_team_files_are_packed_into_one_partition(spark, tmp_path, monkeypatch):
    rows = with_seq(
        [
            make_match(wrestler_school=f"School {i % 10}", season=2010 + i // 10)
            for i in range(100)
        ]
    )
    csv_export.write_team_csv(make_input_df(spark, "raw_matches", rows), str(tmp_path))
    original_materialize = csv_export.materialize
    partition_counts = []

    def record_partition_count(scan_df, label):
        partition_counts.append(scan_df.rdd.getNumPartitions())
        return original_materialize(scan_df, label)

    monkeypatch.setattr(csv_export, "materialize", record_partition_count)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        result_df = csv_export.read_export_in_order(
            spark, str(tmp_path), ["wrestler_school", "season"], "record_no"
        )
    assert result_df.filter("record_no = 0").count() == 100 and partition_counts == [1]
