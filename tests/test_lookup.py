"""Test that block lookups are equivalent to left joins and avoid joining individual warehouse match rows."""

import re

from matside.operators import lookup
from matside.plans.warehouse import MatchWarehouse
from matside.session import session_settings
from tests.compare import assert_same_rows, get_shuffled_columns
from tests.samples import make_input_df, make_match, with_seq


def test_multi_block_lookup_handles_null_missing_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 150)
    codes = {(1, "a"): 10, (1, ""): 11, (1, None): 12, (None, None): 13}
    labels = {1: "one", 2: None, None: "none"}
    rows = [
        (number, text) for number in (1, 2, 3, None) for text in ("a", "", None, "é")
    ] * 3
    input_df = spark.createDataFrame(rows, "number long, text string").coalesce(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        blocks = lookup.RowBlocks(input_df, code=["number", "text"], label=["number"])
    result_df = blocks.look_up(
        code=spark.createDataFrame(
            [(*key, code) for key, code in codes.items()],
            "number long, text string, code int",
        ),
        label=spark.createDataFrame(list(labels.items()), "number long, label string"),
    )
    expected = [
        dict(number=row[0], text=row[1], code=codes.get(row), label=labels.get(row[0]))
        for row in rows
    ]
    assert_same_rows(result_df, expected)


def test_warehouse_rebuilds_matches_without_shuffling_individual_rows(spark, tmp_path):
    warehouse = MatchWarehouse(spark, str(tmp_path))
    warehouse.load_archive(
        make_input_df(spark, "raw_matches", with_seq([make_match()]))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not any(
            re.search("score|opponent", columns)
            for columns in get_shuffled_columns(warehouse.matches())
        )
