"""Test that skew handling detects hot keys, distributes them across tasks and matches standard Spark results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matside.operators import skew
from matside.session import session_settings
from tests.compare import assert_same_rows, get_executed_plan

NUM_ROWS = 3000


@pytest.fixture
def rows(spark, hot_keys, many_files):
    """Yield a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(NUM_ROWS).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 10 END AS key"
        )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_detects_only_frequent_keys_as_hot(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id DIV 1000) AS key")
    detected_keys = skew.find_hot_keys(df, "key")
    assert df.filter(detected_keys.holds_row()).distinct().collect() == [(-1,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, how):
    right_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        skew.salted_join(rows, right_df, ["key"], how, spread_by=["id"]),
        rows.join(right_df, "key", how),
    )


def test_salted_join_reduces_partition_skew(spark, rows):
    right_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert max_partition_rows(rows.join(right_df, "key", "left")) > NUM_ROWS / 3
    assert (
        max_partition_rows(
            skew.salted_join(rows, right_df, ["key"], "left", spread_by=["id"])
        )
        < NUM_ROWS / 4
    )


def test_grid_join_matches_standard_join(spark, rows):
    right_df = spark.range(60).selectExpr("id % 3 AS key", "id AS value")
    hot_keys_per_side = [skew.find_hot_keys(df, "key") for df in (rows, right_df)]
    assert_same_rows(
        skew.grid_join(rows, right_df, ["key"], *hot_keys_per_side),
        rows.join(right_df, "key"),
    )


def test_number_rows_matches_row_number_and_avoids_skew(rows):
    numbered_df = skew.number_rows(rows, ["key"], [F.desc("id")], "number")
    expected = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    assert_same_rows(numbered_df, rows.withColumn("number", expected))
    assert max_partition_rows(numbered_df) < NUM_ROWS / 4


def test_row_index_is_contiguous_across_partitions(rows):
    indexed_df = skew.index_rows(rows, [F.desc("id")], "number")
    assert all(row.number == NUM_ROWS - 1 - row.id for row in indexed_df.collect())
    assert skew.index_rows(rows.limit(0), ["id"], "number").isEmpty()


def test_ties_share_a_rank(rows):
    scored_df = rows.selectExpr("id", "coalesce(key, -1) AS key", "id % 7 AS score")
    expected = F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    assert_same_rows(
        skew.rank_rows(scored_df, ["key"], "score", "id", "place"),
        scored_df.withColumn("place", expected),
    )


def test_small_top_n_applies_limit_before_shuffle(spark, rows):
    top_df = skew.get_top_rows(rows, ["key"], ["id"], 3, "place")
    assert "Partial" in get_executed_plan(top_df)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_same_rows(skew.get_top_rows(rows, ["key"], ["id"], 3, "place"), top_df)


def test_exceeding_max_hot_keys_increases_threshold_and_warns(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(900).selectExpr(
        "floor(sqrt(id)) AS many", "if(id < 15, -1, id) AS one"
    )
    with pytest.warns(RuntimeWarning, match="values of many .* more than about 53"):
        capped_keys, uncapped_keys = skew.find_hot_keys_per_key_set(
            df, ["many"], ["one"]
        )
    assert sorted(
        df.filter(capped_keys.holds_row()).select("many").distinct().collect()
    ) == [(27,), (28,), (29,)]
    assert df.filter(uncapped_keys.holds_row()).select("one").distinct().collect() == [
        (-1,)
    ]


def test_cluster_requires_checkpoint_dir_even_for_small_inputs(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        skew.find_hot_keys(spark.range(3), "id")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_window_sums(rows, keys):
    rows = rows.selectExpr("*", "id % 7 - 3 AS change", "1 AS one")
    sum_columns = {"balance": "change", "seen": "one"}
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    result_df = skew.add_running_sums(rows, keys, [F.desc("id")], sum_columns)
    assert len(result_df.inputFiles()) > 4
    assert_same_rows(
        result_df,
        rows.withColumns(
            {name: F.sum(column).over(window) for name, column in sum_columns.items()}
        ),
    )
