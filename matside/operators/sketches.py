"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.operators.levels import aggregate_by_levels
from matside.operators.prepare import drop_undated

# 2 ** 14 registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# This many counters per reportable value limit the frequent-items sketch's error to a tenth of the threshold.
_COUNTERS_PER_VALUE = 35
_SPLITS_PER_MERGE = 256


def build_opponent_sketches(matches: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of opponents per school and season."""
    return matches.groupBy("season", "wrestler_school").agg(
        F.count("*").alias("matches"),
        F.hll_sketch_agg("opponent_id", _HLL_PRECISION).alias("opponents"),
    )


def estimate_distinct_opponents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct opponents at every level from :func:`build_opponent_sketches`, without rescanning matches."""
    levels = {
        "team_season": ["season", "wrestler_school"],
        "team": ["wrestler_school"],
        "season": ["season"],
        "all": [],
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("opponents"))
    return aggregate_by_levels(
        sketches,
        levels,
        F.sum("matches").alias("matches"),
        estimate.alias("distinct_opponents"),
    )


def estimate_rest_day_quantiles(
    matches: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate per-season percentiles of the days between a wrestler's consecutive match days."""
    date_window = Window.partitionBy("wrestler_id", "season").orderBy("match_date")
    gaps = (
        drop_undated(matches)
        .select("wrestler_id", "season", "match_date")
        .distinct()
        .select(
            "season",
            F.datediff("match_date", F.lag("match_date").over(date_window)).alias(
                "gap"
            ),
        )
        .dropna()
    )
    quantiles = F.percentile_approx(
        "gap", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        gaps.groupBy("season")
        .agg(
            F.count("*").alias("gaps"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "season", "gaps", F.explode("quantiles").alias("percentile", "rest_days")
        )
        .select("season", "percentile", "gaps", "rest_days")
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the values found in at least a ``min_support`` fraction of rows, as strings with estimated frequencies.

    All such values are reported, and none below half that threshold. A single pass builds one sketch per input split;
    the sketches are merged in two stages so that no task receives all of them.
    """
    top_k = math.ceil(2 / min_support)
    num_counters = math.ceil(_COUNTERS_PER_VALUE / min_support)
    grouped = rows.withColumn(
        "merge_group", F.expr(f"spark_partition_id() DIV {_SPLITS_PER_MERGE}")
    )
    partial_sketches = grouped.groupBy("merge_group").agg(
        F.count("*").alias("total_rows"),
        *(
            F.expr(f"approx_top_k_accumulate(string({name}), {num_counters}) AS {name}")
            for name in columns
        ),
    )
    top_k_entries = (
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {num_counters}), {top_k})"
        for name in columns
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.expr(f"map({', '.join(top_k_entries)}) AS tops"),
        )
        .select("total_rows", F.explode("tops").alias("column_name", "top"))
        .select(
            "column_name", F.inline("top").alias("value", "frequency"), "total_rows"
        )
        .filter(
            F.isnotnull("value")
            & (F.col("frequency") >= F.col("total_rows") * 0.75 * min_support)
        )
    )
