"""Aggregation at multiple named levels of granularity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate in a single shuffle with one grouping set per level, labelling each row in the ``level`` column.

    Grouping columns that are not part of a row's level are null.
    """
    columns = list(
        dict.fromkeys(name for grouping_set in levels.values() for name in grouping_set)
    )
    grouping_ids = [
        int("".join("0" if name in grouping_set else "1" for name in columns), 2)
        for grouping_set in levels.values()
    ]
    level = F.map_from_arrays(
        F.lit(grouping_ids).cast("array<bigint>"), F.lit(list(levels))
    )[F.grouping_id()]
    aggregated = df.groupingSets(list(levels.values()), *columns).agg(
        *aggregates, level.alias("level")
    )
    return aggregated.select("level", *aggregated.columns[:-1])
