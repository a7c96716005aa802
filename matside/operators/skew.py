"""Skew-aware joins and row numbering that stay parallel when one key holds a large share of the rows.

The source site's placeholder wrestler, a generic event name or a row duplicated by a faulty scraper can each
cause severe skew. Aggregations tolerate this thanks to map-side partial aggregation; joins and
windows do not. These operators detect hot keys first and split only those, so regular keys
keep the standard plan. The choice of hot keys affects the query plan, never the result.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matside.session import get_shuffle_partitions
from matside.sources.scratch import materialize, get_shared_folder

# A key with more rows than this is hot.
HOT_KEY_ROWS_SETTING = "spark.matside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Hot keys are inlined in the query plan, so their number is capped. If there are more, the threshold is raised, with a
# warning, until this many remain. Any key below the new threshold holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_PROBES_PER_HOT_KEY = 200
_PIECES_PER_HOT_KEY = 16

Order = Sequence[Column | str]


@dataclass(frozen=True)
class HotKeys:
    """The hashed hot values of a set of key columns, with the number of salt buckets for each."""

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def __or__(self, other: "HotKeys") -> "HotKeys":
        all_keys = self.pieces.keys() | other.pieces.keys()
        return HotKeys(
            self.columns,
            {
                key: max(self.pieces.get(key, 1), other.pieces.get(key, 1))
                for key in all_keys
            },
        )

    def on(self, *columns: str) -> "HotKeys":
        """Bind the same hot values to other columns of the same types, or to a struct of them."""
        return HotKeys(columns, self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate that is true where the row's key is hot."""
        return F.xxhash64(*self.columns).isin(*self.pieces)

    def piece_count(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 for a regular key."""
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.pieces.items()
        )
        return F.when(
            self.holds_row(), F.expr(f"map({entries})")[F.xxhash64(*self.columns)]
        ).otherwise(1)

    def piece(self, spread_by: Sequence[str]) -> Column:
        """Return the row's salt bucket. It is hash-based rather than random, so task retries are deterministic."""
        return (
            F.pmod(F.xxhash64(*spread_by), self.piece_count()).cast("int")
            if self
            else F.lit(0)
        )

    def every_piece(self) -> Column:
        """Return a generator expression that replicates the row for each salt bucket of its key."""
        return F.explode(F.sequence(F.lit(0), self.piece_count() - 1))


def find_hot_keys_per_key_set(
    rows: DataFrame, *key_sets: Sequence[str]
) -> list[HotKeys]:
    """For each set of key columns, estimate which values have too many rows for one task.

    Row counts are estimated by sampling, the way Spark's range partitioner finds its bounds. This runs one job
    over ``rows``, so pass the cheapest DataFrame that shows the skew, usually the scan. Hot-key plans materialize
    tables, so the shared folder is required here even if the current data has no hot keys.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _PROBES_PER_HOT_KEY)
    top_keys = (
        rows.sample(sample_threshold / threshold, seed=0)
        .select(
            F.posexplode(
                F.array(*(F.xxhash64(*columns) for columns in key_sets))
            ).alias("key_set", "key")
        )
        .groupBy("key_set", "key")
        .count()
        .filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    if len(top_keys) > MAX_HOT_KEYS:
        if len(key_sets) > 1:
            return [find_hot_keys(rows, *columns) for columns in key_sets]
        raised_threshold = round(top_keys.pop()["count"] * threshold / sample_threshold)
        warnings.warn(
            f"over {MAX_HOT_KEYS} values of {', '.join(key_sets[0])} have more than {threshold} rows;"
            f" splitting those with more than about {raised_threshold}",
            RuntimeWarning,
            stacklevel=2,
        )
    max_buckets = 8 * get_shuffle_partitions(spark)
    bucket_counts: list[dict[int, int]] = [{} for _ in key_sets]
    for key_set, key, sample_count in top_keys:
        bucket_counts[key_set][key] = min(
            math.ceil(_PIECES_PER_HOT_KEY * sample_count / sample_threshold),
            max_buckets,
        )
    return [
        HotKeys(tuple(columns), counts)
        for columns, counts in zip(key_sets, bucket_counts)
    ]


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Find the hot keys for a single set of key columns; see :func:`find_hot_keys_per_key_set`."""
    return find_hot_keys_per_key_set(rows, columns)[0]


def materialize_if_skewed(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Materialize an expensive DataFrame if hot keys will make the next operator scan it more than once."""
    return materialize(rows, "to-split") if hot else rows


def _salt(
    rows: DataFrame,
    lookup: DataFrame,
    hot: HotKeys,
    spread_by: Sequence[str],
    name: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows`` and replicate the matching ``lookup`` rows to every salt bucket.

    Returns both sides and the extra join keys, which are empty if there are no hot keys.
    """
    if not hot:
        return rows, lookup, []
    return (
        rows.withColumn(name, hot.piece(spread_by)),
        lookup.withColumn(name, hot.every_piece()),
        [name],
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` table with a bounded number of rows per key.

    The rows of a hot key should differ in ``spread_by``. Inner, left, semi and anti joins match unsalted ones. A
    right join may add unmatched copies of a hot lookup row, which is safe for aggregates that ignore nulls.
    """
    hot = find_hot_keys(rows, *keys) if hot is None else hot
    rows, lookup, salt_keys = _salt(rows, lookup, hot, spread_by, "_piece")
    joined = rows.join(lookup, [*keys, *salt_keys], how)
    return joined.drop(*salt_keys) if salt_keys else joined


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Inner join two DataFrames, salting the hot keys of both. Rows should be distinct within each side."""
    left_columns = left.columns
    right_columns = right.columns
    left, right, left_salt_keys = _salt(
        left, right, hot_left, left_columns, "_left_piece"
    )
    right, left, right_salt_keys = _salt(
        right, left, hot_right, right_columns, "_right_piece"
    )
    return left.join(right, [*keys, *left_salt_keys, *right_salt_keys]).drop(
        "_left_piece", "_right_piece"
    )


def index_rows(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a consecutive zero-based index in the given total order.

    The rows are range-sorted once and materialized. A row's index is its position within its partition plus
    the sizes of the preceding partitions, so only one count per partition is collected to the driver.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        ),
        "sorted",
    )
    partition_stats = sorted_rows.groupBy("_part").agg(F.count("*"), F.min(name))
    partitions = {
        partition_id: (size, min_id)
        for partition_id, size, min_id in partition_stats.collect()
    }
    sizes, min_ids = zip(
        *(
            partitions.get(partition_id, (0, 0))
            for partition_id in range(max(partitions, default=0) + 1)
        )
    )
    offsets = ", ".join(
        f"{start - min_id}L"
        for start, min_id in zip(accumulate(sizes, initial=0), min_ids)
    )
    return sorted_rows.withColumn(
        name, F.col(name) + F.get(F.expr(f"array({offsets})"), "_part")
    ).drop("_part")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    *,
    start: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number each key's rows from ``start``, as a bigint. ``order`` must have no ties.

    Regular keys use a window function. Hot keys are read separately and range-sorted across many tasks.
    """
    hot = find_hot_keys(rows, *keys) if hot is None else hot
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast(
        "long"
    ) + (start - 1)
    if not hot:
        return rows.withColumn(name, row_number)
    indexed = index_rows(rows.filter(hot.holds_row()), [*keys, *order], name)
    # One row per hot key, so at most MAX_HOT_KEYS rows are broadcast.
    key_offsets = F.broadcast(
        indexed.groupBy(F.struct(*keys).alias("_key")).agg(F.min(name).alias("_first"))
    )
    hot_rows = indexed.join(key_offsets, F.struct(*keys) == F.col("_key"))
    hot_rows = hot_rows.withColumn(name, F.expr(f"{name} - _first + {start}"))
    return (
        rows.filter(~hot.holds_row())
        .withColumn(name, row_number)
        .unionByName(hot_rows.drop("_key", "_first"))
    )


def _running_sums_by_window(
    rows: DataFrame, keys: Sequence[str], order: Order, sums: Mapping[str, str]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {name: F.sum(column).over(running_window) for name, column in sums.items()}
    )


def _running_sums_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order: Order, sums: Mapping[str, str]
) -> DataFrame:
    """Compute running sums within each range partition, then add the key's totals from preceding partitions."""
    sorted_rows = materialize(
        rows.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()),
        "sorted",
    )
    totals = sorted_rows.groupBy(*keys, "_part").agg(
        *(F.sum(column).alias(column) for column in set(sums.values()))
    )
    prior_totals = F.struct(
        *((F.col(name) - F.col(column)).alias(name) for name, column in sums.items())
    )
    range_key = F.struct(*keys, "_part")
    offsets = _running_sums_by_window(totals, keys, ["_part"], sums).select(
        range_key.alias("_range"), prior_totals.alias("_shift")
    )
    # Ranges do not overlap, so at most one row per partition plus one per hot key is broadcast.
    local_sums = _running_sums_by_window(sorted_rows, [*keys, "_part"], order, sums)
    local_sums = local_sums.join(F.broadcast(offsets), range_key == F.col("_range"))
    return local_sums.select(
        *rows.columns,
        *((F.col(name) + F.col("_shift")[name]).alias(name) for name in sums),
    )


def add_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, str],
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running sums per key, including the current row. ``order`` must have no ties.

    ``sums`` maps output names to input columns without nulls. Regular keys use a window function. Hot keys, or the
    whole table if ``keys`` is empty, are summed across many tasks.
    """
    if not keys:
        return _running_sums_by_range_partition(rows, keys, order, sums)
    hot = find_hot_keys(rows, *keys) if hot is None else hot
    if not hot:
        return _running_sums_by_window(rows, keys, order, sums)
    regular_rows = _running_sums_by_window(
        rows.filter(~hot.holds_row()), keys, order, sums
    )
    return regular_rows.unionByName(
        _running_sums_by_range_partition(
            rows.filter(hot.holds_row()), keys, order, sums
        )
    )


def rank_rows(
    rows: DataFrame, keys: Sequence[str], score: str, tie_key: str, name: str
) -> DataFrame:
    """Rank each key's rows by descending ``score``, as a bigint. Ties share a rank, as in SQL ``RANK``.

    ``tie_key`` uniquely identifies rows within a key; it distributes the work and does not affect the rank.
    """
    hot = find_hot_keys(rows, *keys)
    if not hot:
        return rows.withColumn(
            name,
            F.rank()
            .over(Window.partitionBy(*keys).orderBy(F.desc(score)))
            .cast("long"),
        )
    numbered = number_rows(
        rows.select(*keys, score, tie_key),
        keys,
        [F.desc(score), tie_key],
        name,
        hot=hot,
    )
    ranks = numbered.groupBy(*keys, score).agg(F.min(name).alias(name))
    return salted_join(rows, ranks, [*keys, score], spread_by=[tie_key]).select(
        *rows.columns, name
    )


def get_top_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, name: str
) -> DataFrame:
    """Keep each key's first ``n`` rows and number them from 1, as an int.

    Spark pushes a row number limit below the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    This only applies up to ``windowGroupLimitThreshold``; for larger ``n``, hot keys are split across tasks.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        numbered = number_rows(rows, keys, order, name)
    return numbered.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def get_latest_rows(rows: DataFrame, keys: Sequence[str], *version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``version`` columns."""
    return get_top_rows(
        rows, keys, [F.desc(name) for name in version], 1, "_place"
    ).drop("_place")
