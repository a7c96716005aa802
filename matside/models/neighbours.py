"""Approximate nearest neighbour search over wrestlers' numeric profiles, without an all-pairs comparison.

Sorting points along a Z-order curve mostly preserves locality. The sorted wrestlers are split into equal-sized blocks,
and a task finds the nearest neighbours within each block. Several randomly rotated and shifted curves give different
block boundaries, and each wrestler keeps the closest candidates across all curves. Blocks are sized by row count, so
tasks are not skewed even if a third of all wrestlers share one profile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.operators.skew import index_rows
from matside.sources.scratch import materialize

# Snapshot columns that describe record, recent form and schedule. All are rates, so they need no scaling.
PROFILE_COLUMNS = (
    "win_rate",
    "weighted_win_rate",
    "bonus_rate",
    "recent_win_rate",
    "recent_bonus_rate",
    "strength_of_schedule",
    "performance_vs_strong",
)


def _curve_sort_keys(profile: Column, curves: int, radius: float) -> Column:
    """Return an array with one Z-order key per curve. The profile must lie within ``radius`` of the origin."""

    @F.arrow_udf("array<binary>")
    def encode_z_order(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(len(profiles), -1)
        keys = []
        for rng in map(np.random.default_rng, range(curves)):
            rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
            normalized = (points @ rotation / radius + 1) / 4 + rng.uniform(
                0.01, 0.49, points.shape[1]
            )
            bits = np.unpackbits(
                (normalized * 2**16).astype(">u2")[..., None].view(np.uint8), axis=2
            )
            keys.append(
                np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
            )
        return pa.array(
            [list(map(bytes, point_keys)) for point_keys in zip(*keys)],
            pa.list_(pa.binary()),
        )

    return encode_z_order(profile)


def _find_nearest_in_blocks(blocks: DataFrame, k: int) -> DataFrame:
    def find_nearest(block: pa.Table) -> pa.Table:
        ids = block["wrestler_id"].to_numpy()
        neighbour_count = min(k, len(block) - 1)
        points = (
            block["profile"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        sq_distances = np.diag(np.full(len(ids), np.inf))
        for values in points.T:
            sq_distances += (values[:, None] - values) ** 2
        row_idx = np.repeat(np.arange(len(ids)), neighbour_count)
        neighbour_idx = np.argpartition(sq_distances, neighbour_count)[
            :, :neighbour_count
        ].ravel()
        return pa.table(
            {
                "wrestler_id": ids[row_idx],
                "similar_id": ids[neighbour_idx],
                "square": sq_distances[row_idx, neighbour_idx],
            }
        )

    return blocks.groupBy("block").applyInArrow(
        find_nearest, "wrestler_id long, similar_id long, square double"
    )


def find_nearest_wrestlers(
    profiles: DataFrame,
    columns: Sequence[str] = PROFILE_COLUMNS,
    k: int = 10,
    curves: int = 8,
    block_size: int = 512,
) -> DataFrame:
    """Find each wrestler's ``k`` nearest neighbours, with ``similar_id``, rank (``place``) and Euclidean ``distance``.

    Each wrestler gets ``k`` neighbours, or all other wrestlers if there are fewer. Distances are exact, but the search
    is approximate: more ``curves`` or a larger ``block_size`` improves recall. Rows with a null or NaN are dropped.
    """
    if not 0 < k < block_size or curves < 1:
        raise ValueError(
            "a block must hold more than k wrestlers, and there must be a curve"
        )
    profile = F.array(*columns).cast("array<double>").alias("profile")
    points = materialize(
        profiles.dropna(subset=list(columns)).select("wrestler_id", profile), "profiles"
    )
    point_count, radius = points.selectExpr(
        "count(*)", "sqrt(max(aggregate(profile, 0D, (a, x) -> a + x * x)))"
    ).first()

    sort_keys = F.posexplode(
        _curve_sort_keys(F.col("profile"), curves, radius or 1.0)
    ).alias("curve", "key")
    indexed = index_rows(
        points.select("*", sort_keys), ["curve", "key", "wrestler_id"], "position"
    )
    # Every curve gets the same whole number of blocks, rounded down to avoid blocks smaller than block_size.
    block_sql = f"CAST(position AS DECIMAL(19)) * {max(point_count // block_size, 1)} DIV {max(point_count, 1)} AS block"
    candidates = _find_nearest_in_blocks(
        indexed.selectExpr(block_sql, "wrestler_id", "profile"), k
    )
    return (
        candidates.groupBy("wrestler_id")
        .agg(
            F.slice(
                F.sort_array(F.collect_set(F.struct("square", "similar_id"))), 1, k
            ).alias("nearest")
        )
        .selectExpr("wrestler_id", "posexplode(nearest) AS (place, other)")
        .selectExpr(
            "wrestler_id",
            "place + 1 AS place",
            "other.similar_id",
            "sqrt(other.square) AS distance",
        )
    )
