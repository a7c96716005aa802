"""Bloom filters and filter cascades, built with Spark aggregations and queried with native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm.spans import let
from matside.sources.scratch import materialize

# False positive rate for every level after the first. Each level costs one round of Spark jobs.
_LATER_ERROR_RATE = 1 / 16


def _optimal_filter_params(num_keys: int, error_rate: float) -> tuple[int, int]:
    """Return the number of bits and hash functions needed for ``num_keys`` keys at the given false positive rate."""
    num_hashes = max(1, round(-math.log2(error_rate)))
    return math.ceil(num_keys * num_hashes / math.log(2)), num_hashes


def _bit_positions(key: Column, seed: int, num_bits: int, num_hashes: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        lambda i: F.pmod(F.xxhash64(F.lit(seed), i, key), num_bits),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives. Its ``bits`` are packed into 64-bit ``words``."""

    seed: int
    bits: int
    hashes: int
    words: Sequence[int] = field(repr=False)

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from a ``key`` column of ``num_keys`` values. Spark ORs the bits into one row per word."""
        num_bits, num_hashes = _optimal_filter_params(num_keys, error_rate)
        positions_df = keys_df.select(
            F.explode(_bit_positions(F.col("key"), seed, num_bits, num_hashes)).alias(
                "position"
            )
        )
        words_df = positions_df.groupBy(F.expr("position div 64")).agg(
            F.expr("bit_or(shiftleft(1L, int(position % 64)))")
        )
        words = dict(words_df.collect())
        return cls(
            seed,
            num_bits,
            num_hashes,
            [words.get(index, 0) for index in range(math.ceil(num_bits / 64))],
        )

    def may_hold(self, key: Column) -> Column:
        """Test whether the filter might contain a key. False positives are possible, but false negatives are not."""
        # The optimizer folds this into one constant array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(position: Column) -> Column:
            return (
                F.getbit(
                    words[F.shiftright(position, 6).cast("int")],
                    (position % 64).cast("int"),
                )
                == 1
            )

        return F.forall(
            _bit_positions(key, self.seed, self.bits, self.hashes), is_bit_set
        )


@dataclass(frozen=True)
class FilterCascade:
    """A Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

    The first level encodes the members. The second encodes the first level's false positives in the universe, the
    third encodes the members that match the second, and so on until a level has no false positives.
    """

    levels: Sequence[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Test membership of a key from the universe. Members match an odd number of levels before the first miss."""

        def is_member(value: Column) -> Column:
            return reduce(
                lambda acc, level: level.may_hold(value) & ~acc,
                reversed(self.levels),
                F.lit(False),
            )

        return let(key, is_member)


def _first_level_error_rate(num_members: int, universe_size: int) -> float:
    """Target about one false positive per member, so the size grows only logarithmically with the universe."""
    return min(0.5, max(num_members, 1) / max(universe_size, 1))


def estimate_cascade_bytes(num_members: int, universe_size: int) -> int:
    """Return an upper bound on the expected size of a cascade, in bytes."""
    return (
        _optimal_filter_params(
            num_members, _first_level_error_rate(num_members, universe_size)
        )[0]
        + 2 * _optimal_filter_params(num_members, _LATER_ERROR_RATE)[0]
    ) // 8


def build_cascade(
    members_df: DataFrame, num_members: int, universe_df: DataFrame, universe_size: int
) -> FilterCascade:
    """Build a cascade from two DataFrames of non-null ``key`` values and their row counts.

    The universe may contain duplicates. It is scanned once and never shuffled in full: only keys that match the first
    level are compared with the members.
    """
    if not num_members:
        return FilterCascade([])
    levels = [
        BloomFilter.of(
            members_df,
            num_members,
            _first_level_error_rate(num_members, universe_size),
            seed=0,
        )
    ]
    false_positives_df = (
        universe_df.filter(levels[0].may_hold(F.col("key")))
        .distinct()
        .subtract(members_df)
    )
    previous_keys_df = members_df
    while count := (
        false_positives_df := materialize(false_positives_df, "mistaken")
    ).count():
        levels.append(
            BloomFilter.of(
                false_positives_df, count, _LATER_ERROR_RATE, seed=len(levels)
            )
        )
        false_positives_df, previous_keys_df = (
            previous_keys_df.filter(levels[-1].may_hold(F.col("key"))),
            false_positives_df,
        )
    return FilterCascade(levels)
