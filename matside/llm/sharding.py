"""Store a corpus as shards of nearly equal size, and rebalance them without rewriting most of it.

Every record is hashed into one of a fixed number of virtual slots. Spark sums the bytes per slot, and a small versioned
map assigns slots to shards. Rebalancing updates that map and rewrites only the records in reassigned slots.

Records are hashed by text, so duplicates share a shard. The exception is a skewed text whose duplicates would not fit
in one shard: it *overflows*, and its records are distributed across all slots by id.
"""

import heapq
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matside.sources import files
from matside.sources.tables import read_with_schema

# Limits the size of the slot map, which is collected to the driver and sent with every task.
MAX_SLOTS = 2**18


def record_size(text: Column) -> Column:
    """Return the UTF-8 size of a text plus one separator byte. A null text has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _virtual_slot(slots: int, skewed_hashes: Sequence[int]) -> Column:
    text_hash = F.xxhash64("text")
    return F.pmod(
        F.when(text_hash.isin(*skewed_hashes), F.xxhash64("doc_id")).otherwise(
            text_hash
        ),
        slots,
    ).cast("int")


def _find_skewed_hashes(
    docs: DataFrame, slot_bytes: Sequence[int], max_shards: int
) -> list[int]:
    """Return the hashes of texts whose duplicates exceed ``1 / max_shards`` of the total size.

    There are always fewer than ``max_shards`` such texts.
    """
    target_bytes = sum(slot_bytes) / max_shards
    if not (
        hot_slots := [
            slot for slot, size in enumerate(slot_bytes) if size > target_bytes
        ]
    ):
        return []
    by_hash = docs.filter(_virtual_slot(len(slot_bytes), []).isin(hot_slots)).groupBy(
        F.xxhash64("text")
    )
    skewed_df = by_hash.agg(
        (F.sum(record_size(F.col("text"))) > target_bytes).alias("overflows")
    ).filter("overflows")
    return sorted(text_hash for text_hash, _ in skewed_df.collect())


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Index ``values`` by each row's ``virtual_slot``. The optimizer constant-folds the list."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")[
        F.col("virtual_slot")
    ]


def balance_shards(
    slot_bytes: Sequence[int], shards: int, previous: Sequence[int] | None = None
) -> list[int]:
    """Assign each slot to a shard, keeping its ``previous`` shard if that has room within an equal share of the bytes.

    The remaining slots are assigned greedily, largest first, to the least loaded shard.
    """
    target = sum(slot_bytes) / shards
    shard_of = [0] * len(slot_bytes)
    loads = [0] * shards
    unassigned = []
    for slot in sorted(range(len(slot_bytes)), key=lambda slot: -slot_bytes[slot]):
        shard = previous[slot] if previous else shards
        if shard < shards and (
            loads[shard] + slot_bytes[slot] <= target
            or not (loads[shard] and slot_bytes[slot])
        ):
            shard_of[slot] = shard
            loads[shard] += slot_bytes[slot]
        else:
            unassigned.append(slot)
    load_heap = sorted(zip(loads, range(shards)))
    for slot in unassigned:
        load, shard_of[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard_of[slot]))
    return shard_of


def _new_folder(version: int) -> str:
    return f"records/{version}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SlotMap:
    """One version of the layout: each slot's size in bytes, its shard, and the version that last wrote its records."""

    folders: Sequence[str]
    shards: int
    slot_bytes: Sequence[int]
    shard_of: Sequence[int]
    written_in: Sequence[int]
    overflowing: Sequence[int]
    schema: dict
    max_shards: int = MAX_SLOTS

    @property
    def version(self) -> int:
        """The version number, starting at 1. Every version adds one folder."""
        return len(self.folders)

    def rebalanced(self, shards: int) -> "SlotMap":
        """Return the next version of the map, rebalanced to the given number of shards."""
        shard_of = balance_shards(self.slot_bytes, shards, self.shard_of)
        version = self.version + 1
        written_in = [
            v if old == new else version
            for old, new, v in zip(self.shard_of, shard_of, self.written_in)
        ]
        folders = [*self.folders, _new_folder(version)]
        return replace(
            self,
            folders=folders,
            shards=shards,
            shard_of=shard_of,
            written_in=written_in,
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """A versioned corpus stored as ``maps/VERSION.json`` and Parquet files under ``records/VERSION-*/shard=N``.

    A version is committed once its map is written, so an interrupted write is safe to retry. Earlier versions stay
    readable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def versions(self) -> int:
        """Return the latest version number, or 0 if nothing is stored."""
        return files.count_entries(self.spark, f"{self.path}/maps", "[0-9]*.json")

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the slot map for ``version``, defaulting to the latest."""
        return SlotMap(
            **files.read_json_record(
                self.spark, f"{self.path}/maps/{version or self.versions()}.json"
            )
        )

    def write(
        self,
        docs: DataFrame,
        shards: int,
        slots: int = 4_096,
        max_shards: int | None = None,
    ) -> SlotMap:
        """Write all rows and columns of a corpus as the first version.

        ``max_shards`` is the upper limit for :meth:`rebalance`. It defaults to 16 times ``shards``, capped at
        ``slots``. A text overflows if its duplicates exceed the size of one shard at that shard count.

        Null texts, empty texts and null ids are ordinary records, and duplicate rows are all kept in the same slot.
        Long texts are never split. No shard exceeds an equal share by more than its largest slot. Some shards stay
        empty if there are too few distinct records, and all do if the input is empty.
        """
        max_shards = max_shards or min(16 * shards, slots)
        if not 1 <= shards <= max_shards <= slots <= MAX_SLOTS:
            raise ValueError(
                f"1 <= shards <= max_shards <= slots <= {MAX_SLOTS} must hold"
            )
        if self.versions():
            raise FileExistsError(self.path)

        def compute_slot_bytes(skewed_hashes: Sequence[int]) -> list[int]:
            by_slot = docs.groupBy(_virtual_slot(slots, skewed_hashes))
            bytes_by_slot = dict(
                by_slot.agg(F.sum(record_size(F.col("text")))).collect()
            )
            return [bytes_by_slot.get(slot, 0) for slot in range(slots)]

        slot_bytes = compute_slot_bytes([])
        if skewed_hashes := _find_skewed_hashes(docs, slot_bytes, max_shards):
            slot_bytes = compute_slot_bytes(skewed_hashes)
        records = docs.select(
            F.struct("*").alias("record"),
            _virtual_slot(slots, skewed_hashes).alias("virtual_slot"),
        )
        folders = [_new_folder(1)]
        shard_of = balance_shards(slot_bytes, shards)
        schema = records.schema.jsonValue()
        slot_map = SlotMap(
            folders,
            shards,
            slot_bytes,
            shard_of,
            [1] * slots,
            skewed_hashes,
            schema,
            max_shards,
        )
        return self._commit(records, slot_map)

    def rebalance(self, shards: int) -> SlotMap:
        """Write a new version with the given number of shards. Only the slots that change shard are rewritten."""
        current_map = self.slot_map()
        if not 1 <= shards <= current_map.max_shards:
            raise ValueError(
                f"shards must be from 1 to {current_map.max_shards}, the max_shards that it was written for"
            )
        new_map = current_map.rebalanced(shards)
        moved_df = self._records(current_map).filter(
            _lookup_by_slot(new_map.written_in) == new_map.version
        )
        return self._commit(moved_df.select("record", "virtual_slot"), new_map)

    def read(self, version: int | None = None) -> DataFrame:
        """Read every ``record`` (a struct of the input columns) with its ``shard`` and ``virtual_slot``."""
        return self._records(self.slot_map(version)).drop("file", "row")

    def read_numbered(
        self, *columns: Column | str, version: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add a contiguous, zero-based ``position`` within each shard, ordered by slot and id.

        A slot's records are contiguous within each file, so a position is the file's row index plus an offset. Only
        one row per slot and file is sorted. If given, ``columns`` derived from ``record`` are selected in its place
        before any shuffle.
        """
        records = self._records(self.slot_map(version))
        run_keys = ["shard", "virtual_slot", "file"]
        runs = records.groupBy(*run_keys).agg(
            F.count("*").alias("rows"), F.min("row").alias("first")
        )
        part_number = F.regexp_extract("file", "^part-([0-9]+)", 1).cast("long")
        cumulative_rows = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("virtual_slot", part_number, "file")
        )
        offsets = runs.select(
            *run_keys,
            (cumulative_rows - F.col("rows") - F.col("first")).alias("offset"),
        )
        projected_df = records.select(
            F.struct(*columns or ["record"]).alias("wanted"), *run_keys, "row"
        )
        return projected_df.join(offsets, run_keys).selectExpr(
            "wanted.*", "shard", "virtual_slot", "row + offset AS position"
        )

    def _records(self, slot_map: SlotMap) -> DataFrame:
        schema = StructType.fromJson(slot_map.schema).add("shard", "integer")
        version_dfs = (
            read_with_schema(
                self.spark, f"{self.path}/{slot_map.folders[version - 1]}", schema
            )
            .filter(_lookup_by_slot(slot_map.written_in) == version)
            .selectExpr(
                "record",
                "shard",
                "virtual_slot",
                "_metadata.file_name AS file",
                "_metadata.row_index AS row",
            )
            for version in sorted(set(slot_map.written_in))
        )
        return reduce(DataFrame.union, version_dfs)

    def _commit(self, records: DataFrame, slot_map: SlotMap) -> SlotMap:
        # The sort uses range partitioning, so a large shard, or even a large slot, is split across write tasks.
        sharded_df = records.withColumn("shard", _lookup_by_slot(slot_map.shard_of))
        writer = sharded_df.orderBy(
            "shard", "virtual_slot", "record.doc_id"
        ).write.partitionBy("shard")
        writer.parquet(f"{self.path}/{slot_map.folders[-1]}")
        files.write_json_record(
            self.spark, f"{self.path}/maps/{slot_map.version}.json", asdict(slot_map)
        )
        return slot_map
