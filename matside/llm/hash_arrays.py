"""A lookup table from 64-bit hashes to numeric values, stored as sorted arrays that workers memory-map.

Hashes are range-partitioned into shards of bounded size. Each shard is one uncompressed Arrow file containing the
sorted hashes and their dictionary-encoded rows of values. Lookups do not load the table onto a worker's heap, and all
workers on a machine share the OS page cache.

By default, each task that processes text maps the shards it needs. If the table is too large for one machine's page
cache, callers can use *routed* lookups, which shuffle the hashes to tasks that each map one shard at a time. Both modes
return the same results.
"""

import glob
import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.corpus import total_text_bytes
from matside.llm.hashing import mix
from matside.sources import files
from matside.sources.scratch import materialize

# Maximum size of a table copied to every executor when its storage cannot be memory-mapped in place.
MAX_COPIED_BYTES = 4 * 2**30

# Bytes of text whose hashes a task looks up in one batch.
_BLOCK_BYTES = 4 * arrays.MIB

# Memory maps a task caches per table, well below the per-process limit. Further shards are mapped on each use.
_KEPT_MAPPINGS = 4_096

# Sorted hashes and one row of values per hash.
Entries = tuple[np.ndarray, np.ndarray]

# A shard's sorted hashes, their dictionary codes, and the dictionary of distinct value rows.
Shard = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps hashes to one array per value column, with 0 for missing hashes.
Lookup = Callable[[np.ndarray], np.ndarray]


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hash. Sorted hashes produce sorted shard ids."""
    return (hashes >> 32) * shards >> 32


def _serialize_shard(hashes: np.ndarray, numbers: np.ndarray) -> bytes:
    row_hashes = np.zeros(len(hashes), np.uint64)
    for column in numbers.T:
        row_hashes = mix(row_hashes + column.view(np.uint64))
    unique_row_hashes, codes = np.unique(row_hashes, return_inverse=True)
    rows = np.empty((len(unique_row_hashes), numbers.shape[1]))
    rows[codes] = numbers
    encoded = pa.DictionaryArray.from_arrays(
        codes.astype(np.min_scalar_type(len(rows))),
        pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]),
    )
    batch = pa.record_batch({"hash": hashes, "numbers": encoded})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def write_hash_arrays(
    records: DataFrame, build_entries: Callable[[pa.Table], Entries], path: str
) -> None:
    """Group records by ``bucket`` (the shard id) and write each group's entries as a shard under a new directory."""

    def serialize_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": bucket["bucket"][:1],
                "content": [_serialize_shard(*build_entries(bucket))],
            }
        )

    shards = records.groupBy("bucket").applyInArrow(
        serialize_bucket, "shard long, content binary"
    )
    # The text writer preserves the raw bytes, works on any file system, and commits each file once despite retries.
    contents = shards.select("shard", F.col("content").cast("string"))
    contents.write.partitionBy("shard").text(path, compression="none")


def count_shard_files(spark: SparkSession, path: str) -> int:
    """Count the shard files of a stored table. Lookups treat a shard with no file as empty."""
    return files.count_entries(spark, path, "shard=*/part-*")


def _local_folder_resolver(
    spark: SparkSession, path: str, routed: bool
) -> Callable[[], str] | None:
    """Return a function that resolves the local directory from which a worker can memory-map the table.

    A mounted file system is used in place. For other storage, routed lookups need no directory because Spark sends
    each task its own shard, so this returns None. Without routing, the directory is copied once to each executor,
    up to ``MAX_COPIED_BYTES``.
    """
    uri = files.get_qualified_uri(spark, path)
    location = unquote(urlsplit(uri).path)
    if urlsplit(uri).scheme == "file":
        return lambda: location
    if routed:
        return None
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if file_system.getContentSummary(hadoop_path).getLength() > MAX_COPIED_BYTES:
        raise ValueError(
            f"{path} is too large to copy to every executor; mount its store, or choose routed lookups"
        )
    spark.sparkContext.addFile(uri, recursive=True)
    return lambda: SparkFiles.get(os.path.basename(location))


def _read_shard(source: pa.NativeFile | pa.Buffer | None, width: int) -> Shard:
    """Return zero-copy views of a shard file. ``source`` is None for an empty shard, which has no file."""
    if source is None:
        return np.empty(0, np.uint64), np.empty(0, np.uint8), np.empty((0, width))
    hashes, encoded = pa.ipc.open_stream(source).read_next_batch().columns
    return (
        hashes.to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary.values.to_numpy().reshape(-1, width),
    )


def _search_shard(shard: Shard, query_hashes: np.ndarray) -> np.ndarray:
    stored_hashes, codes, rows = shard
    if not len(stored_hashes):
        return np.zeros((len(query_hashes), rows.shape[1]))
    indices = np.minimum(
        np.searchsorted(stored_hashes, query_hashes), len(stored_hashes) - 1
    )
    return (
        rows.take(codes[indices], axis=0)
        * (stored_hashes[indices] == query_hashes)[:, None]
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``width`` values per hash, read by Spark from ``source`` or memory-mapped from ``folder``."""

    source: str
    shards: int
    width: int
    folder: Callable[[], str] | None
    routed: bool
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False)

    def map_shard(self, shard: int) -> Shard:
        """Memory-map one shard. The mapping stays valid as long as the result is referenced."""
        if paths := glob.glob(f"{glob.escape(self.folder())}/shard={shard}/part-*"):
            with pa.memory_map(paths[0]) as source:
                return _read_shard(source, self.width)
        if not os.path.isdir(self.folder()):
            raise FileNotFoundError(f"{self.folder()} is not visible to this worker")
        return _read_shard(None, self.width)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Look up a non-empty array of hashes in the memory-mapped table, searching each shard once, in order."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shards = shard_of(unique_hashes, self.shards)
        results = []
        for start, stop in pairwise(arrays.run_offsets(shards)):
            mapped = self._mapped.get(shard := int(shards[start])) or self.map_shard(
                shard
            )
            if len(self._mapped) < _KEPT_MAPPINGS:
                self._mapped[shard] = mapped
            results.append(_search_shard(mapped, unique_hashes[start:stop]))
        return np.concatenate(results).take(inverse, axis=0).T

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return one row per shard file, with the shard id in ``bucket`` and the file's bytes in ``content``."""
        shard_files = spark.read.load(
            self.source, "binaryFile", recursiveFileLookup=True
        )
        return shard_files.selectExpr(
            "bigint(regexp_extract(path, 'shard=([0-9]+)/[^/]*$')) AS bucket", "content"
        )

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Return each shard's distinct rows of ``numbers``, with the count of ``hashes`` that map to each."""

        def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (value for batch in batches for value in batch[0]):
                loaded = (
                    self.map_shard(shard.as_py())
                    if self.folder
                    else _read_shard(shard.as_buffer(), self.width)
                )
                _, codes, rows = loaded
                numbers = arrays.to_list_array(
                    rows.ravel(), np.arange(len(rows) + 1) * self.width
                )
                yield pa.record_batch(
                    {
                        "numbers": numbers,
                        "hashes": np.bincount(codes, minlength=len(rows)),
                    }
                )

        shards = (
            spark.range(self.shards)
            if self.folder
            else self.contents(spark).select("content")
        )
        return shards.mapInArrow(count_hashes, "numbers array<double>, hashes long")


def open_hash_arrays(
    spark: SparkSession, path: str, shards: int, width: int, routed: bool
) -> ShardedHashTable:
    """Open a table written by :func:`write_hash_arrays`."""
    return ShardedHashTable(
        files.escape_glob(path),
        shards,
        width,
        _local_folder_resolver(spark, path, routed),
        routed,
    )


def _route_lookups(
    doc_blocks: DataFrame,
    num_blocks: int,
    table: ShardedHashTable,
    hash_texts: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Shuffle each block's distinct hashes to their shards and return their ``numbers`` by ``block`` and ``bucket``."""

    def build_requests(block: pa.Table) -> pa.Table:
        hashes = np.unique(hash_texts(block["text"].combine_chunks()))
        requests = pa.table(
            arrays.pack_by_bucket(
                shard_of(hashes, table.shards), hash=hashes.view(np.int64)
            )
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def resolve_requests(requests: pa.Table, shard: Shard) -> pa.Table:
        values = _search_shard(
            shard, arrays.flatten_values(requests["hash"]).view(np.uint64)
        )
        offsets = (
            arrays.sizes_to_offsets(arrays.list_sizes(requests["hash"])) * table.width
        )
        return requests.select(["block", "bucket"]).append_column(
            "numbers", arrays.to_list_array(values.ravel(), offsets)
        )

    def query_mapped_shard(requests: pa.Table) -> pa.Table:
        return resolve_requests(
            requests, table.map_shard(requests["bucket"][0].as_py())
        )

    def query_shuffled_shard(requests: pa.Table, shard_file: pa.Table) -> pa.Table:
        return resolve_requests(
            requests,
            _read_shard(
                shard_file["content"][0].as_buffer() if len(shard_file) else None,
                table.width,
            ),
        )

    # When the text is much larger than the table, salt the requests to spread each shard's load over several tasks.
    num_replicas = math.ceil(num_blocks / table.shards / 4)
    schema = "block long, bucket long, numbers array<double>"
    requests = doc_blocks.groupBy("block").applyInArrow(
        build_requests, "bucket long, hash array<long>, block long"
    )
    by_shard = requests.withColumn("copy", F.col("block") % num_replicas).groupBy(
        "bucket", "copy"
    )
    if table.folder:
        return by_shard.applyInArrow(query_mapped_shard, schema)
    shards = table.contents(doc_blocks.sparkSession).withColumn(
        "copy", F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
    )
    return by_shard.cogroup(shards.groupBy("bucket", "copy")).applyInArrow(
        query_shuffled_shard, schema
    )


def map_with_lookups(
    docs: DataFrame,
    lookup_specs: Sequence[tuple[ShardedHashTable, Callable[[pa.Array], np.ndarray]]],
    transform: Callable[[pa.RecordBatch, Sequence[Lookup]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to blocks of rows with a ``text`` column, passing it one ``Lookup`` per table.

    Each entry in ``lookup_specs`` pairs a table with a function that must map a block's texts to exactly the hashes
    ``transform`` will look up in that table. These functions are used only for routed lookups.
    """
    if not any(table.routed for table, _ in lookup_specs):

        def transform_local(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookups = [table.lookup for table, _ in lookup_specs]
            return (
                transform(block, lookups)
                for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES)
            )

        return docs.mapInArrow(transform_local, schema)

    def transform_routed(block: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup(index: int, hashes: np.ndarray) -> np.ndarray:
            numbers = arrays.flatten_values(
                responses.filter(pc.field("need") == index).sort_by("bucket")["numbers"]
            )
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            return numbers.reshape(len(unique_hashes), -1).take(inverse, axis=0).T

        (batch,) = block.combine_chunks().to_batches()
        return pa.table(
            transform(
                batch, [partial(lookup, index) for index in range(len(lookup_specs))]
            )
        )

    num_blocks = 1 + (total_text_bytes(docs) + 8 * docs.count()) // _BLOCK_BYTES
    doc_blocks = materialize(
        docs.withColumn(
            "block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_blocks)
        ),
        "blocks",
    )
    responses = (
        _route_lookups(doc_blocks, num_blocks, *spec).withColumn("need", F.lit(index))
        for index, spec in enumerate(lookup_specs)
    )
    by_block = doc_blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, responses).groupBy("block")
    )
    return by_block.applyInArrow(transform_routed, schema)
