"""Enrich wide rows with a few columns from lookup tables that are too large to broadcast.

A regular join shuffles every column of every row once per table, and loses the row locality that helps compression.
This module packs adjacent rows into compressed *blocks*, joins only each block's distinct keys to the lookup tables,
and groups the results with their block in one shuffle. Deduplicating the keys within each block avoids join skew.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matside.session import session_settings
from matside.sources.scratch import materialize

# Flush a block once its buffered rows reach this in-memory size.
BLOCK_BYTES = 8 * 2**20

_BLOCKS_PER_TASK = 12


def _pack_blocks(
    rows: DataFrame, keys: dict[str, list[str]], drop: Sequence[str]
) -> DataFrame:
    """Return one row per block, with an array of distinct keys per lookup. Packed rows store indices into the arrays."""

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table, key_arrays = pa.Table.from_batches(batches), {}
        indexed = table.append_column("_row", pa.array(np.arange(len(table))))
        for name, columns in keys.items():
            groups = indexed.group_by(columns, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            key_indices = np.empty(len(table), np.int32)
            key_indices[row_indices.flatten().to_numpy()] = (
                row_indices.value_parent_indices().to_numpy()
            )
            table = table.append_column(name, pa.array(key_indices))
            distinct_keys = groups.select(columns).to_struct_array().combine_chunks()
            key_arrays[name] = pa.ListArray.from_arrays(
                [0, len(distinct_keys)], distinct_keys
            )
        table, stream = table.drop_columns(list(drop)), pa.BufferOutputStream()
        int_encodings = {
            field.name: "BYTE_STREAM_SPLIT"
            for field in table.schema
            if pa.types.is_integer(field.type)
        }
        dict_columns = [
            name for name in table.column_names if name not in int_encodings
        ]
        pq.write_table(
            table,
            stream,
            compression="zstd",
            compression_level=6,
            use_dictionary=dict_columns,
            column_encoding=int_encodings,
        )
        return pa.record_batch(
            {"_rows": [stream.getvalue().to_pybytes()], **key_arrays}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffer_bytes := buffer_bytes + batch.nbytes) >= BLOCK_BYTES:
                yield build_block(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield build_block(buffer)

    schema = StructType().add("_rows", "binary")
    for name, columns in keys.items():
        schema.add(name, ArrayType(rows.select(*columns).schema.toNullable()))
    return rows.mapInArrow(pack_partition, schema).withColumn(
        "_block", F.monotonically_increasing_id()
    )


class RowBlocks:
    """Rows stored in compressed blocks. Each keyword argument maps a lookup column to its join key columns.

    The key columns in ``drop`` are used only for lookups and are excluded from the result.
    """

    def __init__(
        self, rows: DataFrame, drop: Sequence[str] = (), **keys: Sequence[str]
    ):
        self._schema = rows.drop(*drop).schema
        self._keys = {name: list(columns) for name, columns in keys.items()}
        # Parquet is read in batches of thousands of records, so limit how many of these large records a file holds.
        with session_settings(
            rows.sparkSession,
            {"spark.sql.files.maxRecordsPerFile": str(_BLOCKS_PER_TASK)},
        ):
            self._blocks = materialize(
                _pack_blocks(rows, self._keys, drop), "row-blocks"
            )

    def keys(self, name: str) -> DataFrame:
        """Return the join keys for the lookup column ``name``. The result may contain duplicates."""
        return self._blocks.select(F.inline(name))

    def look_up(self, **tables: DataFrame) -> DataFrame:
        """Return the rows with each lookup column joined from its table, or null where the key is unmatched.

        Each table must have one row per key. Keys are compared with null-safe equality.
        """
        names = list(self._keys)
        spark = self._blocks.sparkSession

        def unpack_block(block_parts: pa.Table) -> pa.Table:
            rows = pq.ParquetFile(
                pa.BufferReader(block_parts["_rows"].drop_null()[0].as_buffer())
            ).read(use_threads=False)
            for name in names:
                matched = block_parts.select(["_place", name]).drop_null()
                values = matched[name].take(
                    pc.index_in(rows[name], matched["_place"].combine_chunks())
                )
                rows = rows.drop_columns(name).append_column(name, values)
            return rows

        block_parts = self._blocks.select("_block", "_rows")
        for name in names:
            block_parts = block_parts.unionByName(
                self._found(name, tables[name]), allowMissingColumns=True
            )
        # Set the partition count explicitly: AQE would size tasks by compressed bytes and give each too many rows.
        num_blocks = self._blocks.count()
        num_partitions = max(
            math.ceil(num_blocks / _BLOCKS_PER_TASK),
            min(num_blocks, spark.sparkContext.defaultParallelism),
            1,
        )
        schema = StructType(
            [*self._schema, *(tables[name].schema[name] for name in names)]
        ).toNullable()
        return (
            block_parts.repartition(num_partitions, "_block")
            .groupBy("_block")
            .applyInArrow(unpack_block, schema)
        )

    def _found(self, name: str, table: DataFrame) -> DataFrame:
        block_keys = self._blocks.select(
            "_block", F.posexplode(name).alias("_place", "_key")
        )
        join_conditions = [
            F.col("_key")[column].eqNullSafe(F.col(column))
            for column in self._keys[name]
        ]
        # Spark underestimates array sizes, so hint a sort-merge join to keep it from broadcasting the exploded keys.
        return block_keys.join(table.hint("merge"), join_conditions).select(
            "_block", "_place", name
        )
