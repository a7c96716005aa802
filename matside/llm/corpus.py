"""Shared helpers for corpus operators: document row keys and cleanup of intermediate data.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Either may be null, and duplicate rows are allowed.
Other columns may have any name, since operators work on their own projection of these two.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.operators.skew import find_hot_keys
from matside.session import (
    estimate_partition_count,
    session_settings,
    get_shuffle_partitions,
)
from matside.sources.scratch import scratch_scope

# Replaces null ids in sorts and joins, so they sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Rows that match on these columns of :func:`select_with_row_key` are duplicates and get the same result.
ROW_KEY = ["id", "text_hash"]

# Materializes a DataFrame under a label and returns the stored table.
Store = Callable[[DataFrame, str], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 2 MB for this session, unless a limit is already set.

    A reused worker retains the memory allocated for its largest batch, and Spark's default allows very large batches.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "2m"))


def coalesce_id(column: str) -> Column:
    """Cast an id column to bigint, replacing nulls with ``NULL_ID_SENTINEL``."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's ``ROW_KEY`` along with the given columns."""
    return docs.select(
        coalesce_id("doc_id").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        *columns
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, *columns: Column | str
) -> DataFrame:
    """Left-join ``columns`` of a corpus to ``findings``, which has one row per ``ROW_KEY``. Hot ids are salted."""
    keyed_docs = select_with_row_key(docs, *columns)
    hot = find_hot_keys(keyed_docs, "id")
    if not hot:
        return keyed_docs.join(findings, ROW_KEY, "left")
    # Duplicate rows differ only in location, so the salt includes the partition id. Any salt gives the same result.
    salted = keyed_docs.withColumn(
        "piece",
        F.pmod(F.xxhash64("text_hash", F.spark_partition_id()), hot.piece_count()),
    )
    return salted.join(
        findings.withColumn("piece", hot.every_piece()), [*ROW_KEY, "piece"], "left"
    ).drop("piece")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.select(F.sum(F.octet_length("text"))).first()[0] or 0


def size_store_for_rows(store: Store, num_rows: int) -> Store:
    """Wrap ``store`` to scale the file count to an input of ``num_rows`` rows, avoiding small files."""

    def store_compacted(df: DataFrame, label: str) -> DataFrame:
        num_files = estimate_partition_count(df.sparkSession, num_rows)
        return store(
            (
                df.repartition(num_files)
                if num_files < get_shuffle_partitions(df.sparkSession)
                else df
            ),
            label,
        )

    return store_compacted


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Clean up an operator's intermediate data, retaining only the tables passed to the yielded function.

    Shuffle files are deleted as soon as their downstream table is written, and intermediate tables on exit.
    """
    batch_settings = {_BATCH_BYTES_SETTING: spark.conf.get(_BATCH_BYTES_SETTING, "16m")}
    with session_settings(spark, _SHUFFLE_CLEANUP | batch_settings), scratch_scope(
        spark
    ) as store:
        yield store
