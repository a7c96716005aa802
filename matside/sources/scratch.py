"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matside.sources import files
from matside.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="matside-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    Each downstream query then gets column pruning and predicate pushdown, and Spark knows the table's actual size
    when it decides whether to broadcast it.
    """
    path = new_scratch_path(rows.sparkSession, label)
    _tables_in_scope.get([]).append(path)
    return write_table(rows, path, partition_by)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a narrow DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete only the tables that :func:`materialize` created inside the block.

    Use around work that writes its own output, such as a job or a micro-batch. Yields a function like
    :func:`materialize` for tables that must outlive the block.
    """
    outer_scope_paths = _tables_in_scope.get([])

    def materialize_in_outer_scope(rows: DataFrame, label: str) -> DataFrame:
        path = new_scratch_path(spark, label)
        outer_scope_paths.append(path)
        return write_table(rows, path)

    scope_paths: list[str] = []
    token = _tables_in_scope.set(scope_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _tables_in_scope.reset(token)
        for table_path in scope_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, table_path)
            file_system.delete(hadoop_path, True)
