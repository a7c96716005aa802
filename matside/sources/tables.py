"""Read and write the Parquet tables used as job inputs and outputs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matside.schemas import INPUT_SCHEMAS, require_columns
from matside.session import session_settings
from matside.sources import files


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet path and validate it against the schema of the named input table."""
    return require_columns(spark.read.parquet(path), INPUT_SCHEMAS[table_name], path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which works even if it has no data files."""
    return spark.read.schema(schema).parquet(files.escape_glob(path))


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def ensure_min_parallelism(
    rows: DataFrame, partition_key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has fewer file splits than there are cores.

    A large input already has enough splits and is not shuffled. If ``rows`` is not itself a file scan, pass the
    underlying one as ``scan``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows if num_splits >= num_cores else rows.repartition(num_cores, partition_key)
    )


def use_high_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily switch to zstd, which compresses better than Spark's default codec. Use around large writes."""
    return session_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"})


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    stored_df = read_with_schema(rows.sparkSession, path, rows.schema)
    return stored_df.select(*rows.columns) if partition_by else stored_df
