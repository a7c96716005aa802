"""Start streaming jobs, and replay a stored log through a job as a backfill.

A job is a function that takes a stream and an output directory and returns a ``DataStreamWriter``. No job uses
a watermark, because results and corrections arrive weeks late and none of them may be dropped.
"""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matside.session import (
    estimate_partition_count,
    session_settings,
    get_shuffle_partitions,
)
from matside.sources import files
from matside.sources.scratch import scratch_scope
from matside.sources.tables import empty_df, read_with_schema, write_table

# State is never evicted, so keep it on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

MAX_BATCH_BYTES = 8 * 2**30

# The default number of deliveries that a stored log is split into for replay.
DEFAULT_NUM_DELIVERIES = 3

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def start(
    job: StreamingJob,
    stream: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming job with its checkpoint under ``output``.

    With a ``trigger_interval`` such as ``1 minute``, the job keeps running; otherwise it processes the available
    data and stops. The first run fixes the number of state ``partitions``, which defaults to the session's
    shuffle partition count.
    """
    spark = stream.sparkSession
    writer = job(stream, output).option("checkpointLocation", f"{output}/checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    parallelism_settings = {
        "spark.sql.shuffle.partitions": str(
            partitions or get_shuffle_partitions(spark)
        ),
        # Without this cap, file listing launches one task per file in the batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    with session_settings(spark, _STATE_STORE_SETTINGS | parallelism_settings):
        return writer.start()


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps the micro-batch size, however large the backlog is."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subdirectories."""
    return (
        create_rate_limited_reader(spark)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def get_batch_file_uris(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Read the ``uri`` of every file in a micro-batch from the checkpoint of a job with a single file source.

    The batch DataFrame itself exposes only the files that produced at least one row.
    """

    def read_log_offset(batch_number: int) -> int:
        return json.loads(
            files.read_bytes(
                spark, f"{output}/checkpoint/offsets/{batch_number}"
            ).splitlines()[-1]
        )["logOffset"]

    log_offsets = range(
        read_log_offset(batch_id - 1) + 1 if batch_id else 0,
        read_log_offset(batch_id) + 1,
    )
    log_paths = [
        f"{files.escape_glob(output)}/checkpoint/sources/0/{{{offset},{offset}.compact}}"
        for offset in log_offsets
    ]
    entries_df = spark.read.schema("path string, batchId long").json(log_paths)
    return entries_df.filter(F.col("batchId").isin(*log_offsets)).selectExpr(
        "path AS uri"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], cache: bool = True
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, then clean up. Disable ``cache`` if it reads the batch only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df.persist() if cache else batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_batch)


def append_batch(
    df: DataFrame, table_path: str, batch_id: int, *partition_by: str
) -> None:
    """Append a micro-batch to a table. Each batch has its own partition directory, so retries are idempotent."""
    write_table(df, f"{table_path}/batch_id={batch_id}", partition_by)


def read_append_table(
    spark: SparkSession, table_path: str, schema: StructType
) -> DataFrame:
    """Read all rows written by :func:`append_batch`, or return an empty DataFrame before the first batch."""
    if not files.exists(spark, table_path):
        return empty_df(spark, schema)
    return read_with_schema(spark, table_path, schema).select(*schema.names)


def assign_delivery_numbers(
    log_df: DataFrame,
    arrival_order: Column,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> tuple[Column, int]:
    """Return a column that buckets a log into roughly equal deliveries by arrival order, and the log's row count."""
    quantiles = [delivery / num_deliveries for delivery in range(1, num_deliveries + 1)]
    arrivals_df = log_df.select(arrival_order.alias("arrival"))
    boundaries, row_count = arrivals_df.agg(
        F.percentile_approx("arrival", quantiles), F.count("*")
    ).first()
    return (
        sum(
            (
                (arrival_order > F.lit(boundary)).cast("int")
                for boundary in (boundaries or [])[:-1]
            ),
            F.lit(0),
        ),
        row_count,
    )


def run_staged_deliveries(
    job: StreamingJob,
    stream: DataFrame,
    output: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
    partitions: int | None = None,
) -> None:
    """Move each delivery from ``output/staged`` to ``output/inbox`` and run the job until it has caught up.

    The job stops and restarts from its checkpoint between deliveries, as it would under a scheduler.
    """
    spark = stream.sparkSession
    for delivery in range(num_deliveries):
        if files.exists(spark, staged_path := f"{output}/staged/delivery={delivery}"):
            files.move(spark, staged_path, f"{output}/inbox/delivery-{delivery}")
        start(job, stream, output, partitions=partitions).awaitTermination()


def replay(
    job: StreamingJob,
    log_df: DataFrame,
    output: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a stored log through a job in its stored row order. ``output`` must be a new directory."""
    spark = log_df.sparkSession
    numbered_df = log_df.withColumn("arrival", F.monotonically_increasing_id())
    delivery_col, row_count = assign_delivery_numbers(
        numbered_df, F.col("arrival"), num_deliveries
    )
    write_table(
        numbered_df.select(*log_df.columns, delivery_col.alias("delivery")),
        f"{output}/staged",
        ["delivery"],
    )
    files.make_folder(spark, f"{output}/inbox")
    run_staged_deliveries(
        job,
        read_parquet_stream(spark, f"{output}/inbox", log_df.schema),
        output,
        num_deliveries,
        estimate_partition_count(spark, row_count),
    )
