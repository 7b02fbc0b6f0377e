"""Read input directories as streams and process them with ``foreachBatch``."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.sources.landing import ANY_FILE_AGE
from closebell.sources.scratch import scratch_path, scratch_scope
from closebell.sources.store import Store, read_table
from closebell.tables import TableSpec

BatchFunction = Callable[[Store, DataFrame], None]


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under a directory, regardless of file age."""
    reader = spark.readStream.schema(spec.schema).options(
        recursiveFileLookup=True, **ANY_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay(df: DataFrame, spec: TableSpec, num_batches: int = 2) -> DataFrame:
    """Replay ``df`` as a stream of unordered micro-batches, to backfill a new job."""
    spark = df.sparkSession
    input_dir = scratch_path(spark)
    bucket = F.pmod(F.xxhash64(*spec.columns), F.lit(num_batches))
    df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(input_dir)
    num_files = len(spark.read.schema(spec.schema).parquet(input_dir).inputFiles())
    return read_inbox(spark, input_dir, spec, math.ceil(num_files / num_batches))


def replay_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, num_batches: int = 2
) -> DataFrame:
    """Replay a table as a stream. Exports with at least one file per batch are read in place."""
    df = read_table(spark, data_dir, spec)
    num_files = len(df.inputFiles())
    if num_files < num_batches or Store(spark, data_dir).exists():
        return replay(df, spec, num_batches)
    return read_inbox(
        spark, spec.export_path(data_dir), spec, math.ceil(num_files / num_batches)
    )


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_fn: BatchFunction,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the store's checkpoint for ``name``.

    ``interval`` is a processing-time trigger such as ``"1 hour"``. If omitted, the query processes
    all available data and stops.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(store.spark):
            batch_fn(store, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    ).start()
