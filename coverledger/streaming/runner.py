"""Structured Streaming helpers that publish each micro-batch to an output folder exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coverledger import storage
from coverledger.operators.sizing import count_files, files_per_batch
from coverledger.sinks.versions import OutputFolder, Version
from coverledger.sources.files import NO_FILE_AGE_LIMIT
from coverledger.sources.schemas import SCHEMAS
from coverledger.sources.tables import table_path

# Target number of micro-batches when replaying a table. Large tables may need more.
REPLAY_BATCHES = 3
# Smaller chunks don't justify the overhead of a separate file and task.
_MIN_CHUNK_ROWS = 5000


def watch_table(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the table's schema, with no file age limit."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**NO_FILE_AGE_LIMIT)
    return reader.option(
        "maxFilesPerTrigger", max_files or files_per_batch(spark)
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Replay a stored table as a stream to backfill a new streaming job's output.

    Files are streamed in place. If there are too few for several micro-batches, the table is first
    copied into smaller files; pass only the required ``columns`` to keep that copy small.
    """
    folder = table_path(data_dir, table)
    source_df = (
        spark.read.schema(SCHEMAS[table]).parquet(folder).select(*columns or ["*"])
    )
    num_files = count_files(source_df)
    if num_files < REPLAY_BATCHES:
        rows_per_batch = max(1, math.ceil(source_df.count() / REPLAY_BATCHES))
        chunks_per_batch = min(
            rows_per_batch // _MIN_CHUNK_ROWS + 1, spark.sparkContext.defaultParallelism
        )
        folder = storage.new_scratch_path(spark, "replay")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / chunks_per_batch)
        ).parquet(folder)
        num_files = sum(
            name.endswith(".parquet") for name in storage.list_names(spark, folder)
        )
    max_files = min(math.ceil(num_files / REPLAY_BATCHES), files_per_batch(spark))
    return watch_table(spark, folder, table, max_files).select(*source_df.columns)


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[Version, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> OutputFolder:
    """Run a streaming query, publishing one output version per micro-batch.

    Processes all available input and stops, or runs indefinitely if ``interval`` is set.

    On restart, Spark replays the in-progress batch. An uncommitted version is invisible to
    readers, so its batch is rewritten; a committed batch is detected by its label and skipped.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = OutputFolder(batch_df.sparkSession, output_dir)
        label = f"batch-{batch_id}"
        if (latest := output.latest()) and latest.label == label:
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with storage.scratch_scope(output.spark), output.publish(label) as version:
            write_batch(version, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/_checkpoint")
        .awaitTermination()
    )
    return OutputFolder(stream_df.sparkSession, output_dir)
