"""Helpers for reading Parquet feeds as streams and processing them with ``foreachBatch``."""

import posixpath
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmate.session import ROCKSDB_STATE_STORE_CONF, is_local, preferring
from shelfmate.sources import filesystem
from shelfmate.sources.live_tables import LiveTables
from shelfmate.sources.scratch import Sized, new_folder, scratch_scope, write_with_stats

MAX_FILES_PER_BATCH = 10_000

BatchReducer = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    if filesystem.is_file(spark, location):
        # The file source only accepts directories and glob patterns.
        parent_dir, filename = posixpath.split(location)
        location = f"{parent_dir}/{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)


def consume(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[Sized, int], None],
    interval: str | None = None,
    reducer: BatchReducer = _identity,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's reduced updates and ID.

    With an ``interval`` such as "1 minute" the query runs until stopped; otherwise it ends after
    processing all available data. On restart, the last batch may be replayed with the same ID.
    """
    spark = stream_df.sparkSession

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize the batch so the stateful operators run exactly once. Reading it back in
            # the caller's session restores AQE, which is disabled for streaming queries.
            path = new_folder(spark)
            reduced_df = reducer(rows)
            batch = write_with_stats(reduced_df, path)
            process_batch(
                replace(
                    batch, frame=spark.read.schema(reduced_df.schema).parquet(path)
                ),
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with preferring(spark, {} if is_local(spark) else ROCKSDB_STATE_STORE_CONF):
        return writer.start(checkpointLocation=checkpoint_dir)


def consume_into(
    tables: LiveTables,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Sized], None],
    interval: str | None = None,
    reducer: BatchReducer = _identity,
) -> StreamingQuery:
    """Like ``consume``, but commit each batch to the live tables atomically and exactly once."""

    def process_batch_once(rows: Sized, batch_id: int) -> None:
        last_batch_id = tables.last_batch(stream_name)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"checkpoint {stream_name} is older than the tables in {tables.root}"
            )
        if batch_id > last_batch_id:
            with tables.batch(stream_name, batch_id):
                process_batch(rows)

    return consume(
        stream_df,
        f"{tables.root}/_checkpoints/{stream_name}",
        process_batch_once,
        interval,
        reducer,
    )
