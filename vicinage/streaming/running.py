"""Shared streaming helpers for deduplication and query execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vicinage.functions.times import as_instant
from vicinage.session import session_settings, task_count

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Settings are session-wide, so queries in different threads must start one at a time.
_START_LOCK = threading.Lock()


def deduplicate_stream(
    stream: DataFrame, id_column: str, time: str, lateness: str | None
) -> DataFrame:
    """Deduplicate by id and event time. ``time`` is interpreted as UTC and converted to an instant.

    Each Arrow batch is deduplicated first, so that a heavily redelivered row does not overload the
    single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    events = stream.mapInArrow(deduplicate_batches, stream.schema).withColumn(
        time, as_instant(time)
    )
    if lateness:
        events = events.withWatermark(time, lateness)
    return events.dropDuplicates([id_column, time])


def run(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    mode: str = "append",
) -> None:
    """Run the stream with ``write_batch`` as its sink. Interrupted batches replay on restart."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
    )
    spark = stream.sparkSession
    with _START_LOCK, session_settings(spark, _state_settings(spark)):
        query = writer.option("checkpointLocation", f"{output_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store and shuffle partition defaults that the session has not already set.

    Both are fixed when a query first starts, so they are set explicitly. State grows with the
    number of ids, so it is kept on disk in RocksDB.
    """
    defaults = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
