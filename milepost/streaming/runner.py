"""Exactly-once processing of streaming micro-batches into the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.sizing import bounded_splits
from milepost.sources.inbox import STREAM_READ_OPTIONS
from milepost.storage.declaration import Table
from milepost.storage.warehouse import ConcurrentWrite, Transaction, Warehouse

log = logging.getLogger(__name__)

BatchJob = Callable[[Transaction, DataFrame], object]

_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    Attributes:
        interval: Processing-time trigger interval, such as "5 minutes". If unset, the stream
            processes all available files and stops.
        max_batch_files: Maximum number of files per batch.
        max_batch_bytes: Maximum bytes per batch, instead of a file limit. Files are never split.
    """

    interval: str | None = None
    max_batch_files: int | None = None
    max_batch_bytes: int | None = None

    @property
    def limits(self) -> dict[str, int]:
        """Rate limit options for a file source."""
        options = {
            "maxFilesPerTrigger": self.max_batch_files,
            "maxBytesPerTrigger": self.max_batch_bytes,
        }
        return {option: limit for option, limit in options.items() if limit}

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def read_record_stream(
    spark: SparkSession, folder: str, table: Table, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a directory using a raw table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(**STREAM_READ_OPTIONS, **trigger_config.limits).parquet(
        folder
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: DataFrame,
    job: BatchJob,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Run `job` on each micro-batch of `source`, resuming from the named stream's checkpoint.

    Spark replays the last batch after a crash. The batch ID is committed atomically with the
    table changes, so a batch that was already committed is detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            if tx.progress(name) != batch_id:
                job(tx, batch)
                tx.record_progress(name, batch_id)

    def process_batch_with_retries(batch: DataFrame, batch_id: int) -> None:
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return process_batch(batch, batch_id)
            except ConcurrentWrite as conflict:
                log.warning(
                    "%s repeats batch %d after a conflict on %s",
                    name,
                    batch_id,
                    conflict,
                )
        return process_batch(batch, batch_id)

    # A streaming query captures the session configuration when it starts.
    with bounded_splits(warehouse.spark):
        return (
            source.writeStream.foreachBatch(process_batch_with_retries)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger_config.trigger)
            .start()
        )
