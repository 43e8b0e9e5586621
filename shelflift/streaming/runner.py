"""Read a feed's landing folder as a stream and process it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelflift.incremental.months import append_by_month, get_month_partitions
from shelflift.session import apply_recommended_settings
from shelflift.sources.schemas import INPUT_SCHEMAS
from shelflift.sources.store import TableStore


@dataclass(frozen=True)
class LandingZone:
    """A landing folder with one subfolder per feed, and its ingestion settings.

    Producers must move a file in only once it is fully written, and never reuse a file name.

    Attributes:
        max_files: The maximum number of files per feed in a micro-batch. Defaults to all new files.
        interval: The trigger interval, such as ``"5 minutes"``. By default a job processes
            all available files and then stops.
    """

    folder: str
    max_files: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that ingests each file once, even if its modification time is old."""
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a feed's Parquet files as a stream, using its declared schema."""
        return (
            self.reader(spark)
            .schema(INPUT_SCHEMAS[feed])
            .parquet(f"{self.folder}/{feed}")
        )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table backed by an append-only log, ``<table>_log``.

    Aggregates affected by a micro-batch are recomputed from the log with the batch models and
    upserted, so a late or superseded row updates only the aggregates it contributes to.

    Attributes:
        entry_day: The day or week that an entry is aggregated into. Stored in the log as ``_day``.
        restate: Takes the log entries of the affected months and the new entries, and returns the
            recomputed aggregates and their keys.
        gather: Shuffle entries by month before logging. Unnecessary if read directly from files.
    """

    store: TableStore
    table: str
    entry_day: Column
    restate: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
    gather: bool = True

    def add(self, entries_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the log, unless already logged, and upsert the affected aggregates."""
        log_table = f"{self.table}_log"
        dated_df = entries_df.withColumn("_day", self.entry_day)
        commit_metadata = {"batch": str(batch_id)}
        append_by_month(
            self.store, log_table, dated_df, "_day", commit_metadata, gather=self.gather
        )
        log_df = self.store.read(log_table, get_month_partitions(dated_df, "_day"))
        self.store.upsert(self.table, *self.restate(log_df, dated_df))


def start_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    landing: LandingZone,
    store: TableStore,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query whose checkpoint is stored alongside its output tables.

    Args:
        process_batch: Called with each micro-batch and its id. The last batch may be replayed after
            a restart, so writes must be idempotent or record the batch id in their commit metadata.
    """
    apply_recommended_settings(stream_df.sparkSession)
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
