"""Checkpointed streaming sinks that restart without losing or duplicating data."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slopewise.sources.reports import ROUTE_COLUMN, with_route
from slopewise.sources.snapshots import SnapshotTable
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import is_local

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# IDs are never evicted, so keep state on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A query copies the session config on startup, so queries in different threads must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _apply_stream_defaults(
    spark: SparkSession, own: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set config defaults for queries started in this context, without overriding session settings."""
    defaults = {
        **(
            ROCKSDB_STATE_SETTINGS
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
            else {}
        ),
        **own,
    }
    if is_local(spark):
        # Spark never coalesces state partitions, and each of the default 200 opens its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming query with its output and checkpoint under `folder`, from which later runs resume.

    By default it processes the available data and returns. If `every` is a trigger interval such as '1 minute',
    it polls for new files until stopped. `settings` holds config defaults for this query only.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_progress"

    def append(
        self,
        name: str,
        stream: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append each row exactly once to the Parquet or JSON table `name`, and return that table."""
        path = f"{self.folder}/{name}"
        writer = stream.writeStream.format(file_format).option("path", path)
        self._run(writer.partitionBy(partition_by) if partition_by else writer)
        return self.spark.read.schema(stream.schema).load(path, file_format)

    def deliver(
        self, name: str, validated_df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Append valid rows and quarantine invalid ones based on `is_valid`, in a single commit per batch."""
        return self.append(name, with_route(validated_df), ROUTE_COLUMN, file_format)

    def keep_current(self, name: str, aggregated_df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with a low-cardinality streaming aggregate on each batch, and return the table."""
        table = SnapshotTable(
            f"{self.folder}/{name}", local_table(self.spark, [], aggregated_df.schema)
        )
        # Rewrite a replayed batch rather than skipping it: its state is only committed when the batch is consumed.
        self._run(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(
                lambda df, _: table.replace(df)
            )
        )
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a failure."""
        self._run(stream.writeStream.foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _STREAM_START_LOCK, _apply_stream_defaults(self.spark, self.settings):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
