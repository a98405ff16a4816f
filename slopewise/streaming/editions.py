"""Incrementally update a table from source files, with a full rebuild when a source file is corrected.

Spark's file source discovers new files and assigns batch IDs. It tracks files by path only, so each file's size and
modification time are recorded in the `files` table. Merged rows cannot be retracted, so a modified or deleted file
triggers a rebuild as a new *edition* in its own directory. The previous edition stays readable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slopewise.sources.files import RemotePath
from slopewise.sources.tables import Table
from slopewise.streaming.sinks import StreamRun

_PREFIX = "edition-"
_FILE_VERSION_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


@dataclass(frozen=True)
class Edition:
    spark: SparkSession
    table: Table
    data_dir: str
    folder: str

    @staticmethod
    def open(
        spark: SparkSession, table: Table, data_dir: str, parent_dir: str
    ) -> Edition:
        """Open the latest edition in `parent_dir`, or start a new one if any tracked file was modified or deleted."""
        names = RemotePath(spark, parent_dir).visible_names()
        edition_id = max(
            (
                int(name.removeprefix(_PREFIX))
                for name in names
                if name.startswith(_PREFIX)
            ),
            default=1,
        )
        # The `content` column is not selected, so the files are listed but not read.
        source_files = spark.read.load(
            table.path(data_dir), "binaryFile", recursiveFileLookup=True
        ).select(*_FILE_VERSION_COLUMNS)
        if RemotePath(
            spark, f"{parent_dir}/{_PREFIX}{edition_id}/files"
        ).visible_names():
            tracked_files = spark.read.schema(source_files.schema).parquet(
                f"{parent_dir}/{_PREFIX}{edition_id}/files"
            )
            if tracked_files.subtract(source_files).isEmpty():
                source_files = source_files.subtract(tracked_files)
            else:
                edition_id += 1
        edition = Edition(spark, table, data_dir, f"{parent_dir}/{_PREFIX}{edition_id}")
        edition._note(source_files)
        return edition

    def catch_up(self, merge: Callable[[DataFrame, int], None]) -> None:
        """Call `merge` with each micro-batch of new rows and its ID. The last batch may be replayed after a failure."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Track any files that arrived after the initial listing.
            self._note(batch_df.select(*_FILE_VERSION_COLUMNS).distinct())
            merge(batch_df.drop("_metadata"), batch_id)

        stream = self.table.read_stream(self.spark, self.data_dir).select(
            "*", "_metadata"
        )
        StreamRun(self.spark, self.folder).for_each_batch(stream, merge_batch)

    def _note(self, file_versions: DataFrame) -> None:
        file_versions.hint("rebalance").write.parquet(f"{self.folder}/files", "append")
