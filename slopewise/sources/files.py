"""Read and write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


class RemotePath:
    """A path on a local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._name = spark, path
        self._path = self._hadoop_class("Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def visible_names(self) -> list[str]:
        """List directory entries, excluding the names Spark ignores (those starting with `_` or `.`)."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if not name.startswith(("_", "."))]

    def read_text(self) -> str | None:
        """Return the file contents as text, or None if the file does not exist."""
        if not self.is_file():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Replace the contents via a temporary file, so an interruption leaves either the old or the new text."""
        temp_path = RemotePath(self._spark, f"{self._name}.draft")
        temp_path.write_text(text)
        temp_path.move_onto(self)

    def move_onto(self, target: RemotePath) -> None:
        """Rename this file to `target`, overwriting it. Atomic on file systems that support it, such as HDFS."""
        if not target.exists() and self._system.rename(self._path, target._path):
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
