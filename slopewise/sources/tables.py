"""Batch and streaming readers for Parquet tables with declared schemas, and DataFrames built from local rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from slopewise.functions.columns import quoted
from slopewise.sources.files import RemotePath

# Approximate micro-batch size per core, so that a large backlog is processed in restartable steps.
STREAM_BYTES_PER_CORE = 512 * 1024 * 1024


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def _can_upcast(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(expected_type, DoubleType):
        return isinstance(actual_type, NumericType)
    if isinstance(expected_type, LongType):
        return isinstance(actual_type, IntegralType)
    return actual_type.typeName() == expected_type.typeName()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, upcasting narrower numeric types and raising on any other mismatch.

    Passing the schema to the reader is not enough, because it fills missing columns with nulls.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in schema:
        name = quoted(field.name)
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SchemaError(f"Column {name} is absent.")
        if not _can_upcast(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"Column {name} is {actual_types[field.name].simpleString()}, not {expected_type}."
            )
        columns.append(
            f"CAST({name} AS {expected_type}) AS {name}"
            if isinstance(field.dataType, NumericType)
            else name
        )
    return df.selectExpr(*columns)


@dataclass(frozen=True)
class Table:
    """A table stored as the file or directory `<name>.parquet` in a data directory, with `columns` as a DDL string."""

    name: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return conform_to_schema(spark.read.parquet(self.path(data_dir)), self.schema)

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's existing and newly arriving files. Only existing files have their schema validated."""
        path = self.path(data_dir)
        if RemotePath(spark, path).visible_names():
            self.read(spark, data_dir)
        if RemotePath(spark, path).is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        # By default, Spark skips new files whose modification time is over a week older than the latest file's.
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if the scan would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
