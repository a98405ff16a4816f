"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from slopewise.functions.columns import quoted
from slopewise.sources.workspace import materialize

# Maximum size of a broadcast table, as estimated from its rows.
BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. Batches use off-heap memory in both the JVM and Python."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def as_text(name: str) -> Column:
    return col(quoted(name)).cast("string")


def as_long_id(name: str) -> Column:
    return col(quoted(name)).cast("long")


def normalize_id(df: DataFrame, name: str) -> Column:
    """Cast an id column to long, leaving string and binary ids such as URLs or UUIDs unchanged."""
    column = col(quoted(name))
    return (
        column
        if isinstance(df.select(column).schema[0].dataType, (StringType, BinaryType))
        else as_long_id(name)
    )


def estimate_id_bytes(name: str) -> Column:
    """Estimate an id's size in bytes from its string representation."""
    return coalesce(octet_length(col(name).cast("string")), lit(0))


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a `(doc_id, digest)` struct that distinguishes documents even when ids are null or duplicated."""
    return struct(
        normalize_id(docs, id_column).alias("doc_id"),
        xxhash64(as_text(text_column)).alias("digest"),
    )


def to_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(
        document_key(docs, id_column, text_column).alias("key"),
        struct("*").alias("row"),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result and free its shuffle files, which Spark keeps until garbage collection."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return materialized


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize a join input and broadcast it if it fits in `BROADCAST_BYTES`, otherwise hint a sort-merge join."""
    materialized = materialize(df)
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized)
        if total_bytes <= BROADCAST_BYTES
        else materialized.hint("merge")
    )


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to rows whose keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. Also grouping by a hash of the
    keys leaves the groups unchanged, but stops the join from reusing the aggregate's partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )
