"""Write job outputs as named tables in an output folder. Reruns overwrite the tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slopewise.session import run_concurrently
from slopewise.sources.files import RemotePath

logger = logging.getLogger(__name__)

# Validated records are written to a table's `route=accepted` and `route=quarantine` partitions.
ROUTE_COLUMN = "route"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def reserve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark `folder/name` as an overwritable job output and return its path. Raise if it exists without a marker."""
    path = f"{folder}/{name}"
    marker = RemotePath(spark, f"{folder}/_outputs/{name}")
    if not marker.exists():
        if RemotePath(spark, path).exists():
            raise FileExistsError(
                f"{path} was not written by one of these jobs, so it is not replaced."
            )
        marker.write_text("")
    return path


def write_table(
    folder: str,
    name: str,
    df: DataFrame,
    partition_by: str | None = None,
    kind: str = "parquet",
) -> DataFrame:
    """Write a Parquet or JSON table to `folder/name` and read it back."""
    path = reserve_output_path(df.sparkSession, folder, name)
    df.write.option("partitionOverwriteMode", "static").save(
        path, kind, "overwrite", partition_by
    )
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).load(path, kind)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write multiple tables concurrently and read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, folder, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_json_lines(folder: str, name: str, df: DataFrame) -> None:
    """Write one UTF-8 JSON object per row to `folder/name`, preserving null fields."""
    path = reserve_output_path(df.sparkSession, folder, name)
    df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    logger.info("Wrote %s", path)


def with_route(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        ROUTE_COLUMN, when(col("is_valid"), ACCEPTED).otherwise(QUARANTINE)
    )


def deliver(
    folder: str, name: str, validated_df: DataFrame, kind: str = "parquet"
) -> DataFrame:
    """Write rows to the accepted or quarantine partition based on `is_valid`, in a single pass and commit."""
    routed_df = write_table(folder, name, with_route(validated_df), ROUTE_COLUMN, kind)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Quarantined %d rows of %s",
            filter_by_route(routed_df, QUARANTINE).count(),
            name,
        )
    return routed_df


def filter_by_route(routed_df: DataFrame, route: str) -> DataFrame:
    """Return the rows for `route`. Partition pruning limits the scan to that partition."""
    return routed_df.filter(col(ROUTE_COLUMN) == route)
