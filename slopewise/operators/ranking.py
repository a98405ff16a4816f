"""Exact ranks and running totals for groups too large for a window function, which sorts each group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from slopewise.operators.groups import GroupFigures
from slopewise.sources.workspace import materialize


def with_rank(df: DataFrame, by: str, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive 1-based `rank` within each group, and the group size `n`.

    Rows are sorted across range partitions and numbered within each, then offset by the partition row
    counts to give ranks. End `order_by` with a unique key: that makes the ranks deterministic and
    lets the sort spread a skewed value over several partitions.
    """
    index_exprs = {
        "_part": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(by, *order_by).withColumns(index_exprs))
    partition_stats = indexed.groupBy(by, "_part").agg(
        F.min("_number").alias("first"), count("*").alias("size")
    )
    group_window = Window.partitionBy(by)
    rows_before = F.sum("size").over(group_window.orderBy("_part")) - col("size")
    offsets = partition_stats.select(
        by,
        "_part",
        (rows_before + 1 - col("first")).alias("_offset"),
        F.sum("size").over(group_window).alias("n"),
    )
    ranked = GroupFigures(offsets, [by, "_part"]).attach(indexed)
    return ranked.withColumn("rank", col("_number") + col("_offset")).drop(
        "_offset", *index_exprs
    )


def with_running_totals(
    df: DataFrame, by: str, order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add `running_<column>`, the inclusive cumulative sum within each group. `order_by` must have no ties.

    Rows are range-partitioned, and each partition's sums are offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(by, order_by).withColumn("_part", spark_partition_id())
    )
    totals = partitioned.groupBy(by, "_part").agg(
        count("*").alias("n"), *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(by).orderBy("_part")
    offsets = totals.withColumns(
        {
            f"running_{name}": F.sum(name).over(group_window) - col(name)
            for name in columns
        }
    )
    partition_window = (
        Window.partitionBy(by, "_part")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (col(f"running_{name}") + F.sum(name).over(partition_window)).alias(
            f"running_{name}"
        )
        for name in columns
    )
    return (
        GroupFigures(offsets, [by, "_part"])
        .attach(partitioned)
        .select(*df.columns, *running_totals)
    )
