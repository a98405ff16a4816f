"""Quantiles for groups of any size, without sorting the values or collecting them in one task.

Spark's `percentile` keeps every distinct value of a group in one task's memory. Here each pass only
counts values into a bounded number of histogram cells, and the next pass refines the cell that
contains the target rank. Two passes resolve tens of millions of distinct values per group and three
resolve hundreds of billions. Ties only speed up convergence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log2,
    signum,
    spark_partition_id,
    when,
)

from slopewise.functions.columns import constant_array
from slopewise.functions.numeric import is_finite
from slopewise.operators.groups import GroupFigures, group_aliases

# The value range is unknown in the first pass, so its cells grow geometrically away from zero.
CELLS_PER_DOUBLING = 8

# Later passes split a bracket into this many equal-width cells.
CELLS_PER_BRACKET = 16_384

# A bracket with at most this many values is split into one cell per distinct value instead.
SMALL_BRACKET = 500_000

# A KLL sketch of this size takes 200 KB and has a rank error of about 0.015%, rarely 0.04%.
SKETCH_SIZE = 8_000

# Sketches are first merged in batches of this many tasks, so that no task has to read all of a group's sketches.
TASKS_PER_SKETCH = 1_000


def _count_cells(values: DataFrame, keys: Sequence[str], cell: Column) -> DataFrame:
    return values.groupBy(*keys, cell.alias("cell")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _count_preceding_values(keys: Sequence[str]) -> Column:
    return F.sum("size").over(Window.partitionBy(*keys).orderBy("low")) - col("size")


def _position() -> Column:
    return col("p") * (col("n") - 1)


def _is_unresolved() -> Column:
    return col("low") < col("high")


def _compute_brackets(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bracket the two values adjacent to the quantile position, per group and probability.

    If one cell contains both, `[low, high]` is that cell, and it is unresolved unless its values are all
    equal. If they fall in different cells, they are the max of the first and the min of the second:
    `high` is then the smaller value and `low` the larger, and the bracket is resolved.
    """
    n_below = col("below")
    target_cells = cells.filter(
        (n_below <= ceil(_position())) & (floor(_position()) < n_below + col("size"))
    )
    return target_cells.groupBy(*by, "p", "n").agg(
        F.max("low").alias("low"),
        F.min("high").alias("high"),
        F.min(n_below).alias("below"),
        F.sum("size").alias("size"),
    )


def _initialize_brackets(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    # Binary exponents start at -1074; the offset prevents the cells of positive and negative values from colliding.
    magnitude = floor((log2(F.abs("value")) + 1100) * CELLS_PER_DOUBLING)
    cells = _count_cells(values, by, signum("value").cast("long") * magnitude)
    cells = cells.withColumns(
        {
            "n": F.sum("size").over(Window.partitionBy(*by)),
            "below": _count_preceding_values(by),
        }
    )
    return _compute_brackets(
        cells.withColumn("p", explode(constant_array(probabilities))), by
    )


def _refine_brackets(
    values: DataFrame, by: Sequence[str], brackets: GroupFigures
) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    candidates = brackets.attach(values).filter(
        _is_unresolved() & value.between(low, high)
    )
    equal_width_cell = floor((value - low) / (high - low) * CELLS_PER_BRACKET)
    cell = when(col("size") <= SMALL_BRACKET, value).otherwise(equal_width_cell)
    cells = _count_cells(candidates, [*by, "p", "n", "below"], cell)
    refined = _compute_brackets(
        cells.withColumn("below", col("below") + _count_preceding_values([*by, "p"])),
        by,
    )
    return refined.unionByName(brackets.frame.filter(~_is_unresolved()))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group that has finite values, with its count `n` and a column per named quantile.

    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values. `weight` names
    a column of positive counts, for pre-aggregated values. `df` is scanned once per pass.
    """
    aliases = group_aliases(by)
    keys = list(aliases)
    values = df.filter(is_finite(value_col)).select(
        *(col(name).alias(alias) for alias, name in aliases.items()),
        col(value_col).cast("double").alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    brackets = GroupFigures(
        _initialize_brackets(
            values, keys, sorted({float(p) for p in quantiles.values()})
        ),
        keys,
    )
    while not brackets.frame.filter(_is_unresolved()).isEmpty():
        brackets = GroupFigures(_refine_brackets(values, keys, brackets), keys)
    smaller, larger = col("high"), col("low")
    quantile = smaller + (_position() - floor(_position())) * (larger - smaller)
    quantile_exprs = (
        F.max(when(col("p") == p, quantile)).alias(name)
        for name, p in quantiles.items()
    )
    return (
        brackets.frame.groupBy(*keys, "n")
        .agg(*quantile_exprs)
        .withColumnsRenamed(aliases)
    )


def sketch_salt() -> Column:
    """Return a salt key for the first stage of a sketch merge. It is constant within a task, so it adds no sketches."""
    return floor(spark_partition_id() / TASKS_PER_SKETCH)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate `quantiles` and exact `n`, `min` and `max` of each group's finite values in one pass.

    The sketch is randomised, so on large groups two runs may differ within its error bound.
    """
    partial_aggs = (
        df.filter(is_finite(value_col))
        .groupBy(*by, sketch_salt())
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch"),
        )
    )
    sketch = kll_merge_agg_double("sketch", SKETCH_SIZE)
    return partial_aggs.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        kll_sketch_get_quantile_double(sketch, constant_array(probabilities)).alias(
            "quantiles"
        ),
    )
