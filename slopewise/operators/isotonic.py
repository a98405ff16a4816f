"""Distributed isotonic regression: the least-squares non-decreasing fit of outcomes against a score.

The pool adjacent violators algorithm (PAVA) merges adjacent *blocks* of scores whose means do not increase. The result
is independent of merge order (Ayer et al., 1955), so each task pools one bucket of sorted scores, and the remaining
blocks are repartitioned and pooled again. With noisy outcomes, the second pass already fits in a single bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from slopewise.functions.columns import quoted
from slopewise.functions.numeric import is_finite
from slopewise.operators.ranking import with_rank
from slopewise.sources.workspace import materialize

# Maximum number of blocks pooled by one task.
BLOCKS_PER_BUCKET = 200_000

# Broadcast up to MAX_BROADCAST_KNOTS knots (1.6 MB). Larger sets are joined in pages of KNOTS_PER_PAGE.
MAX_BROADCAST_KNOTS = 100_000
KNOTS_PER_PAGE = 32

_BLOCK_TYPE = pa.struct(
    {
        "low": pa.float64(),
        "high": pa.float64(),
        "weight": pa.int64(),
        "total": pa.float64(),
    }
)
_KNOT_TYPE = "struct<score: double, value: double>"


def fit_isotonic(df: DataFrame, score_col: str, outcome_col: str) -> DataFrame:
    """Fit on rows where both columns are finite and return the `(score, value)` knots bounding each constant segment."""
    grouped = df.filter(is_finite(score_col, outcome_col)).groupBy(
        col(quoted(score_col)).cast("double").alias("low")
    )
    sums_df = grouped.agg(
        count("*").alias("weight"),
        F.sum(col(quoted(outcome_col)).cast("double")).alias("total"),
    )
    blocks_df = materialize(sums_df.withColumn("high", col("low")))
    blocks_per_core = math.ceil(
        blocks_df.count() / df.sparkSession.sparkContext.defaultParallelism
    )
    blocks_df = _pool_buckets(
        _with_row_number(blocks_df), min(max(blocks_per_core, 1), BLOCKS_PER_BUCKET)
    )

    # Boundaries shift by half a bucket each pass, so two passes without a merge have checked every adjacent pair.
    block_counts = [blocks_df.count()]
    while (
        block_counts[-1] > BLOCKS_PER_BUCKET
        and block_counts[-3:].count(block_counts[-1]) < 3
    ):
        blocks_df = _pool_buckets(
            _with_row_number(blocks_df, len(block_counts) % 2 * BLOCKS_PER_BUCKET // 2),
            BLOCKS_PER_BUCKET,
        )
        block_counts.append(blocks_df.count())
    if block_counts[-1] <= BLOCKS_PER_BUCKET:
        blocks_df = _pool_buckets(
            blocks_df.withColumn("number", lit(0)), BLOCKS_PER_BUCKET
        )
    return blocks_df.selectExpr(
        "explode(array_distinct(array(low, high))) AS score", "total / weight AS value"
    )


def interpolate(
    df: DataFrame, score_col: str, knots_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by interpolating linearly between knots, clamping to the end values outside their range.

    The result is null if the score is missing or there are no knots. `knots_df` is read more than once.
    """
    score = col(quoted(score_col))
    lower = col("_around.below")
    upper = col("_around.above")
    fraction = try_divide(score - lower["score"], upper["score"] - lower["score"])
    value = least(
        lower["value"] + fraction * (upper["value"] - lower["value"]), upper["value"]
    )
    bracketed_df = _with_bracketing_knots(
        df, score_col, knots_df.select("score", "value")
    )
    return bracketed_df.withColumn(output_col, when(is_finite(score_col), value)).drop(
        "_around"
    )


def _with_row_number(df: DataFrame, start: int = 0) -> DataFrame:
    """Add a sequential `number` from `start`, ordered by the first column, which must be unique."""
    ranked_df = with_rank(df.withColumn("all", lit(0)), "all", df.columns[:1])
    return ranked_df.select(*df.columns, (col("rank") + (start - 1)).alias("number"))


def _pool_buckets(numbered_df: DataFrame, bucket_size: int) -> DataFrame:
    buckets = (
        numbered_df.withColumn("slab", expr(f"number DIV {bucket_size}"))
        .drop("number")
        .groupBy("slab")
    )
    return materialize(
        buckets.applyInArrow(
            _pool_adjacent_violators,
            "low double, high double, weight long, total double",
        )
    )


def _pool_adjacent_violators(slab: pa.Table) -> pa.Table:
    pooled = []
    for low, high, weight, total in zip(
        *slab.sort_by("low").select(_BLOCK_TYPE.names).to_pydict().values()
    ):
        while pooled and pooled[-1][3] / pooled[-1][2] >= total / weight:
            low, _, prev_weight, prev_total = pooled.pop()
            weight = weight + prev_weight
            total = total + prev_total
        pooled.append((low, high, weight, total))
    return pa.Table.from_struct_array(pa.array(pooled, _BLOCK_TYPE))


def _with_bracketing_knots(
    df: DataFrame, score_col: str, knots_df: DataFrame
) -> DataFrame:
    """Add `_around`: the last knot at or `below` the score and the first `above` it. Out of range, both are the nearest knot."""
    head = knots_df.limit(MAX_BROADCAST_KNOTS + 1).toArrow().sort_by("score")
    if head.num_rows <= MAX_BROADCAST_KNOTS:

        @arrow_udf(f"struct<below: {_KNOT_TYPE}, above: {_KNOT_TYPE}>")
        def find_bracketing_knots(scores: pa.Array) -> pa.Array:
            insertion_index = (
                head["score"]
                .to_numpy()
                .searchsorted(scores.to_numpy(zero_copy_only=False), "right")
            )
            bound_indices = (
                np.clip(insertion_index + offset, 0, head.num_rows - 1)
                for offset in (-1, 0)
            )
            bounds = [
                head.take(pa.array(indices, mask=indices < 0))
                .to_struct_array()
                .combine_chunks()
                for indices in bound_indices
            ]
            return pa.StructArray.from_arrays(bounds, ["below", "above"])

        return df.withColumn(
            "_around", find_bracketing_knots(col(quoted(score_col)).cast("double"))
        )

    # Find each score's page by recursing on the smaller page index. Each page ends with the next page's first knot.
    paged_df = _with_row_number(knots_df).selectExpr(
        "*",
        f"number DIV {KNOTS_PER_PAGE} AS page",
        f"number % {KNOTS_PER_PAGE} = 0 AS opens",
    )
    page_index_df = materialize(
        paged_df.filter("opens").selectExpr("score", "double(page) AS value")
    )
    exploded_df = paged_df.withColumn(
        "_page", expr("explode(if(opens, array(page - 1, page), array(page)))")
    )
    pages_df = exploded_df.groupBy("_page").agg(
        expr("sort_array(collect_list(struct(score, value))) AS _knots")
    )
    indexed_df = _with_bracketing_knots(df, score_col, page_index_df).withColumn(
        "_page", col("_around.below.value").cast("long")
    )
    insertion_index = f"size(filter(_knots, knot -> knot.score <= {quoted(score_col)}))"
    bounds = f"struct(_knots[greatest({insertion_index} - 1, 0)] AS below, _knots[least({insertion_index}, size(_knots) - 1)] AS above)"
    # Materialise the pages so Spark can split skewed join partitions when many rows share a score.
    joined_df = indexed_df.join(materialize(pages_df).hint("merge"), "_page")
    return joined_df.select(*map(quoted, df.columns), expr(bounds).alias("_around"))
