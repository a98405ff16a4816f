"""Discrimination metrics: how well scores rank rows with an outcome at or above a threshold ahead of the rest.

Rows are first counted by score, which collapses tied scores into one row. Range-partitioned running totals of those
counts then give the exact area under the ROC curve without materializing row pairs or binning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, inline

from slopewise.functions.columns import labelled_structs, quoted
from slopewise.functions.numeric import is_finite
from slopewise.operators.ranking import with_running_totals


def discrimination_metrics(
    df: DataFrame,
    group_col: str,
    score_col: str,
    outcome_col: str,
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute classification metrics per group and `threshold`, over rows with a finite score and outcome.

    A row is positive if its outcome is at least the threshold. `auc` is the fraction of positive-negative pairs in
    which the positive scores higher, with ties counting half. `average_precision` is the mean, over positives, of the
    precision among rows that score at least as high. `sensitivity` and `specificity` use the same threshold as the
    score cutoff. A metric is null if its denominator is zero.
    """
    scores_df = df.select(*map(quoted, (group_col, score_col, outcome_col))).toDF(
        "own", "score", "outcome"
    )
    thresholds_by_col = {
        f"positive_{index}": threshold for index, threshold in enumerate(thresholds)
    }
    count_exprs = (
        count_if(col("outcome") >= threshold).alias(name)
        for name, threshold in thresholds_by_col.items()
    )
    counts_df = (
        scores_df.filter(is_finite("score", "outcome"))
        .groupBy("own", "score")
        .agg(count("*").alias("size"), *count_exprs)
    )
    cumulative_df = with_running_totals(
        counts_df, "own", desc("score"), ["size", *thresholds_by_col]
    )
    fields = {
        threshold: [f"{name} AS hits", f"running_{name} AS running_hits"]
        for name, threshold in thresholds_by_col.items()
    }
    long_df = cumulative_df.select(
        "*", inline(labelled_structs("threshold", fields))
    ).selectExpr("*", "size - hits AS misses")
    metric_exprs = (
        "sum(hits) AS n_positive",
        "sum(misses) AS n_negative",
        "try_divide(sum(misses * (running_hits - hits / 2)), double(sum(hits)) * sum(misses)) AS auc",
        "try_divide(sum(hits * (running_hits / running_size)), sum(hits)) AS average_precision",
        "try_divide(sum(if(score >= threshold, hits, 0)), sum(hits)) AS sensitivity",
        "try_divide(sum(if(score < threshold, misses, 0)), sum(misses)) AS specificity",
    )
    return long_df.groupBy(col("own").alias(group_col), "threshold").agg(
        *map(expr, metric_exprs)
    )
