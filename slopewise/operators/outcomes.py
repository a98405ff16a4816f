"""Join forms to their observed outcomes and compute accuracy metrics.

Both sides are reduced to one row per form, with map-side partial aggregation, before the join. The join
therefore has no skewed keys and reuses the partitioning of those two aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from slopewise.functions.aggregates import bias, mae, r2_score, rmse
from slopewise.functions.bands import Bands
from slopewise.functions.dates import utc_month
from slopewise.functions.numeric import is_finite
from slopewise.operators.forms import deduplicate_forms
from slopewise.operators.groups import GroupFigures
from slopewise.operators.predict import predict_saved
from slopewise.operators.quantiles import exact_quantiles
from slopewise.operators.scoring import ScoringRules
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize


def _latest_target() -> Column:
    """Aggregate to the latest finite target. A correction overrides an earlier value, but a missing value does not."""
    return max_by(
        "target", when(is_finite("target"), struct("recorded_at", "follow_up_id"))
    ).alias("target")


def with_outcome(
    forms: DataFrame, follow_ups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated forms to their latest outcome as `target`. A left join keeps forms without an outcome."""
    outcomes = (
        follow_ups.filter(is_finite("target")).groupBy("form_id").agg(_latest_target())
    )
    return deduplicate_forms(forms).join(outcomes, "form_id", how)


def attach_target(forms: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return every distinct form with its latest outcome, if any, and its count of distinct follow-ups."""
    unique_follow_ups = follow_ups.dropDuplicates(["follow_up_id"])
    outcomes = unique_follow_ups.groupBy("form_id").agg(
        _latest_target(), count("*").alias("n_follow_ups")
    )
    return (
        forms.distinct().join(outcomes, "form_id", "left").fillna({"n_follow_ups": 0})
    )


def outcome_cube(labelled: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation of `target` over a cube of `categories`.

    Rolled-up categories are labelled 'all'.
    """
    value_counts = materialize(labelled.groupBy(*categories, "target").count())
    for name in categories:
        value_counts = value_counts.withColumn(name, explode(array(name, lit("all"))))
    medians = exact_quantiles(
        value_counts, categories, "target", {"median_target": 0.5}, weight="count"
    )
    # Centring on the median avoids catastrophic cancellation, since it is within one standard deviation of the mean.
    n = col("n")
    weight = col("count")
    deviation = col("target") - col("median_target")
    total = F.sum(weight * deviation)
    sum_squares = F.sum(weight * deviation * deviation)
    summary = (
        GroupFigures(medians, categories)
        .attach(value_counts)
        .groupBy(*categories, "n", "median_target")
        .agg(
            (col("median_target") + total / n).alias("mean_target"),
            sqrt(try_divide(sum_squares - total * total / n, n - 1)).alias(
                "std_target"
            ),
        )
    )
    return summary.select(
        *categories, "n", "mean_target", "median_target", "std_target"
    )


def accuracy_by_month(labelled: DataFrame) -> DataFrame:
    """Compute error metrics for distinct scored forms by submission month. Forms with no outcome are only counted."""
    metrics = {"bias": bias, "rmse": rmse, "mae": mae, "r2": r2_score}
    return labelled.groupBy(utc_month("submitted_at").alias("month")).agg(
        count("*").alias("n_forms"),
        count("target").alias("n_outcomes"),
        *(
            metric("target", "prediccion").alias(name)
            for name, metric in metrics.items()
        ),
    )


def accuracy_by_model(
    labelled: DataFrame, registry: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Compute error metrics for each stored model's local-mode scores on the same normalised, labelled forms."""
    scored = predict_saved(labelled, registry).withColumn(
        "prediccion", rules.local_score("prediction")
    )
    metrics = (
        metric("target", "prediccion").alias(metric.__name__)
        for metric in (bias, rmse, mae)
    )
    return scored.groupBy("model_id").agg(count("*").alias("n_outcomes"), *metrics)


def calibration_gain(calibrated: DataFrame, levels: Bands) -> DataFrame:
    """Compute error metrics and the agreement rate of predicted and observed levels, before and after calibration."""
    stages = {
        "before": ("prediccion", "nivel"),
        "after": ("calibrated", "calibrated_nivel"),
    }
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            count(score_col).alias("n"),
            *(
                metric("target", score_col).alias(metric.__name__)
                for metric in (bias, rmse, mae)
            ),
            avg((col(level_col) == levels.label("target")).cast("int")).alias(
                "level_agreement"
            ),
        )
        for stage, (score_col, level_col) in stages.items()
    ]
    return calibrated.agg(array(*stage_metrics).alias("stages")).select(
        inline("stages")
    )


def level_confusion(labelled: DataFrame, levels: Bands) -> DataFrame:
    """Build the confusion matrix of levels for distinct scored forms with an outcome, including zero counts."""
    predicted_col = "predicted_nivel"
    observed_col = "observed_nivel"
    forms = labelled.dropna(subset="target").select(
        levels.label("prediccion").alias(predicted_col),
        levels.label("target").alias(observed_col),
        lit(1).alias("n"),
    )
    zero_counts = local_table(
        labelled.sparkSession, product(levels.labels, levels.labels, [0]), forms.schema
    )
    counts = (
        forms.unionByName(zero_counts)
        .groupBy(predicted_col, observed_col)
        .agg(F.sum("n").alias("n"))
    )
    return counts.withColumns(
        {
            "share_of_predicted": try_divide(
                "n", F.sum("n").over(Window.partitionBy(predicted_col))
            ),
            "share_of_observed": try_divide(
                "n", F.sum("n").over(Window.partitionBy(observed_col))
            ),
        }
    )
