"""Monitoring reports for scoring service traffic.

Request bodies are parsed map-side, so deduplication only shuffles ids and a few numeric columns.
Every aggregate uses partial aggregation, so a high-volume clinic or a retry storm causes no data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    find_in_set,
    first,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    try_divide,
    when,
)

from slopewise.functions.columns import constant_array
from slopewise.functions.dates import utc_month
from slopewise.functions.numeric import bin_index
from slopewise.model import Model
from slopewise.operators.groups import GroupFigures
from slopewise.operators.predict import predict
from slopewise.operators.profile import (
    basic_statistics,
    name_variables,
    approx_quartiles,
    to_long,
)
from slopewise.operators.quantiles import sketch_salt
from slopewise.operators.scoring import ScoringRules

DRIFT_BINS = 25

# 2**14 registers give a standard error of 0.8% on a distinct count.
_HLL_BITS = 14


def level_transitions(
    valid_df: DataFrame, old_model: Model, new_model: Model, rules: ScoringRules
) -> DataFrame:
    """Summarise risk level transitions of deduplicated valid requests when `new_model` replaces `old_model`."""
    predictions_df = predict(predict(valid_df, old_model, "old"), new_model, "new")
    scores_df = predictions_df.withColumns(
        {name: rules.service_score(name) for name in ("old", "new")}
    )
    change = col("new") - col("old")
    return (
        scores_df.dropDuplicates(["request_id"])
        .groupBy(
            rules.levels.label("old").alias("old_nivel"),
            rules.levels.label("new").alias("new_nivel"),
        )
        .agg(
            count("*").alias("n"),
            avg(change).alias("mean_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )


def risk_level_distribution(
    scored_df: DataFrame, clinics_df: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return the risk level distribution of deduplicated scored requests per clinic, per district and overall.

    Clinics are joined after the requests are aggregated to one row per clinic and level.
    """
    deduped_df = rules.with_level(scored_df.dropDuplicates(["request_id"]))
    by_clinic_df = deduped_df.groupBy("clinic_id", "nivel").agg(
        count("*").alias("n"), F.sum("prediccion").alias("total")
    )
    grouping_sets = [
        ("nivel", "district", "clinic_id"),
        ("nivel", "district"),
        ("nivel",),
    ]
    scope = constant_array(["clinic", "district", "all"])[
        grouping("clinic_id") + grouping("district")
    ]
    rollup_df = (
        by_clinic_df.join(clinics_df, "clinic_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(scope.alias("scope"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    group_cols = ["scope", "district", "clinic_id"]
    return rollup_df.select(
        *group_cols,
        "nivel",
        "n",
        (col("n") / F.sum("n").over(Window.partitionBy(*group_cols))).alias("share"),
        (col("total") / col("n")).alias("mean_prediccion"),
    )


def rejection_report(validated_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report rejected requests and the feature that most often fails validation, per clinic and month received."""
    month = utc_month("received_at").alias("month")
    requests_df = validated_df.groupBy(
        "request_id", "clinic_id", month, "parse_error", "errors"
    ).count()
    failure_counts = array(
        *(count_if(find_in_set(lit(name), "errors") > 0) for name in features)
    )
    totals_df = requests_df.groupBy("clinic_id", "month").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_requests"),
        count_if(col("errors") != "").alias("n_rejected"),
        count_if("parse_error").alias("n_malformed"),
        failure_counts.alias("failures"),
    )
    max_failures = array_max("failures")
    top_field = when(
        max_failures > 0,
        constant_array(features)[array_position("failures", max_failures) - 1],
    )
    reject_rate = col("n_rejected") / col("n_requests")
    return totals_df.withColumns(
        {"reject_rate": reject_rate, "top_field": top_field}
    ).drop("failures")


def _monthly_values(valid_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return to_long(
        valid_df.withColumn("month", utc_month("received_at")), features, ["month"]
    )


def monthly_quartiles(valid_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return approximate quartiles of each feature per month received, with exact count, minimum and maximum."""
    quartiles_df = approx_quartiles(
        _monthly_values(valid_df, features), ["month", "variable"]
    )
    return name_variables(quartiles_df, features, "feature")


def compute_baseline_stats(
    labelled_df: DataFrame, features: Sequence[str]
) -> GroupFigures:
    """Compute the drift baseline: each feature's count, mean, standard deviation and range, keyed by feature index."""
    stats_df = basic_statistics(to_long(labelled_df, features))
    return GroupFigures(
        stats_df.withColumnsRenamed({"mean": "baseline_mean", "std": "baseline_std"}),
        ["variable"],
    )


def shift_from_baseline(mean: Column) -> Column:
    """Return the shift of `mean` from the baseline mean in baseline standard deviations, or null for zero variance."""
    return try_divide(mean - col("baseline_mean"), col("baseline_std"))


def feature_drift(
    valid_df: DataFrame,
    labelled_df: DataFrame,
    features: Sequence[str],
    bins: int = DRIFT_BINS,
) -> DataFrame:
    """Measure monthly drift of each feature between the deduplicated valid requests and the labelled table.

    `distance` is the total variation distance over equal-width bins spanning the labelled table's range.
    """
    baseline = compute_baseline_stats(labelled_df, features)

    def assign_bins(values_df: DataFrame) -> DataFrame:
        joined_df = baseline.attach(values_df, "left").withColumn(
            "width", (col("max") - col("min")) / bins
        )
        return joined_df.withColumn("bin", bin_index("value", "min", "width", bins))

    # At most one row per feature and bin, which bounds the size of the broadcast below.
    expected_df = (
        assign_bins(to_long(labelled_df, features).dropna(subset="value"))
        .groupBy("variable", "bin")
        .agg((count("*") / first("n")).alias("expected"))
    )
    group_cols = ["month", "variable", "baseline_mean", "baseline_std"]
    observed_df = (
        assign_bins(_monthly_values(valid_df.dropDuplicates(["request_id"]), features))
        .groupBy(*group_cols, "bin")
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
        .withColumn(
            "observed",
            col("n") / F.sum("n").over(Window.partitionBy("month", "variable")),
        )
    )
    # Both distributions sum to 1, so the positive differences add up to half the total absolute difference.
    positive_diff = greatest(col("observed") - coalesce("expected", lit(0.0)), lit(0.0))
    mean = F.sum("total") / F.sum("n")
    drift_df = (
        observed_df.join(broadcast(expected_df), ["variable", "bin"], "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            mean.alias("mean"),
            shift_from_baseline(mean).alias("shift"),
            when(col("baseline_std") > 0, least(F.sum(positive_diff), lit(1.0))).alias(
                "distance"
            ),
        )
    )
    return name_variables(drift_df, features, "feature").select(
        "month", "feature", "n", "mean", "shift", "distance"
    )


def patients_per_level(scored_forms_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct patients per risk level, for each submission month and for 'all'.

    The monthly HyperLogLog sketches are merged for the total, so the forms are read once and no ids are shuffled.
    """
    monthly_df = (
        scored_forms_df.dropna(subset="patient_id")
        .groupBy(utc_month("submitted_at").alias("month"), "nivel", sketch_salt())
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("patient_id", _HLL_BITS).alias("ids"),
        )
    )
    periods_df = monthly_df.withColumn(
        "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
    )
    return periods_df.groupBy("period", "nivel").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("n_patients"),
    )
