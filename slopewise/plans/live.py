"""Structured Streaming jobs that process input files as they arrive.

Each job processes all available data and returns its persisted output; a later run with the same
`output_dir` resumes from the checkpoint. If `every` sets a trigger interval, the job runs until
stopped. Jobs that deduplicate keep every ID in state indefinitely.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slopewise.clinical import (
    API_REQUESTS,
    COHORT,
    FEATURES,
    FOLLOW_UPS,
    INTAKE_FORMS,
    LINEAR_DESIGN,
    REQUEST_RULES,
    SCORING_RULES,
)
from slopewise.operators.monitoring import compute_baseline_stats
from slopewise.operators.requests import valid_requests, validate_requests
from slopewise.operators.scoring import (
    process_requests,
    score_forms_locally,
    score_requests,
    score_valid_forms,
    nest_request_features,
)
from slopewise.plans.inputs import (
    load_risk_advice,
    load_latest_model,
    load_or_train_serving_model,
)
from slopewise.sources.reports import ACCEPTED, filter_by_route
from slopewise.sources.workspace import resolve_output_folder
from slopewise.streaming import outcomes, stateful
from slopewise.streaming.refit import IncrementalFit
from slopewise.streaming.sinks import StreamRun


def _run(spark: SparkSession, output_dir: str | None, every: str | None) -> StreamRun:
    return StreamRun(spark, resolve_output_folder(spark, output_dir, "stream"), every)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests and append them to the `answers` table, quarantining rejected ones."""
    model = load_or_train_serving_model(spark, data_dir, model_dir)
    advice = load_risk_advice(spark, data_dir)
    scored_df = process_requests(
        API_REQUESTS.read_stream(spark, data_dir), model, SCORING_RULES, advice
    )
    results_df = _run(spark, output_dir, every).deliver(
        "answers", nest_request_features(scored_df, FEATURES)
    )
    return results_df.select(
        "request_id", "is_valid", "errors", "prediccion", "nivel", "descripcion"
    )


def stream_form_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming forms, deduplicate by `form_id` and write to `answers`, quarantining invalid forms."""
    model = load_latest_model(spark, data_dir, model_dir)
    scored_df = score_forms_locally(
        INTAKE_FORMS.read_stream(spark, data_dir), model, SCORING_RULES
    )
    raw_values_if_invalid = when(~col("is_valid"), col("entered")).alias("entered")
    projected_df = scored_df.select(
        "form_id",
        "patient_id",
        "is_valid",
        "errors",
        raw_values_if_invalid,
        "prediccion",
        "nivel",
    )
    deduplicated_df = stateful.deduplicate_stream(projected_df, "form_id")
    with_advice_df = load_risk_advice(spark, data_dir).attach(deduplicated_df, "local")
    results_df = _run(spark, output_dir, every).deliver("answers", with_advice_df)
    return filter_by_route(results_df, ACCEPTED).select(
        "form_id", "patient_id", "prediccion", "nivel", "descripcion"
    )


def stream_daily_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain `daily_counts` of requests by risk level, deduplicating retries and counting late data by event date."""
    validated_df = validate_requests(
        API_REQUESTS.read_stream(spark, data_dir), REQUEST_RULES
    )
    scored_df = score_requests(
        validated_df, load_latest_model(spark, data_dir, model_dir), SCORING_RULES
    )
    counts_df = stateful.daily_level_counts(scored_df)
    return _run(spark, output_dir, every).keep_current("daily_counts", counts_df)


def stream_feature_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the `windows` table, flagging feature drift from the cohort baseline over four-week sliding windows."""
    valid_df = valid_requests(API_REQUESTS.read_stream(spark, data_dir), REQUEST_RULES)
    drift_df = stateful.sliding_drift(
        valid_df,
        compute_baseline_stats(COHORT.read(spark, data_dir), FEATURES),
        FEATURES,
    )
    return _run(spark, output_dir, every).keep_current("windows", drift_df)


def stream_outcome_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Join incoming follow-ups to previously scored forms and append the prediction errors to `errors`."""
    model = load_latest_model(spark, data_dir, model_dir)
    scored_df = score_valid_forms(
        INTAKE_FORMS.read_stream(spark, data_dir), model, SCORING_RULES
    )
    stream_run = replace(
        _run(spark, output_dir, every), settings=outcomes.STREAM_SETTINGS
    )
    page_bits = outcomes.get_or_init_page_bits(spark, stream_run.checkpoint)
    errors_df = outcomes.compute_outcome_errors(
        scored_df, FOLLOW_UPS.read_stream(spark, data_dir), page_bits=page_bits
    )
    return stream_run.append("errors", errors_df)


def stream_refit_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refit the linear `model` as labelled rows arrive and return its coefficients."""
    stream_run = _run(spark, output_dir, every)
    incremental_fit = IncrementalFit(spark, stream_run.folder, LINEAR_DESIGN)
    stream_run.for_each_batch(
        COHORT.read_stream(spark, data_dir), incremental_fit.add_batch
    )
    return incremental_fit.coefficients()
