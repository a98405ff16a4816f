"""Batch scoring jobs and monitoring reports over the scoring service's request log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json, when

from slopewise.clinical import (
    API_REQUESTS,
    CLINICS,
    COHORT,
    FEATURES,
    REQUEST_RULES,
    SCORING_RULES,
    TARGET,
)
from slopewise.functions.numeric import is_finite
from slopewise.model import Model
from slopewise.operators import monitoring, requests
from slopewise.operators.imputation import impute
from slopewise.operators.predict import predict, predict_saved
from slopewise.operators.scoring import (
    Advice,
    process_requests,
    response,
    score_requests,
    score_requests_as_of,
    nest_request_features,
)
from slopewise.plans.inputs import (
    build_cohort_study,
    load_complete_cohort,
    load_risk_advice,
    load_latest_model,
    fallback_model,
    load_valid_requests,
    read_request_log,
    load_or_train_serving_model,
    load_model_registry,
)
from slopewise.sources.model_store import ModelStore, describe_models, get_latest_models
from slopewise.sources.reports import (
    ACCEPTED,
    QUARANTINE,
    deliver,
    filter_by_route,
    write_json_lines,
    write_table,
)
from slopewise.sources.tables import local_table
from slopewise.sources.workspace import materialize, resolve_output_folder
from slopewise.streaming.sinks import StreamRun

GO_LIVE = "2024-07-01T00:00:00Z"


def _write_responses(folder: str, scored_df: DataFrame) -> None:
    responses_df = scored_df.select(
        "request_id", response(FEATURES).alias("response")
    ).select("request_id", "response.*")
    write_json_lines(folder, "responses", responses_df)


def _serve_requests(
    spark: SparkSession, data_dir: str, folder: str, model: Model, advice: Advice
) -> DataFrame:
    results_df = deliver(
        folder,
        "answers",
        process_requests(
            read_request_log(spark, data_dir), model, SCORING_RULES, advice
        ),
    )
    _write_responses(folder, filter_by_route(results_df, ACCEPTED))
    return results_df


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the request log with the current model and return one row per logged request.

    Writes JSON Lines to `responses`. The `answers` table is partitioned into accepted and quarantined
    requests; quarantined rows include the request body and validation errors.
    """
    model = load_or_train_serving_model(spark, data_dir, model_dir)
    advice = load_risk_advice(spark, data_dir)
    results_df = _serve_requests(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "requests"),
        model,
        advice,
    )
    return results_df.select(
        "request_id", "is_valid", "errors", "prediccion", "nivel", "descripcion"
    )


def train_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save the best model, then load it from the store and score all logged requests.

    A run interrupted after saving resumes at the scoring step. Rerunning a completed job retrains the model.
    This is a trial of the new model, so responses include a score and a risk level but no advice text.
    """
    folder = resolve_output_folder(spark, output_dir, "release")
    store = ModelStore(spark, folder)
    with store.release(lambda: build_cohort_study(spark, data_dir).best_model):
        model = store.load()
        results_df = _serve_requests(spark, data_dir, folder, model, Advice({}))
    return filter_by_route(results_df, ACCEPTED).select(
        "request_id", lit(model.degree).alias("degree"), "prediccion", "nivel"
    )


def backfill_then_go_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    go_live: str | None = None,
) -> DataFrame:
    """Bootstrap the service from an empty store: backfill with the fallback model, then stream with the best model.

    Requests received before `go_live` are scored in one batch into `backlog`; the rest are streamed into `live`.
    Both use the same JSON format and quarantine invalid requests. Reruns do not refit saved models or duplicate output.
    """
    folder = resolve_output_folder(spark, output_dir, "launch")
    store = ModelStore(spark, folder)
    advice = load_risk_advice(spark, data_dir)
    is_backlog = col("received_at") < lit(go_live or GO_LIVE).cast("timestamp")

    def score_with_latest_model(requests_df: DataFrame) -> DataFrame:
        model = store.load()
        results_df = nest_request_features(
            process_requests(
                requests_df.select("request_id", "body"), model, SCORING_RULES, advice
            ),
            FEATURES,
        )
        return results_df.withColumns(
            {
                "model_id": lit(store.newest_id()).cast("long"),
                "degree": lit(model.degree),
            }
        )

    store.load_or_train(partial(fallback_model, spark, data_dir))
    if store.newest_id() == 1:
        deliver(
            folder,
            "backlog",
            score_with_latest_model(
                read_request_log(spark, data_dir).filter(is_backlog)
            ),
            "json",
        )
        store.save(build_cohort_study(spark, data_dir).best_model, store.registry())
    stream_df = API_REQUESTS.read_stream(spark, data_dir).filter(~is_backlog)
    live_df = StreamRun(spark, folder).deliver(
        "live", score_with_latest_model(stream_df), "json"
    )
    accepted_df = filter_by_route(
        live_df.unionByName(
            spark.read.schema(live_df.schema).json(f"{folder}/backlog")
        ),
        ACCEPTED,
    )
    return accepted_df.select(
        "request_id",
        "model_id",
        "degree",
        "prediccion",
        "nivel",
        "descripcion",
        "datos_recibidos.*",
    )


def load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a service start and restart, and return the model's coefficients and source for each.

    With an empty store, the first start trains and saves a linear fallback model and the second loads it.
    """
    store = ModelStore(spark, resolve_output_folder(spark, output_dir, "service"))
    rows = []
    for start_no in (1, 2):
        model, source = store.load_or_train(partial(fallback_model, spark, data_dir))
        rows += [
            (start_no, term, source, value, model.n_train)
            for term, value in model.named_coefficients()
        ]
    return local_table(
        spark,
        rows,
        "start_no int, term string, source string, coefficient double, n_train bigint",
    )


def model_info(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each stored model's type, degree, features and size, and flag the served model."""
    return describe_models(
        load_model_registry(spark, data_dir, model_dir), FEATURES, TARGET
    )


def predict_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each stored model's raw prediction for every labelled row, or null if a feature is missing."""
    cohort_df = COHORT.read(spark, data_dir).withColumn(
        "is_complete", is_finite(*FEATURES)
    )
    predictions_df = predict_saved(
        cohort_df, load_model_registry(spark, data_dir, model_dir)
    )
    return predictions_df.select(
        "model_id",
        "row_id",
        when(col("is_complete"), col("prediction")).alias("prediction"),
    )


def example_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete labelled row as a sample request, with its actual target value."""
    sample_df = load_complete_cohort(spark, data_dir).orderBy("row_id").limit(1)
    rounded_features = (F.round(name, 4).alias(name) for name in FEATURES)
    return sample_df.select(
        "row_id", *rounded_features, col(TARGET).alias("valor_real")
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten numeric features from each request body, flagging bodies that are not JSON objects."""
    parsed_df = requests.parse_requests(read_request_log(spark, data_dir), FEATURES)
    return parsed_df.select("request_id", "parse_error", *FEATURES)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined rows to `requests`, and return each invalid field with its failure reason."""
    validated_df = requests.validate_requests(
        read_request_log(spark, data_dir), REQUEST_RULES
    )
    routed_df = deliver(
        resolve_output_folder(spark, output_dir, "validation"), "requests", validated_df
    )
    return requests.field_errors(filter_by_route(routed_df, QUARANTINE), REQUEST_RULES)


def format_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write one JSON line to `responses` for each distinct valid request, and return the responses."""
    valid_df = load_valid_requests(spark, data_dir).select(
        "request_id", "is_valid", *FEATURES
    )
    deduplicated_df = materialize(valid_df.dropDuplicates(["request_id"]))
    scored_df = score_requests(
        deduplicated_df, load_latest_model(spark, data_dir, model_dir), SCORING_RULES
    )
    results_df = load_risk_advice(spark, data_dir).attach(scored_df, "api")
    _write_responses(resolve_output_folder(spark, output_dir, "responses"), results_df)
    response_json = to_json(response(FEATURES), {"ignoreNullFields": "false"})
    return results_df.select(
        "request_id", "prediccion", "nivel", response_json.alias("response")
    )


def model_change_impact(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report risk level transitions for logged requests between the previous and current models."""
    current_model, previous_model = get_latest_models(
        load_model_registry(spark, data_dir, model_dir), 2
    )
    return monitoring.level_transitions(
        load_valid_requests(spark, data_dir),
        previous_model,
        current_model,
        SCORING_RULES,
    )


def replay_requests_as_of(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rescore each distinct valid request for auditing, using the model in effect when it was received."""
    valid_df = load_valid_requests(spark, data_dir)
    replayed_df = score_requests_as_of(
        valid_df, load_model_registry(spark, data_dir, model_dir), SCORING_RULES
    )
    return replayed_df.select(
        "request_id", "model_id", "prediccion", "nivel"
    ).distinct()


def risk_mix_by_clinic(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the distribution of request risk levels per clinic, per district and overall."""
    scored_df = score_requests(
        load_valid_requests(spark, data_dir),
        load_latest_model(spark, data_dir, model_dir),
        SCORING_RULES,
    )
    return monitoring.risk_level_distribution(
        scored_df, CLINICS.read(spark, data_dir), SCORING_RULES
    )


def request_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected request counts and the most frequently invalid field per clinic and month."""
    validated_df = requests.validate_requests(
        read_request_log(spark, data_dir), REQUEST_RULES
    )
    return monitoring.rejection_report(validated_df, FEATURES)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in request features relative to the labelled table."""
    return monitoring.feature_drift(
        load_valid_requests(spark, data_dir), COHORT.read(spark, data_dir), FEATURES
    )


def approx_request_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of each request feature in a single pass over the log."""
    return monitoring.monthly_quartiles(load_valid_requests(spark, data_dir), FEATURES)


def impute_then_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Impute missing values from each patient's other features, then score all rows without dropping any.

    Writes the `completed` table, whose `estimated` column lists the imputed features.
    """
    imputed_df = impute(
        COHORT.read(spark, data_dir).select("row_id", *FEATURES), FEATURES
    )
    scored_df = predict(imputed_df, load_latest_model(spark, data_dir, model_dir))
    results_df = scored_df.withColumn("nivel", SCORING_RULES.levels.label("prediction"))
    return write_table(
        resolve_output_folder(spark, output_dir, "imputation"), "completed", results_df
    ).drop("estimated")
