"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.clinical import (
    API_REQUESTS,
    COHORT,
    CUBIC_DESIGN,
    INTAKE_FORMS,
    LINEAR_DESIGN,
    REQUEST_RULES,
    RISK_BANDS,
    RISK_LEVELS,
    SCORING_RULES,
    SAVED_MODELS,
    VARIABLES,
)
from slopewise.functions.numeric import is_finite
from slopewise.model import Model
from slopewise.operators.least_squares import Design
from slopewise.operators.requests import valid_requests
from slopewise.operators.scoring import Advice, score_valid_forms
from slopewise.operators.study import Study
from slopewise.sources.model_store import ModelStore, get_served_model
from slopewise.sources.tables import spread


def load_complete_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort rows whose features and target are all finite."""
    return COHORT.read(spark, data_dir).filter(is_finite(*VARIABLES))


def build_cohort_study(
    spark: SparkSession,
    data_dir: str,
    design: Design = CUBIC_DESIGN,
    **study_options: int,
) -> Study:
    """Build a `Study` on the cohort's standard 80/20 split; `study_options` accepts `folds` and `curve_points`."""
    return Study(COHORT.read(spark, data_dir), "row_id", design, **study_options)


def fallback_model(spark: SparkSession, data_dir: str) -> Model:
    """Train the linear model used when no saved model exists."""
    return build_cohort_study(spark, data_dir, LINEAR_DESIGN).models[1]


def load_model_registry(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load the model registry from `model_dir` if given, otherwise from the saved models table."""
    return (
        ModelStore(spark, model_dir).registry()
        if model_dir
        else SAVED_MODELS.read(spark, data_dir)
    )


def load_latest_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Model:
    """Load the latest model from the registry."""
    return get_served_model(load_model_registry(spark, data_dir, model_dir))


def load_or_train_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, *, save: bool = True
) -> Model:
    """Load the serving model. If `model_dir` contains none, train the fallback and optionally save it there."""
    if not model_dir:
        return load_latest_model(spark, data_dir)
    return ModelStore(spark, model_dir).load_or_train(
        lambda: fallback_model(spark, data_dir), save=save
    )[0]


def load_risk_advice(spark: SparkSession, data_dir: str) -> Advice:
    return Advice.load(RISK_LEVELS.read(spark, data_dir), RISK_BANDS)


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log and partition it for parallel parsing, since parsing is ten times slower than reading."""
    return spread(API_REQUESTS.read(spark, data_dir))


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid requests with their parsed features, keeping duplicates."""
    return valid_requests(read_request_log(spark, data_dir), REQUEST_RULES)


def load_scored_valid_forms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load valid forms and score them in local mode with the latest model, keeping duplicates."""
    return score_valid_forms(
        INTAKE_FORMS.read(spark, data_dir),
        load_latest_model(spark, data_dir, model_dir),
        SCORING_RULES,
    )
