"""Jobs that evaluate risk scores against one-year follow-up outcomes and retrain models on those outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from slopewise.clinical import (
    CUBIC_DESIGN,
    FEATURES,
    FOLLOW_UPS,
    INTAKE_FORM,
    INTAKE_FORMS,
    RISK_BANDS,
    SCORING_RULES,
    TARGET,
    VARIABLES,
)
from slopewise.operators import outcomes
from slopewise.operators.discrimination import discrimination_metrics
from slopewise.operators.evaluation import compare_candidates
from slopewise.operators.forms import categorize, normalize
from slopewise.operators.isotonic import fit_isotonic, interpolate
from slopewise.operators.predict import predict, predict_saved
from slopewise.operators.scoring import UNKNOWN_LEVEL_EMOJI, score_valid_forms
from slopewise.operators.split import Holdout
from slopewise.operators.study import Study
from slopewise.plans.inputs import (
    build_cohort_study,
    load_risk_advice,
    load_latest_model,
    load_scored_valid_forms,
    load_model_registry,
)
from slopewise.sources.model_store import ModelStore, describe_models, get_served_entry
from slopewise.sources.reports import write_table, write_tables
from slopewise.sources.workspace import materialize, resolve_output_folder


def _read_valid_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return INTAKE_FORMS.read(spark, data_dir).filter(INTAKE_FORM.accepts)


def _read_labelled_forms(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Return the deduplicated valid forms, normalized to the model scale and joined with their outcomes."""
    normalized = normalize(_read_valid_forms(spark, data_dir), INTAKE_FORM)
    return outcomes.with_outcome(normalized, FOLLOW_UPS.read(spark, data_dir), how)


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the forms and left join each with its latest observed outcome."""
    forms = INTAKE_FORMS.read(spark, data_dir).select("form_id", *FEATURES)
    labelled = outcomes.attach_target(forms, FOLLOW_UPS.read(spark, data_dir))
    return labelled.select("form_id", *FEATURES, TARGET, "n_follow_ups")


def risk_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct follow-up's risk level, with its message, colour and icon in `api` and `local` modes."""
    follow_ups = FOLLOW_UPS.read(spark, data_dir).dropDuplicates(["follow_up_id"])
    levels = follow_ups.select(
        "follow_up_id",
        explode(lit(["api", "local"])).alias("mode"),
        RISK_BANDS.label(TARGET).alias("nivel"),
    )
    return load_risk_advice(spark, data_dir).attach(
        levels, col("mode"), UNKNOWN_LEVEL_EMOJI
    )


def outcome_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed progression over a cube of BMI, blood pressure and glucose categories."""
    labelled = outcomes.with_outcome(
        _read_valid_forms(spark, data_dir), FOLLOW_UPS.read(spark, data_dir)
    )
    return outcomes.outcome_cube(
        categorize(labelled, INTAKE_FORM), list(INTAKE_FORM.categories)
    )


def outcome_accuracy_by_month(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the served model's error metrics against observed outcomes, by form submission month."""
    scored = load_scored_valid_forms(spark, data_dir, model_dir)
    return outcomes.accuracy_by_month(
        outcomes.with_outcome(scored, FOLLOW_UPS.read(spark, data_dir), "left")
    )


def risk_level_confusion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of predicted and observed risk levels."""
    scored = load_scored_valid_forms(spark, data_dir, model_dir)
    return outcomes.level_confusion(
        outcomes.with_outcome(scored, FOLLOW_UPS.read(spark, data_dir)), RISK_BANDS
    )


def risk_discrimination(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute AUC, average precision, sensitivity and specificity for each saved model and risk threshold."""
    registry = load_model_registry(spark, data_dir, model_dir)
    thresholds = [band.limit for band in RISK_BANDS.bounded]
    predictions = predict_saved(_read_labelled_forms(spark, data_dir), registry)
    scored = predictions.withColumn(
        "prediccion", SCORING_RULES.local_score("prediction")
    )
    metrics = discrimination_metrics(
        scored, "model_id", "prediccion", TARGET, thresholds
    )
    model_thresholds = registry.select(
        "model_id", explode(lit(thresholds)).alias("threshold")
    )
    return model_thresholds.join(metrics, ["model_id", "threshold"], "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def calibrate_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate the served model's scores with isotonic regression on outcomes, and reassign each form's risk level.

    Writes `calibration` (the knots, tagged with the model ID), `calibrated_forms` (also returned) and `test_report`
    (the calibration gain on the 20% of outcomes held out from fitting). The model itself is not modified.
    """
    folder = resolve_output_folder(spark, output_dir, "calibration")
    served = get_served_entry(load_model_registry(spark, data_dir, model_dir))
    scored = score_valid_forms(
        INTAKE_FORMS.read(spark, data_dir), served.model, SCORING_RULES
    ).select("form_id", "prediccion")
    forms = materialize(
        outcomes.with_outcome(scored, FOLLOW_UPS.read(spark, data_dir), "left")
    )
    holdout = Holdout(forms.dropna(subset=TARGET), "form_id")
    isotonic_fit = fit_isotonic(holdout.train, "prediccion", TARGET)
    knots = write_table(
        folder,
        "calibration",
        isotonic_fit.withColumn("model_id", lit(served.model_id).cast("long")),
    )
    split_forms = holdout.rows.select(*forms.columns, holdout.split.alias("split"))
    split_forms = split_forms.unionByName(
        forms.filter(isnull(TARGET)), allowMissingColumns=True
    )
    calibrated = interpolate(split_forms, "prediccion", knots, "calibrated")
    display_scores = calibrated.withColumn(
        "shown", SCORING_RULES.service_score("calibrated")
    )
    banded = (
        SCORING_RULES.with_level(display_scores)
        .withColumn("calibrated_nivel", RISK_BANDS.label("shown"))
        .drop("shown")
    )
    calibrated_forms = write_table(folder, "calibrated_forms", banded)
    write_table(
        folder,
        "test_report",
        outcomes.calibration_gain(
            calibrated_forms.filter("split = 'test'"), RISK_BANDS
        ),
    )
    return calibrated_forms.select(
        "form_id", "split", "prediccion", "calibrated", "nivel", "calibrated_nivel"
    )


def retrain_on_follow_ups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain the three models on forms labelled with their outcomes, and compare them with the served model.

    Always writes the `labelled` table. Saves a `model` only if a challenger outperforms the served model.
    """
    folder = resolve_output_folder(spark, output_dir, "retraining")
    labelled = _read_labelled_forms(spark, data_dir).select("form_id", *VARIABLES)
    study = Study(write_table(folder, "labelled", labelled), "form_id", CUBIC_DESIGN)
    challengers = {f"degree_{degree}": model for degree, model in study.models.items()}
    scores, best_name = compare_candidates(
        study, {"served": load_latest_model(spark, data_dir, model_dir), **challengers}
    )
    if best_name in challengers:
        ModelStore(spark, folder).save(challengers[best_name])
    return scores


def deploy_and_monitor_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the best newly trained model as the served model, and evaluate all saved models on observed outcomes.

    Writes the `model` store, the `report` table (also returned), and the new model's `accuracy_by_month` and
    `level_confusion` tables. A run interrupted after saving the model resumes at the reporting step.
    """
    folder = resolve_output_folder(spark, output_dir, "deployment")
    store = ModelStore(spark, folder)
    if store.is_empty():
        store.replace(load_model_registry(spark, data_dir))
    with store.release(
        lambda: build_cohort_study(spark, data_dir).best_model, keep_earlier=True
    ):
        forms = materialize(
            _read_labelled_forms(spark, data_dir, "left").select(
                "submitted_at", *VARIABLES
            )
        )
        scored = predict(forms, store.load()).withColumn(
            "prediccion", SCORING_RULES.local_score("prediction")
        )
        accuracy = outcomes.accuracy_by_model(
            forms.dropna(subset=TARGET), store.registry(), SCORING_RULES
        )
        model_metadata = describe_models(store.registry(), FEATURES, TARGET).drop(
            "target_name"
        )
        tables = write_tables(
            folder,
            report=model_metadata.join(accuracy, "model_id", "left").fillna(
                {"n_outcomes": 0}
            ),
            accuracy_by_month=outcomes.accuracy_by_month(scored),
            level_confusion=outcomes.level_confusion(scored, RISK_BANDS),
        )
    return tables["report"]
