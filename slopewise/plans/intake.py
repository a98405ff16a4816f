"""Jobs that validate, normalise and score patient intake forms entered in clinical units."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from slopewise.clinical import (
    FEATURES,
    INTAKE_FORM,
    INTAKE_FORMS,
    REQUEST_RULES,
    SCORING_RULES,
    VARIABLE_NOTES,
)
from slopewise.functions.dates import utc_date
from slopewise.operators import forms, scoring
from slopewise.operators.forms import deduplicate_entries, deduplicate_forms
from slopewise.operators.incremental import LatestRisk
from slopewise.operators.monitoring import patients_per_level
from slopewise.operators.predict import feature_contributions
from slopewise.operators.profile import annotate_columns
from slopewise.operators.spells import risk_spells
from slopewise.operators.sql_rules import risk_by_category
from slopewise.plans.inputs import (
    load_risk_advice,
    load_latest_model,
    fallback_model,
    load_scored_valid_forms,
    load_or_train_serving_model,
)
from slopewise.sources.model_store import ModelStore
from slopewise.sources.reports import deliver
from slopewise.sources.workspace import resolve_output_folder
from slopewise.streaming.editions import Edition


def _read_distinct_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_forms(INTAKE_FORMS.read(spark, data_dir))


def _read_distinct_valid_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_entries(
        INTAKE_FORMS.read(spark, data_dir).filter(INTAKE_FORM.accepts), INTAKE_FORM
    )


def score_forms_local(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all forms in local mode with the serving model and return one row per form.

    Writes the `answers` table: accepted forms include their raw values, normalised values and
    clinical categories, and quarantined forms list the fields that failed validation.
    """
    categorized_df = forms.categorize(INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM)
    scored_df = scoring.score_forms_locally(
        categorized_df,
        load_or_train_serving_model(spark, data_dir, model_dir, save=False),
        SCORING_RULES,
    )
    with_advice_df = load_risk_advice(spark, data_dir).attach(scored_df, "local")
    results_df = deliver(
        resolve_output_folder(spark, output_dir, "forms"), "answers", with_advice_df
    )
    return results_df.select(
        "form_id", "is_valid", "prediccion", "nivel", "descripcion", "color", "emoji"
    )


def score_forms_validated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all forms using the service's range validation, rounding and advice text.

    Writes the `answers` table: accepted forms include their normalised values. Forms that fail form
    or service validation are quarantined with a list of the invalid fields.
    """
    model = load_or_train_serving_model(spark, data_dir, model_dir)
    advice = load_risk_advice(spark, data_dir)
    scored_df = scoring.score_forms_via_service(
        INTAKE_FORMS.read(spark, data_dir), model, SCORING_RULES, advice
    )
    results_df = deliver(
        resolve_output_folder(spark, output_dir, "forms"), "answers", scored_df
    )
    return results_df.select(
        "form_id", "status", "prediccion", "nivel", "descripcion", "emoji"
    )


def score_forms_fallback_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score valid forms with the model in `model_dir`, falling back to a linear model that is trained but not saved."""
    store = ModelStore(spark, resolve_output_folder(spark, model_dir, "service"))
    model, _ = store.load_or_train(partial(fallback_model, spark, data_dir), save=False)
    scored_df = scoring.score_valid_forms(
        INTAKE_FORMS.read(spark, data_dir), model, SCORING_RULES
    )
    return scored_df.select("form_id", "prediccion", "nivel")


def validate_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row to the `forms` table as accepted or quarantined, and return its validation errors."""
    validated_df = forms.validate_forms(INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM)
    results_df = deliver(
        resolve_output_folder(spark, output_dir, "validation"), "forms", validated_df
    )
    return results_df.select("form_id", "is_valid", "errors")


def fill_form_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forms, fill missing values with defaults and validate the result."""
    deduplicated_df = deduplicate_entries(
        INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM
    )
    validated_df = forms.validate_forms(
        forms.fill_defaults(deduplicated_df, INTAKE_FORM), INTAKE_FORM
    )
    return validated_df.select("form_id", *FEATURES, "n_filled", "is_valid", "errors")


def normalize_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise forms to the model input scale and deduplicate them."""
    normalized_df = forms.normalize(INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM)
    return deduplicate_forms(normalized_df).select("form_id", *FEATURES)


def clinical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BMI, blood pressure and glucose categories of each distinct form."""
    return forms.categorize(_read_distinct_forms(spark, data_dir), INTAKE_FORM).select(
        "form_id", *INTAKE_FORM.categories
    )


def record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each distinct valid form to one row per field, showing the raw value with its unit and the normalised value."""
    return forms.record_summary(
        _read_distinct_valid_forms(spark, data_dir),
        INTAKE_FORM,
        VARIABLE_NOTES.read(spark, data_dir),
    )


def form_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and default values for each form field."""
    counts_df = forms.field_report(INTAKE_FORMS.read(spark, data_dir), INTAKE_FORM)
    annotated_df = annotate_columns(
        counts_df, VARIABLE_NOTES.read(spark, data_dir), FEATURES
    )
    return annotated_df.select(
        "variable",
        "description",
        "unit",
        "n_forms",
        "n_missing",
        "n_invalid",
        "n_default",
    )


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed normalisation constants with the statistics observed in distinct valid forms."""
    return forms.audit_normalization(
        _read_distinct_valid_forms(spark, data_dir),
        INTAKE_FORM,
        REQUEST_RULES.low,
        REQUEST_RULES.high,
    )


def scoring_path_disagreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the forms that local mode and the service score differently, with the reason for each mismatch."""
    model = load_latest_model(spark, data_dir, model_dir)
    return scoring.find_scoring_mismatches(
        INTAKE_FORMS.read(spark, data_dir), model, SCORING_RULES
    )


def score_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute feature contributions to each distinct valid form's score, relative to an average patient."""
    normalized_df = forms.normalize(
        _read_distinct_valid_forms(spark, data_dir), INTAKE_FORM
    )
    contributions_df = feature_contributions(
        normalized_df, load_latest_model(spark, data_dir, model_dir), FEATURES
    )
    return contributions_df.select("form_id", "feature", "contribution")


def approx_patients_per_level(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct patient counts by risk level, per month and overall."""
    return patients_per_level(load_scored_valid_forms(spark, data_dir, model_dir))


def patient_risk_history(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build each patient's risk history by collapsing consecutive valid forms at the same level into time intervals."""
    return risk_spells(load_scored_valid_forms(spark, data_dir, model_dir))


def upsert_patient_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert each patient's latest score into the `patient_risk` table, one quarter at a time.

    Reruns read only new files. The table is rebuilt if a processed file was modified or deleted.
    """
    table_dir = f"{resolve_output_folder(spark, output_dir, 'risk')}/patient_risk"
    edition = Edition.open(spark, INTAKE_FORMS, data_dir, table_dir)
    model = load_latest_model(spark, data_dir, model_dir)
    risk_table = LatestRisk(spark, edition.folder)
    quarter = trunc(utc_date("received_at"), "quarter")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        risk_table.merge_in_turn(
            scoring.score_valid_forms(batch_df, model, SCORING_RULES), batch_id, quarter
        )

    edition.catch_up(upsert_batch)
    return risk_table.read().drop("submitted_at")


def sql_risk_by_category(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Register the scoring rules as SQL functions and query the risk level distribution per clinical category."""
    return risk_by_category(
        INTAKE_FORMS.read(spark, data_dir),
        load_latest_model(spark, data_dir, model_dir),
        SCORING_RULES,
    )
