"""Scoring rules exposed as SQL UDFs for analysts.

They are built from the same SQL as the library's column expressions, so both return the same results. Spark inlines a SQL
UDF at the call site, so it adds no overhead and runs no Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions.columns import literal, quoted
from slopewise.functions.numeric import clamped
from slopewise.functions.polynomial import prediction_sql
from slopewise.model import Model
from slopewise.operators.evaluation import GAP_BANDS, OVERFIT_GAP
from slopewise.operators.forms import Choice, Measurement
from slopewise.operators.scoring import ScoringRules


@dataclass(frozen=True)
class SqlFunction:
    """A scalar SQL function definition: its name, parameter types and body expression."""

    name: str
    parameters: Mapping[str, str]
    body: str


def publish(spark: SparkSession, functions: Iterable[SqlFunction]) -> None:
    """Register temporary SQL functions in this session, replacing any with the same name."""
    for function in functions:
        parameters = ", ".join(
            f"{quoted(name)} {sql_type}"
            for name, sql_type in function.parameters.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(function.name)}({parameters}) RETURN {function.body}"
        )


def rule_functions(rules: ScoringRules) -> list[SqlFunction]:
    """Build `normalize_<field>` or `encode_<field>` per field, plus the category, validation, scoring and overfitting functions."""
    form = rules.form
    score_params = {"score": "double"}
    gap_params = {"gap": "double"}
    field_types = {
        field.name: "string" if isinstance(field, Choice) else "double"
        for field in form.fields
    }
    is_valid_sql = " AND ".join(field.is_allowed() for field in form.fields)
    conversions = [
        (_conversion_function_name(field), field.name, field.normalized(form.scale))
        for field in form.fields
    ]
    categories = [
        (category, name, bands.as_sql(name))
        for category, (name, bands) in form.categories.items()
    ]
    return [
        *(
            SqlFunction(function_name, {field_name: field_types[field_name]}, body)
            for function_name, field_name, body in conversions + categories
        ),
        SqlFunction("is_valid_form", field_types, f"coalesce({is_valid_sql}, false)"),
        SqlFunction(
            "clamp_prediction", score_params, clamped("score", *rules.local_range)
        ),
        SqlFunction("risk_level", score_params, rules.levels.as_sql("score")),
        SqlFunction("is_overfit", gap_params, f"gap > {literal(OVERFIT_GAP)}"),
        SqlFunction("generalizes", gap_params, f"gap < {literal(OVERFIT_GAP)}"),
        SqlFunction("overfit_band", gap_params, GAP_BANDS.as_sql("gap")),
    ]


def model_function(name: str, model: Model, features: Sequence[str]) -> SqlFunction:
    """Build a SQL function that takes the normalised `features` in order and returns the unrounded, unclamped prediction."""
    return SqlFunction(name, dict.fromkeys(features, "double"), prediction_sql(model))


def risk_by_category(forms: DataFrame, model: Model, rules: ScoringRules) -> DataFrame:
    """Register the rule functions and the model (as `served_prediction`), then query the risk level distribution per category."""
    form = rules.form
    publish(
        forms.sparkSession,
        [
            *rule_functions(rules),
            model_function("served_prediction", model, form.names),
        ],
    )
    fields = ", ".join(map(quoted, form.names))
    conversion_exprs = {
        field.name: f"{quoted(_conversion_function_name(field))}({quoted(field.name)})"
        for field in form.fields
    }
    measures = ", ".join(
        f"({literal(name)} AS measure, {quoted(category)}({quoted(name)}) AS category, {conversion_exprs[name]} AS normalized)"
        for category, (name, _) in form.categories.items()
    )
    statement = f"""
        WITH valid AS (SELECT DISTINCT form_id, {fields} FROM {{forms}} WHERE is_valid_form({fields})),
        scored AS (
            SELECT clamp_prediction(served_prediction({", ".join(conversion_exprs.values())})) AS prediccion,
                   array({measures}) AS measures
            FROM valid),
        measured AS (SELECT prediccion, inline(measures) FROM scored),
        banded AS (SELECT *, risk_level(prediccion) AS nivel FROM measured)
        SELECT measure, category, nivel, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY measure, category) AS share,
               avg(normalized) AS mean_normalized, avg(prediccion) AS mean_prediccion
        FROM banded GROUP BY measure, category, nivel"""
    return forms.sparkSession.sql(statement, forms=forms)


def _conversion_function_name(field: Measurement | Choice) -> str:
    return f"{'encode' if isinstance(field, Choice) else 'normalize'}_{field.name}"
