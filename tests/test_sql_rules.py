"""Tests that SQL functions match their Column expressions, including boundaries and nulls, and use no Python UDFs."""

import math
import re

from pyspark.sql.functions import expr

from slopewise.clinical import (
    FEATURES,
    INTAKE_FORM,
    INTAKE_FORMS,
    RISK_BANDS,
    SCORING_RULES,
)
from slopewise.operators import forms
from slopewise.operators.evaluation import GAP_BANDS, generalizes, is_overfit
from slopewise.operators.sql_rules import publish, rule_functions
from slopewise.plans import intake
from slopewise.sources.tables import local_table
from tests.support.compare import assert_same_rows


def test_form_functions_match_column_expressions(spark, odd_dir):
    publish(spark, rule_functions(SCORING_RULES))
    forms_df = INTAKE_FORMS.read(spark, odd_dir)
    feature_exprs = [
        f"{'encode' if name == 'sex' else 'normalize'}_{name}({name})"
        for name in FEATURES
    ]
    category_exprs = ["bmi_category(bmi)", "bp_category(bp)", "glucose_category(s6)"]
    actual_df = forms_df.selectExpr(
        "form_id",
        f"is_valid_form({', '.join(FEATURES)})",
        *category_exprs,
        *feature_exprs,
    )
    expected_df = forms.normalize(
        forms.categorize(forms.validate_forms(forms_df, INTAKE_FORM), INTAKE_FORM),
        INTAKE_FORM,
    )
    assert_same_rows(
        actual_df,
        expected_df.select("form_id", "is_valid", *INTAKE_FORM.categories, *FEATURES),
        tolerance=0,
    )


def test_score_and_gap_functions_match_column_expressions_after_registering_twice(
    spark,
):
    for _ in range(2):
        publish(spark, rule_functions(SCORING_RULES))
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.04,
        0.05,
        0.1,
        0.15,
        0.2,
        25.0,
        99.99,
        100.0,
        250.0,
        400.0,
    ]
    df = local_table(spark, enumerate(values), "id int, x double")
    function_names = (
        "clamp_prediction",
        "risk_level",
        "is_overfit",
        "generalizes",
        "overfit_band",
    )
    rules = (
        SCORING_RULES.local_score,
        RISK_BANDS.label,
        is_overfit,
        generalizes,
        GAP_BANDS.label,
    )
    actual_df = df.select("id", *(expr(f"{name}(x)") for name in function_names))
    assert_same_rows(actual_df, df.select("id", *(rule("x") for rule in rules)))
    assert actual_df.filter("id = 6").first()[1:] == (
        25.0,
        "Bajo",
        False,
        False,
        "mild",
    )


def test_report_plan_contains_no_python_udfs(spark, odd_dir):
    plan = (
        intake.sql_risk_by_category(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|UDF", plan)
