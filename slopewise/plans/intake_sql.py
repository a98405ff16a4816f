"""DuckDB reference queries for the intake form jobs."""

from slopewise.plans.inputs_sql import (
    CATEGORY_COLUMNS,
    FEATURE_NAMES,
    FEATURES,
    FORM_ERRORS,
    FORM_RULES,
    FORMS_CTE,
    MEAN_AND_STD,
    SCORED_FORMS_CTE,
    SERVED_MODEL_SUBQUERY,
    render_for_each,
)

_DEFAULTS = dict(
    age=49, sex="Mujer", bmi=26.4, bp=95, s1=189, s2=115, s3=50, s4=4.1, s5=4.6, s6=91
)
_MISSING_PREDICATES = {
    name: "sex IS NULL" if name == "sex" else f"isnan({name}::DOUBLE) IS NOT FALSE"
    for name in _DEFAULTS
}

SCORE_FORMS_LOCAL = f"""
WITH {SCORED_FORMS_CTE}
SELECT form_id, is_valid, prediccion, nivel, local_text AS descripcion, color, emoji
FROM intake_forms JOIN scored USING (form_id) LEFT JOIN risk_levels USING (nivel)"""

SCORE_FORMS_VALIDATED = f"""
WITH {SCORED_FORMS_CTE}
SELECT form_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN api_nivel IS NULL THEN 'rejected' ELSE 'scored' END AS status,
       api_prediccion AS prediccion, api_nivel AS nivel, api_text AS descripcion,
       CASE WHEN api_nivel NOTNULL THEN coalesce(emoji, '⚪') END AS emoji
FROM intake_forms JOIN scored USING (form_id) LEFT JOIN risk_levels ON risk_levels.nivel = api_nivel"""

VALIDATE_FORMS = f"SELECT form_id, {FORM_ERRORS} = '' AS is_valid, {FORM_ERRORS} AS errors FROM intake_forms"

_FILLED_COLUMNS = ", ".join(
    f"if({_MISSING_PREDICATES[name]}, {default!r}, {name}) AS {name}"
    for name, default in _DEFAULTS.items()
)
_N_FILLED = " + ".join(
    f"({predicate})::INT" for predicate in _MISSING_PREDICATES.values()
)

FILL_FORM_DEFAULTS = f"""
SELECT *, {FORM_ERRORS} = '' AS is_valid, {FORM_ERRORS} AS errors
FROM (SELECT DISTINCT form_id, {_FILLED_COLUMNS}, {_N_FILLED} AS n_filled FROM intake_forms)"""

NORMALIZE_FORMS = f"WITH {FORMS_CTE} SELECT form_id, {FEATURES} FROM normalized"

CLINICAL_CATEGORIES = f"SELECT DISTINCT form_id, {CATEGORY_COLUMNS} FROM intake_forms"

_FIELD_ROWS = render_for_each(
    """SELECT form_id, '@' AS variable, forms.@::VARCHAR AS text, scaled.@ AS normalized
       FROM forms JOIN normalized AS scaled USING (form_id, is_valid) WHERE is_valid""",
    separator=" UNION ALL ",
)

RECORD_SUMMARY = f"""
WITH {FORMS_CTE}
SELECT form_id, variable, text || coalesce(' ' || unit, '') AS entered, normalized
FROM ({_FIELD_ROWS}) LEFT JOIN variable_notes USING (variable)"""

_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS variable, count(*) AS n_forms, count(*) FILTER ({_MISSING_PREDICATES[name]}) AS n_missing,
               n_forms - n_missing - count(*) FILTER ({FORM_RULES[name]}) AS n_invalid,
               count(*) FILTER ({name} = {default!r}) AS n_default FROM forms"""
    for name, default in _DEFAULTS.items()
)

FORM_FIELD_REPORT = f"""
WITH {FORMS_CTE}
SELECT variable, description, unit, n_forms, n_missing, n_invalid, n_default
FROM ({_FIELD_COUNTS}) LEFT JOIN variable_notes USING (variable)"""

NORMALIZATION_AUDIT = f"WITH {FORMS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n, avg(forms.{name}) AS mean, stddev_pop(forms.{name}) AS std,
               (mean - {mean}) / {std} AS shift, std / {std} AS std_ratio,
               count(*) FILTER (abs(normalized.{name}) > 0.2) AS n_beyond
        FROM forms JOIN normalized USING (form_id, is_valid) WHERE is_valid"""
    for name, (mean, std) in MEAN_AND_STD.items()
)

SCORING_PATH_DISAGREEMENT = f"""
WITH {SCORED_FORMS_CTE}
SELECT form_id,
       CASE WHEN api_prediccion IS NULL THEN 'rejected' WHEN nivel <> api_nivel THEN 'level'
            WHEN p NOT BETWEEN 25 AND 346 THEN 'clamped' END AS reason,
       prediccion AS local_prediccion, nivel AS local_nivel, api_prediccion, api_nivel
FROM scored WHERE is_valid AND reason NOTNULL"""

SCORE_CONTRIBUTIONS = f"""
WITH {FORMS_CTE},
term_values AS (
    SELECT form_id, list_distinct(term.factors) AS owners, term.coefficient * list_product(
        [[{FEATURES}][list_position({FEATURE_NAMES}, name)] FOR name IN term.factors]) AS points
    FROM normalized, (SELECT unnest(terms) AS term FROM {SERVED_MODEL_SUBQUERY}) WHERE is_valid)
SELECT form_id, feature, sum(if(list_contains(owners, feature), points / len(owners), 0)) AS contribution
FROM term_values, unnest({FEATURE_NAMES}) AS names(feature) GROUP BY ALL"""

UPSERT_PATIENT_RISK = f"""
WITH {SCORED_FORMS_CTE}
SELECT patient_id, form_id, clinic_id, prediccion, nivel FROM scored WHERE is_valid AND patient_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY submitted_at DESC, form_id DESC) = 1"""

PATIENT_RISK_HISTORY = f"""
WITH {SCORED_FORMS_CTE},
once AS (
    SELECT DISTINCT patient_id, form_id, submitted_at, prediccion, nivel
    FROM scored WHERE is_valid AND patient_id NOTNULL),
marked AS (
    SELECT *, nivel IS DISTINCT FROM lag(nivel) OVER (PARTITION BY patient_id ORDER BY submitted_at, form_id) AS opens
    FROM once),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY submitted_at, form_id))::BIGINT AS spell
    FROM marked),
spells AS (
    SELECT patient_id, spell, nivel, min(submitted_at) AS started_at, count(*) AS n_forms,
           avg(prediccion) AS mean_prediccion
    FROM numbered GROUP BY ALL)
SELECT patient_id, spell, nivel, lag(nivel) OVER in_turn AS previous_nivel, started_at,
       lead(started_at) OVER in_turn AS ended_at, n_forms, mean_prediccion
FROM spells WINDOW in_turn AS (PARTITION BY patient_id ORDER BY spell)"""

SQL_RISK_BY_CATEGORY = f"""
WITH {SCORED_FORMS_CTE},
measured AS (
    SELECT unnest(['bmi', 'bp', 's6']) AS measure, unnest([bmi_category, bp_category, glucose_category]) AS category,
           unnest([bmi, bp, s6]) AS value, nivel, prediccion
    FROM scored JOIN (SELECT form_id, {CATEGORY_COLUMNS} FROM forms) USING (form_id) WHERE is_valid)
SELECT measure, category, nivel, count(*) AS n, n / sum(n) OVER (PARTITION BY measure, category) AS share,
       avg(value) AS mean_normalized, avg(prediccion) AS mean_prediccion
FROM measured GROUP BY measure, category, nivel"""
