"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The `*_sql` modules favour clarity over scalability and deliberately duplicate the business rules,
so the tests compare two independent implementations. Each table is exposed as a view of the same name.
"""

FEATURES = "age, sex, bmi, bp, s1, s2, s3, s4, s5, s6"
FEATURE_NAMES = FEATURES.split(", ")
VARIABLE_NAMES = [*FEATURE_NAMES, "target"]

# isfinite is needed because Parquet statistics exclude NaN, and DuckDB may evaluate a range predicate from them alone.
FORM_RULES = {
    "age": "age BETWEEN 18 AND 80",
    "sex": "sex IN ('Mujer', 'Hombre')",
    "bmi": "isfinite(bmi) AND bmi BETWEEN 15 AND 50",
    "bp": "bp BETWEEN 60 AND 140",
    "s1": "s1 BETWEEN 100 AND 300",
    "s2": "s2 BETWEEN 50 AND 250",
    "s3": "s3 BETWEEN 20 AND 100",
    "s4": "isfinite(s4) AND s4 BETWEEN 1 AND 10",
    "s5": "isfinite(s5) AND s5 BETWEEN 3.5 AND 6.5",
    "s6": "s6 BETWEEN 60 AND 200",
}

MEAN_AND_STD = {
    "age": (48.5, 13.1),
    "bmi": (26.4, 4.4),
    "bp": (94.6, 13.8),
    "s1": (189.1, 34.6),
    "s2": (115.4, 30.4),
    "s3": (49.8, 12.9),
    "s4": (4.07, 1.29),
    "s5": (4.64, 0.52),
    "s6": (91.3, 11.5),
}


def render_for_each(
    template: str, names: list[str] = FEATURE_NAMES, separator: str = ", "
) -> str:
    """Substitute each name for `@` in `template` and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def level(score: str) -> str:
    return f"""CASE WHEN NOT isfinite({score}) THEN NULL WHEN {score} < 100 THEN 'Bajo'
        WHEN {score} < 175 THEN 'Moderado' WHEN {score} < 250 THEN 'Alto' WHEN {score} >= 250 THEN 'Muy Alto' END"""


def month(timestamp: str) -> str:
    return f"date_trunc('month', make_timestamp(epoch_us({timestamp})))::DATE"


def r2(actual: str, predicted: str) -> str:
    mse = f"avg(({actual} - {predicted}) ^ 2)"
    return f"""CASE WHEN count({actual}) < 2 THEN NULL
        WHEN min({actual}) = max({actual}) THEN ({mse} = 0)::DOUBLE
        ELSE 1 - {mse} / var_pop({actual}) END"""


def predictions(
    source_table: str, key_col: str, models_table: str = "saved_models"
) -> str:
    """Build a query for the prediction `p` per key and model. Features in `source_table` must be normalised."""
    return f"""
    SELECT {key_col}, model_id, any_value(intercept) + sum(
        term.coefficient * list_product([x[list_position({FEATURE_NAMES}, name)] FOR name IN term.factors])) AS p
    FROM (SELECT DISTINCT {key_col}, [{FEATURES}] AS x FROM {source_table}),
         (SELECT model_id, intercept, unnest(terms) AS term FROM {models_table})
    GROUP BY ALL"""


SERVED_MODEL_SUBQUERY = "(FROM saved_models ORDER BY model_id DESC LIMIT 1)"

COMPLETE_ROWS_CTE = f"complete AS (FROM cohort WHERE {render_for_each('isfinite(@)', VARIABLE_NAMES, ' AND ')})"

CELLS_CTE = f"""
variables AS (SELECT unnest({VARIABLE_NAMES}) AS variable, unnest(range(1, 12)) AS place),
stored_cells AS (
    SELECT row_id, clinic_id, variable, place, [{FEATURES}, target][place] AS stored FROM cohort, variables),
cells AS (SELECT *, CASE WHEN isfinite(stored) THEN stored END AS value FROM stored_cells)"""

SAMPLE_STD = "CASE WHEN count(value) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END"

BASELINE_CTE = f"""{CELLS_CTE},
baseline AS (
    SELECT variable AS feature, avg(value) AS centre, nullif({SAMPLE_STD}, 0) AS spread,
           min(value) AS low, max(value) AS high
    FROM cells GROUP BY ALL)"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them explicitly outside string literals.
REQUESTS_CTE = rf"""
bodies AS (
    SELECT DISTINCT *, NOT coalesce(
        json_valid(body) AND regexp_matches(body, '^\s*\{{')
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'),
        false) AS parse_error
    FROM api_requests),
members AS (
    SELECT request_id, member.key AS feature, member.value ->> '$' AS text, member.type AS kind
    FROM bodies, json_each(if(parse_error, '{{}}', body)) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1),
fields AS (
    SELECT request_id, parse_error, feature, place, text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), text::DOUBLE, NULL) AS value,
           NOT coalesce(value BETWEEN -0.2 AND 0.2, false) AS fails
    FROM (FROM bodies, (SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range(10)) AS place))
    LEFT JOIN members USING (request_id, feature)),
requests AS (
    FROM bodies JOIN (
        SELECT request_id, NOT bool_or(fails) AS is_valid,
               if(bool_or(parse_error), 'body',
                  coalesce(string_agg(feature, ',' ORDER BY place) FILTER (fails), '')) AS errors,
               {render_for_each("max(value) FILTER (feature = '@') AS @")}
        FROM fields GROUP BY request_id) USING (request_id)),
valid_requests AS (FROM requests WHERE is_valid)"""

SCORED_REQUESTS_CTE = f"""{REQUESTS_CTE},
answers AS (
    SELECT *, round(p, 2) AS prediccion, {level("prediccion")} AS nivel
    FROM requests LEFT JOIN ({predictions("valid_requests", "request_id", SERVED_MODEL_SUBQUERY)}) USING (request_id))"""

FORM_ERRORS = "concat_ws(',', {})".format(
    ", ".join(f"if({rule}, NULL, '{name}')" for name, rule in FORM_RULES.items())
)

_NORMALIZED_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) THEN round(({name}::DOUBLE - {mean}) / {std} * 0.0476, 5) END AS {name}"
    for name, (mean, std) in MEAN_AND_STD.items()
)

FORMS_CTE = f"""
forms AS (SELECT DISTINCT *, {FORM_ERRORS} AS errors, errors = '' AS is_valid FROM intake_forms),
normalized AS (
    SELECT * REPLACE ({_NORMALIZED_COLUMNS}, CASE WHEN sex = 'Hombre' THEN 0.051e0 WHEN sex NOTNULL THEN -0.044e0 END AS sex)
    FROM forms)"""

SCORED_FORMS_CTE = f"""{FORMS_CTE},
scored AS (
    SELECT *, CASE WHEN is_valid THEN least(346, greatest(25, p)) END AS prediccion, {level("prediccion")} AS nivel,
           CASE WHEN {render_for_each("abs(@) <= 0.2", separator=" AND ")} THEN round(p, 2) END AS api_prediccion,
           {level("api_prediccion")} AS api_nivel
    FROM normalized
    LEFT JOIN ({predictions("(FROM normalized WHERE is_valid)", "form_id", SERVED_MODEL_SUBQUERY)}) USING (form_id))"""

CATEGORY_COLUMNS = """
    CASE WHEN NOT isfinite(bmi) THEN NULL WHEN bmi < 18.5 THEN 'Bajo peso' WHEN bmi < 25 THEN 'Peso normal'
         WHEN bmi < 30 THEN 'Sobrepeso' WHEN bmi >= 30 THEN 'Obesidad' END AS bmi_category,
    CASE WHEN bp < 70 THEN 'Hipotensión' WHEN bp <= 100 THEN 'Normal' WHEN bp <= 120 THEN 'Elevada'
         WHEN bp > 120 THEN 'Hipertensión' END AS bp_category,
    CASE WHEN s6 < 100 THEN 'Normal' WHEN s6 < 126 THEN 'Prediabetes'
         WHEN s6 >= 126 THEN 'Rango diabético' END AS glucose_category"""

OUTCOMES_CTE = """
outcomes AS (
    SELECT form_id, target FROM follow_ups WHERE isfinite(target)
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY recorded_at DESC, follow_up_id DESC) = 1)"""
