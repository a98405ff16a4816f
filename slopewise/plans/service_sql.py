"""DuckDB reference queries for the scoring and request log jobs."""

from slopewise.plans.inputs_sql import (
    SCORED_REQUESTS_CTE,
    BASELINE_CTE,
    COMPLETE_ROWS_CTE,
    FEATURE_NAMES,
    FEATURES,
    REQUESTS_CTE,
    render_for_each,
    level,
    month,
    predictions,
)

_ALL_SCORES = f"""{REQUESTS_CTE},
scores AS (
    SELECT request_id, model_id, round(p, 2) AS prediccion, {level("prediccion")} AS nivel,
           dense_rank() OVER (ORDER BY model_id DESC) AS recency
    FROM ({predictions("valid_requests", "request_id")}))"""

SCORE_REQUESTS_BATCH = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT request_id, is_valid, errors, prediccion, nivel, api_text AS descripcion
FROM api_requests JOIN answers USING (request_id) LEFT JOIN risk_levels USING (nivel)"""

MODEL_INFO = f"""
SELECT model_id, if(degree = 1, 'linear', 'polynomial') AS kind, degree,
       array_to_string([name FOR name IN {FEATURE_NAMES} IF list_contains(used, name)], ',') AS features,
       'target' AS target_name, n_train, len(terms)::INT AS n_terms, model_id = max(model_id) OVER () AS is_served
FROM (
    SELECT *, list_max([len(term.factors) FOR term IN terms])::INT AS degree,
           flatten([term.factors FOR term IN terms]) AS used
    FROM saved_models)"""

PREDICT_SAVED_MODELS = f"""
WITH usable AS (FROM cohort WHERE {render_for_each("isfinite(@)", separator=" AND ")})
SELECT model_id, row_id, p AS prediction
FROM (FROM saved_models, cohort) LEFT JOIN ({predictions("usable", "row_id")}) USING (model_id, row_id)"""

EXAMPLE_RECORD = f"""
WITH {COMPLETE_ROWS_CTE} SELECT row_id, {render_for_each("round(@, 4) AS @")}, target AS valor_real FROM complete ORDER BY row_id LIMIT 1"""

_PADDED_DECIMAL = (
    r"^[\pZ\x09-\x0D\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\x09-\x0D\x85]*$"
)

PARSE_REQUESTS = f"""
WITH {REQUESTS_CTE},
numbers AS (
    SELECT request_id, feature,
           if(kind = 'BOOLEAN', (text = 'true')::INT, try_cast(regexp_extract(text, '{_PADDED_DECIMAL}', 1) AS DOUBLE))
           AS number
    FROM members),
parsed AS (SELECT request_id, {render_for_each("max(number) FILTER (feature = '@') AS @")} FROM numbers GROUP BY request_id)
SELECT request_id, parse_error, {FEATURES}
FROM api_requests JOIN bodies USING (request_id) LEFT JOIN parsed USING (request_id)"""

VALIDATE_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, feature AS field,
       CASE WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'not_a_number'
            WHEN value < 0 THEN 'too_low' ELSE 'too_high' END AS reason, value
FROM fields WHERE fails AND NOT parse_error
UNION ALL SELECT request_id, 'body', 'malformed', NULL FROM bodies WHERE parse_error"""

MODEL_CHANGE_IMPACT = f"""
WITH {_ALL_SCORES}
SELECT earlier.nivel AS old_nivel, later.nivel AS new_nivel, count(*) AS n,
       avg(later.prediccion - earlier.prediccion) AS mean_change,
       max(abs(later.prediccion - earlier.prediccion)) AS max_abs_change
FROM scores earlier JOIN scores later USING (request_id) WHERE earlier.recency = 2 AND later.recency = 1 GROUP BY ALL"""

REPLAY_REQUESTS_AS_OF = f"""
WITH {_ALL_SCORES}, in_effect AS (
    SELECT request_id, first(model_id ORDER BY saved_at DESC, model_id DESC) AS model_id
    FROM valid_requests LEFT JOIN saved_models ON saved_at <= received_at GROUP BY request_id)
SELECT request_id, model_id, prediccion, nivel FROM in_effect LEFT JOIN scores USING (request_id, model_id)"""

RISK_MIX_BY_CLINIC = f"""
WITH {SCORED_REQUESTS_CTE},
placed AS (FROM answers LEFT JOIN clinics USING (clinic_id) WHERE is_valid),
scoped AS (
    SELECT 'clinic' AS scope, district, clinic_id, nivel, prediccion FROM placed
    UNION ALL SELECT 'district', district, NULL, nivel, prediccion FROM placed
    UNION ALL SELECT 'all', NULL, NULL, nivel, prediccion FROM placed)
SELECT scope, district, clinic_id, nivel, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY scope, district, clinic_id) AS share,
       avg(prediccion) AS mean_prediccion
FROM scoped GROUP BY scope, district, clinic_id, nivel"""

REQUEST_REJECTION_REPORT = f"""
WITH {REQUESTS_CTE},
dated AS (SELECT *, {month("received_at")} AS month FROM requests JOIN (
    SELECT request_id, count(*) AS copies FROM api_requests GROUP BY ALL) USING (request_id)),
failures AS (
    SELECT clinic_id, month, feature, place, count(*) AS n
    FROM dated JOIN fields USING (request_id, parse_error) WHERE fails AND NOT parse_error GROUP BY ALL)
SELECT clinic_id, month, sum(copies)::BIGINT AS n_rows, count(*) AS n_requests,
       count(*) FILTER (NOT is_valid) AS n_rejected, count(*) FILTER (parse_error) AS n_malformed,
       n_rejected / n_requests AS reject_rate,
       (SELECT first(feature ORDER BY n DESC, place) FROM failures
        WHERE failures.clinic_id IS NOT DISTINCT FROM dated.clinic_id AND failures.month = dated.month) AS top_field
FROM dated GROUP BY clinic_id, month"""

REQUEST_FEATURE_DRIFT = f"""
WITH {REQUESTS_CTE}, {BASELINE_CTE},
binned AS (
    SELECT *, len([i FOR i IN range(1, 25) IF value >= low + i * ((high - low) / 25)]) AS bin
    FROM (SELECT {month("received_at")} AS month, feature, value FROM valid_requests JOIN fields USING (request_id)
          UNION ALL SELECT NULL, variable, value FROM cells WHERE value NOTNULL)
    LEFT JOIN baseline USING (feature)),
shapes AS (
    SELECT *, [len([b FOR b IN bins IF b = i]) / n FOR i IN range(25)] AS shares
    FROM (SELECT month, feature, centre, spread, count(*) AS n, avg(value) AS mean, list(bin) AS bins
          FROM binned GROUP BY ALL))
SELECT month, feature, n, mean, (mean - centre) / spread AS shift,
       CASE WHEN spread NOTNULL THEN list_sum([abs(shares[i] - usual[i]) FOR i IN range(1, 26)]) / 2 END AS distance
FROM shapes LEFT JOIN (SELECT feature, shares AS usual FROM shapes WHERE month IS NULL) USING (feature)
WHERE month NOTNULL"""
