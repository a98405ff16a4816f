"""DuckDB reference queries for the follow-up outcome jobs."""

from slopewise.plans.inputs_sql import (
    CATEGORY_COLUMNS,
    FEATURES,
    FORMS_CTE,
    OUTCOMES_CTE,
    SCORED_FORMS_CTE,
    render_for_each,
    level,
    month,
    predictions,
    r2,
)

ATTACH_TARGET = f"""
WITH {OUTCOMES_CTE}
SELECT form_id, {FEATURES}, target,
       (SELECT count(DISTINCT follow_up_id) FROM follow_ups WHERE follow_ups.form_id = forms.form_id) AS n_follow_ups
FROM (SELECT DISTINCT * FROM intake_forms) AS forms LEFT JOIN outcomes USING (form_id)"""

RISK_ADVICE = f"""
SELECT follow_up_id, mode, nivel, if(mode = 'api', api_text, local_text) AS descripcion, color,
       coalesce(emoji, '⚪') AS emoji
FROM (SELECT DISTINCT follow_up_id, {level("target")} AS nivel, unnest(['api', 'local']) AS mode FROM follow_ups)
LEFT JOIN risk_levels USING (nivel)"""

OUTCOME_BY_CATEGORY = f"""
WITH {FORMS_CTE}, {OUTCOMES_CTE},
labelled AS (SELECT {CATEGORY_COLUMNS}, target FROM forms JOIN outcomes USING (form_id) WHERE is_valid)
SELECT {render_for_each("coalesce(@, 'all') AS @", ["bmi_category", "bp_category", "glucose_category"])},
       count(*) AS n, avg(target) AS mean_target, median(target) AS median_target, stddev_samp(target) AS std_target
FROM labelled GROUP BY CUBE (labelled.bmi_category, labelled.bp_category, labelled.glucose_category) HAVING n > 0"""

OUTCOME_ACCURACY_BY_MONTH = f"""
WITH {SCORED_FORMS_CTE}, {OUTCOMES_CTE}
SELECT {month("submitted_at")} AS month, count(*) AS n_forms, count(target) AS n_outcomes,
       avg(target - prediccion) AS bias, sqrt(avg((target - prediccion) ^ 2)) AS rmse,
       avg(abs(target - prediccion)) AS mae, {r2("target", "prediccion")} AS r2
FROM scored LEFT JOIN outcomes USING (form_id) WHERE is_valid GROUP BY 1"""

RISK_LEVEL_CONFUSION = f"""
WITH {SCORED_FORMS_CTE}, {OUTCOMES_CTE},
levels AS (SELECT unnest(['Bajo', 'Moderado', 'Alto', 'Muy Alto'])),
seen AS (
    SELECT form_id, nivel AS predicted_nivel, {level("target")} AS observed_nivel
    FROM scored JOIN outcomes USING (form_id)),
counts AS (
    SELECT predicted_nivel, observed_nivel, count(form_id) AS n
    FROM (FROM levels a(predicted_nivel), levels b(observed_nivel)) NATURAL LEFT JOIN seen GROUP BY ALL)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY predicted_nivel), 0) AS share_of_predicted,
       n / nullif(sum(n) OVER (PARTITION BY observed_nivel), 0) AS share_of_observed
FROM counts"""

RISK_DISCRIMINATION = f"""
WITH {FORMS_CTE}, {OUTCOMES_CTE},
cases AS (SELECT model_id, unnest([100, 175, 250]) AS threshold FROM saved_models),
ranked AS (
    SELECT *, target >= threshold AS positive,
           count(*) FILTER (target < threshold) OVER (rising RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
               + count(*) FILTER (target < threshold) OVER (rising RANGE CURRENT ROW) / 2 AS beaten,
           avg((target >= threshold)::INT) OVER (rising RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS purity
    FROM (SELECT *, least(346, greatest(25, p)) AS score
          FROM ({predictions("(FROM normalized WHERE is_valid)", "form_id")}))
    JOIN outcomes USING (form_id) JOIN cases USING (model_id)
    WINDOW rising AS (PARTITION BY model_id, threshold ORDER BY round(score, 10)))
SELECT model_id, threshold, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       sum(beaten) FILTER (positive) / nullif(n_positive * n_negative, 0) AS auc,
       avg(purity) FILTER (positive) AS average_precision,
       avg((score >= threshold)::INT) FILTER (positive) AS sensitivity,
       avg((score < threshold)::INT) FILTER (NOT positive) AS specificity
FROM cases LEFT JOIN ranked USING (model_id, threshold) GROUP BY model_id, threshold"""
