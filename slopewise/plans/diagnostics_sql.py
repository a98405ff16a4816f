"""DuckDB reference queries for the saved model diagnostics."""

from slopewise.plans.inputs_sql import (
    COMPLETE_ROWS_CTE,
    FEATURE_NAMES,
    FEATURES,
    render_for_each,
    predictions,
    r2,
)

ERROR_METRICS_BY_CLINIC = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT model_id, clinic_id, count(*) AS n, avg(target - p) AS bias, sqrt(avg((target - p) ^ 2)) AS rmse,
       avg(abs(target - p)) AS mae, {r2("target", "p")} AS r2
FROM complete JOIN ({predictions("complete", "row_id")}) USING (row_id) GROUP BY model_id, clinic_id"""

ACCUMULATED_LOCAL_EFFECTS = f"""
WITH usable AS (FROM cohort WHERE {render_for_each("isfinite(@)", separator=" AND ")}),
cells AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM (SELECT *, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURES}]) AS value FROM usable)),
edges AS (
    SELECT feature, edge, (row_number() OVER rising - 1)::INT AS point, lag(edge) OVER rising AS previous
    FROM (SELECT DISTINCT feature, value AS edge FROM cells, range(21) AS steps(k)
          WHERE place = greatest((k * n + 19) // 20, 1))
    WINDOW rising AS (PARTITION BY feature ORDER BY edge)),
moved AS (
    SELECT row_id, feature, point, side, {render_for_each("if(feature = '@', if(side > 0, edge, previous), @) AS @")}
    FROM cells JOIN edges USING (feature), (VALUES (-1), (1)) AS sides(side)
    WHERE value <= edge AND (value > previous OR point = 1)),
changes AS (
    SELECT model_id, feature, point, count(*) // 2 AS n_rows, 2 * avg(side * p) AS change
    FROM ({predictions("moved", "row_id, feature, point, side")}) GROUP BY ALL),
curves AS (
    SELECT model_id, feature, point, edge AS x, coalesce(n_rows, 0) AS n_rows, coalesce(change, 0) AS local_effect,
           sum(coalesce(change, 0)) OVER (PARTITION BY model_id, feature ORDER BY point) AS running
    FROM (FROM saved_models, edges) LEFT JOIN changes USING (model_id, feature, point))
SELECT * EXCLUDE (running),
       running - sum(n_rows * (running - local_effect / 2)) OVER curve / greatest(sum(n_rows) OVER curve, 1) AS effect
FROM curves WINDOW curve AS (PARTITION BY model_id, feature)"""
