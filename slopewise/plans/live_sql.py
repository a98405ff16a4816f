"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from slopewise.plans.inputs_sql import (
    SCORED_REQUESTS_CTE,
    BASELINE_CTE,
    REQUESTS_CTE,
    SCORED_FORMS_CTE,
)
from slopewise.plans.service_sql import SCORE_REQUESTS_BATCH

SCORE_REQUESTS_STREAM = SCORE_REQUESTS_BATCH

STREAM_FORM_SCORING = f"""
WITH {SCORED_FORMS_CTE}
SELECT form_id, patient_id, prediccion, nivel, local_text AS descripcion
FROM scored LEFT JOIN risk_levels USING (nivel) WHERE is_valid"""

STREAM_DAILY_LEVEL_COUNTS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS day, coalesce(nivel, 'rejected') AS nivel,
       count(*) AS n, avg(prediccion) AS mean_prediccion
FROM answers GROUP BY 1, 2"""

STREAM_FEATURE_MONITOR = f"""
WITH {REQUESTS_CTE}, {BASELINE_CTE},
windowed AS (
    SELECT feature, value, make_timestamp(epoch_us(sent_at))::DATE AS day,
           unnest([day - back::INT FOR back IN range(28) IF dayname(day - back::INT) = 'Thursday']) AS window_start
    FROM api_requests SEMI JOIN valid_requests USING (request_id) JOIN fields USING (request_id)),
windows AS (SELECT window_start, feature, count(*) AS n, avg(value) AS mean FROM windowed GROUP BY ALL)
SELECT windows.*, (mean - centre) / spread AS shift, (abs(shift) > 0.25) IS TRUE AS drifted
FROM windows LEFT JOIN baseline USING (feature)"""

STREAM_OUTCOME_ERRORS = f"""
WITH {SCORED_FORMS_CTE}
SELECT DISTINCT follow_up_id, form_id, prediccion, target, target - prediccion AS residual
FROM follow_ups JOIN scored USING (form_id)
WHERE is_valid AND isfinite(target)
  AND epoch_us(recorded_at) - epoch_us(submitted_at) BETWEEN 0 AND 450 * 86400000000"""
