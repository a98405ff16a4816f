"""DuckDB reference queries for the data splitting and feature engineering jobs."""

from slopewise.plans.inputs_sql import COMPLETE_ROWS_CTE, FEATURES, render_for_each

_SPLIT_CTE = f"""{COMPLETE_ROWS_CTE},
lined_up AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || row_id), row_id) - 1 AS place,
           (count(*) OVER () + 4) // 5 AS n_test
    FROM complete),
sets AS (
    SELECT *, if(place < n_test, 'test', 'train') AS split, place - if(place < n_test, 0, n_test) AS pos
    FROM lined_up)"""

ASSEMBLE_FEATURES = f"WITH {COMPLETE_ROWS_CTE} SELECT row_id, [{FEATURES}] AS features, target AS label FROM complete"

POLYNOMIAL_FEATURES = f"""
SELECT row_id, x
    || flatten([[x[i] * x[j] FOR j IN range(i, 11)] FOR i IN range(1, 11)])
    || flatten([flatten([[x[i] * x[j] * x[k] FOR k IN range(j, 11)] FOR j IN range(i, 11)]) FOR i IN range(1, 11)])
    AS terms
FROM (SELECT row_id, [{FEATURES}] AS x FROM cohort WHERE {render_for_each("isfinite(@)", separator=" AND ")})"""

TRAIN_TEST_SPLIT = f"WITH {_SPLIT_CTE} SELECT row_id, split, pos FROM sets"

SPLIT_SUMMARY = f"""
WITH {_SPLIT_CTE}
SELECT split, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM sets) AS pct, 10 AS n_features,
       avg(target) AS target_mean, stddev_samp(target) AS target_std
FROM sets GROUP BY split"""

KFOLD_ASSIGN = f"""
WITH {_SPLIT_CTE} SELECT row_id, pos, (ntile(5) OVER (ORDER BY pos) - 1)::INT AS fold FROM sets WHERE split = 'train'"""

RESPONSE_CURVE_POINTS = f"WITH {_SPLIT_CTE} SELECT row_id, bmi AS x, target AS y FROM sets WHERE split = 'test'"
