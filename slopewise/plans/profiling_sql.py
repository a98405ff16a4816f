"""DuckDB reference queries for the profiling jobs."""

from slopewise.plans.inputs_sql import (
    CELLS_CTE,
    COMPLETE_ROWS_CTE,
    SAMPLE_STD,
    VARIABLE_NAMES,
    render_for_each,
)


def _build_summary_stats_ctes(groups_table: str, join_condition: str) -> str:
    return f"""
    quartiles AS (
        SELECT groups.*, count(row_id) AS n_rows, count(value) AS n, n_rows - n AS n_missing, avg(value) AS mean,
               {SAMPLE_STD} AS std, min(value) AS min, max(value) AS max,
               quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
               q25 - 1.5 * (q75 - q25) AS fence_lo, q75 + 1.5 * (q75 - q25) AS fence_hi, list(value) AS seen
        FROM {groups_table} AS groups LEFT JOIN cells ON {join_condition} GROUP BY groups.*),
    described AS (
        SELECT *, len([x FOR x IN seen IF x < fence_lo OR x > fence_hi]) AS n_outliers,
               least(list_min([x FOR x IN seen IF x >= fence_lo]), q25) AS whisker_lo,
               greatest(list_max([x FOR x IN seen IF x <= fence_hi]), q75) AS whisker_hi
        FROM quartiles)"""


_DESCRIBED = _build_summary_stats_ctes("variables", "groups.variable = cells.variable")
_BY_CLINIC = _build_summary_stats_ctes(
    "(SELECT DISTINCT clinic_id, variable FROM cells)",
    "groups.variable = cells.variable AND groups.clinic_id IS NOT DISTINCT FROM cells.clinic_id",
)
_ROUNDED = render_for_each(
    'round("@", 4) AS "@"', ["mean", "std", "min", "q25", "q50", "q75", "max"]
)

_PAIRS = """
measured AS (
    SELECT a.variable AS col_a, b.variable AS col_b, count(*) AS n, avg(a.value) AS mean_a, avg(b.value) AS mean_b,
           covar_samp(a.value, b.value) AS covariance, min(a.value) AS low, max(a.value) AS high,
           CASE WHEN low < high AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r,
           regr_slope(b.value, a.value) AS slope, regr_intercept(b.value, a.value) AS intercept
    FROM cells a JOIN cells b USING (row_id) WHERE a.value NOTNULL AND b.value NOTNULL GROUP BY 1, 2),
pairs AS (
    SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM (FROM variables a(col_a, place_a), variables b(col_b, place_b)) LEFT JOIN measured USING (col_a, col_b)),
with_target AS (SELECT col_a AS feature, * FROM pairs WHERE col_b = 'target' AND col_a <> 'target'),
strongest AS (FROM with_target WHERE r NOTNULL ORDER BY round(abs(r), 12) DESC, place_a LIMIT 6)"""

PROFILE_COHORT_REPORT = f"""
WITH {CELLS_CTE}, {_DESCRIBED}, {_PAIRS}
SELECT variable, description, n_rows, described.n, n_missing, {_ROUNDED}, n_outliers, r AS r_target
FROM described LEFT JOIN variable_notes USING (variable) LEFT JOIN with_target ON feature = variable"""

LOAD_LABELED_TABLE = f"""
SELECT *, {render_for_each("(@ IS NULL)::INT", VARIABLE_NAMES, " + ")} AS n_missing
FROM (SELECT row_id, {render_for_each("CASE WHEN isfinite(@) THEN @ END AS @", VARIABLE_NAMES)} FROM cohort)"""

TABLE_SHAPE = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT count(*) AS n_rows, (SELECT count(*) FROM complete) AS n_complete_rows, 10 AS n_features FROM cohort"""

NULL_COUNTS = f"""
WITH {CELLS_CTE}, counts AS (
    SELECT variable, count(row_id) - count(stored) AS n_null, count(*) FILTER (isnan(stored)) AS n_nan,
           count(*) FILTER (isinf(stored)) AS n_infinite, count(row_id) - count(value) AS n_missing
    FROM variables LEFT JOIN cells USING (variable) GROUP BY variable)
SELECT counts.*, (sum(n_missing) OVER ())::BIGINT AS total_missing, shape.* FROM counts, ({TABLE_SHAPE}) AS shape"""

DESCRIBE_VARIABLES = f"""
WITH {CELLS_CTE}, {_DESCRIBED}
SELECT variable, description, unit, n, {_ROUNDED} FROM described LEFT JOIN variable_notes USING (variable)"""

TARGET_SUMMARY = f"""
WITH {CELLS_CTE}, {_DESCRIBED} SELECT n, min, max, mean, q50 AS median, std FROM described WHERE variable = 'target'"""

HISTOGRAMS = f"""
WITH {CELLS_CTE},
spans AS (
    SELECT variable, if(variable = 'target', 30, 25) AS bins, avg(value) AS mean,
           if(min(value) = max(value), 0.5, 0) AS padding, min(value) - padding AS low, max(value) + padding AS high
    FROM cells WHERE value NOTNULL GROUP BY variable),
edges AS (
    SELECT *, (high - low) / bins AS width, low + bin * width AS lo,
           if(bin = bins - 1, high, low + (bin + 1) * width) AS hi
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans))
SELECT variable, bin, lo, hi, count(*) FILTER (value >= lo AND (value < hi OR bin = bins - 1)) AS n, mean
FROM edges JOIN cells USING (variable) GROUP BY ALL"""

BOX_STATS = f"""
WITH {CELLS_CTE}, {_DESCRIBED}
SELECT variable, n, q25 AS q1, q50 AS median, q75 AS q3, fence_lo, fence_hi, whisker_lo, whisker_hi, n_outliers
FROM described"""

IQR_OUTLIERS = f"""
WITH {CELLS_CTE}, {_DESCRIBED}
SELECT variable AS feature, row_id, value, if(value < fence_lo, 'low', 'high') AS side
FROM cells JOIN described USING (variable) WHERE variable <> 'target' AND value NOT BETWEEN fence_lo AND fence_hi"""

PROFILE_BY_CLINIC = f"""
WITH {CELLS_CTE}, {_BY_CLINIC}
SELECT clinic_id, variable, n, n_missing, mean, std, min, q25, q50, q75, max, n_outliers FROM described"""

CORRELATION_MATRIX = f"WITH {CELLS_CTE}, {_PAIRS} SELECT col_a, col_b, n, r, place_a > place_b AS in_lower FROM pairs"

COLLINEAR_PAIRS = f"""
WITH {CELLS_CTE}, {_PAIRS}
SELECT col_a, col_b, n, r FROM pairs WHERE place_a < place_b AND col_b <> 'target' AND abs(r) >= 0.7"""

TARGET_CORRELATIONS = f"""
WITH {CELLS_CTE}, {_PAIRS}, ranks AS (
    SELECT feature, (row_number() OVER (ORDER BY round(r, 12) DESC, place_a))::INT AS signed_rank,
           (row_number() OVER (ORDER BY round(abs(r), 12) DESC, place_a))::INT AS abs_rank,
           CASE WHEN r < 0 THEN (row_number() OVER (ORDER BY round(r, 12), place_a))::INT END AS negative_rank
    FROM with_target WHERE r NOTNULL)
SELECT feature, r, sign(r)::INT AS sign, signed_rank, abs_rank, negative_rank,
       (signed_rank <= 3) IS TRUE AS is_top3, (abs_rank <= 6) IS TRUE AS is_top6
FROM with_target LEFT JOIN ranks USING (feature)"""

TREND_LINES = f"""
WITH {CELLS_CTE}, {_PAIRS}
SELECT feature, point::INT AS point, r, slope, intercept, low + point * (high - low) / 99 AS x,
       intercept + slope * x AS y_hat
FROM strongest, range(100) AS points(point)"""

TOP_FEATURE_POINTS = f"""
WITH {CELLS_CTE}, {_PAIRS}
SELECT feature, row_id, value AS x, target AS y
FROM strongest JOIN cells ON variable = feature JOIN cohort USING (row_id) WHERE value NOTNULL AND isfinite(target)"""

INCREMENTAL_PROFILE_MERGE = f"""
WITH {CELLS_CTE}, {_PAIRS} SELECT col_a, col_b, n, mean_a, mean_b, covariance, r FROM pairs WHERE place_a <= place_b"""
