"""Edge cases for quantiles, box plots, histograms and correlations."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from slopewise.operators import groups, profile, quantiles
from slopewise.operators.correlation import Correlations, top_feature_points
from slopewise.plans import profiling, profiling_sql
from slopewise.sources.tables import local_table
from tests.support import odd_tables
from tests.support.brute_force import cohort_split, read
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_within_rank_error,
)

PROBABILITIES = {"lowest": 0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "highest": 1}
VARIABLES = [*odd_tables.FEATURES, "target"]


def column(spark, values):
    return local_table(spark, [(value,) for value in values], "x double")


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=1_001),
        "far from zero": 1e9 + rng.uniform(size=500),
        "hot value": np.concatenate([np.full(400, 0.3), rng.uniform(size=800)]),
        "every magnitude": rng.choice([-1, 1], 300)
        * 10.0 ** rng.uniform(-320, 300, 300),
        "neighbouring doubles": 1 + np.arange(100) * 2.0**-52,
        "zeros": np.array([-0.0, 0.0, 0.0, -1.0]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {(quantiles, "SMALL_BRACKET"): 3, (quantiles, "CELLS_PER_BRACKET"): 8},
        {(groups, "MAX_BROADCAST_ROWS"): 7},
    ],
    ids=["two passes", "many passes", "too many groups to broadcast"],
)
def test_exact_quantiles_match_numpy(spark, samples, limits, monkeypatch):
    for (module, name), value in limits.items():
        monkeypatch.setattr(module, name, value)
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values, None, nan, -inf]
    ]
    df = local_table(spark, rows, "g string, x double")
    actual = quantiles.exact_quantiles(df, ["g"], "x", PROBABILITIES).collect()
    assert len(actual) == len(samples)
    for name, n, *values in actual:
        assert n == len(samples[name])
        assert values == pytest.approx(
            np.quantile(samples[name], list(PROBABILITIES.values())), rel=1e-14, abs=0
        )


def test_weights_are_equivalent_to_repeated_rows(spark):
    df = local_table(
        spark, [(0, 1.0, 3), (0, 5.0, 1), (0, 9.0, 4)], "g int, x double, times bigint"
    )
    assert quantiles.exact_quantiles(
        df, ["g"], "x", {"median": 0.5}, weight="times"
    ).collect() == [(0, 8, 7.0)]


def test_left_join_without_full_broadcast_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 1)
    stats_df = local_table(
        spark,
        [(1, 3, "hot"), (2, 1, "cold"), (None, 1, "null")],
        "g int, n int, note string",
    )
    df = local_table(spark, [(1,), (1,), (1,), (2,), (None,), (9,)], "g int")
    joined_df = (
        groups.GroupFigures(stats_df, ["g"]).attach(df, "left").select("g", "note")
    )
    assert_same_rows(
        joined_df, [(1, "hot")] * 3 + [(2, "cold"), (None, "null"), (9, None)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 100], (-1, 7, 1, 4, 1)),
        ([1, 2, 3, 4, 7], (-1, 7, 1, 7, 0)),
        ([0, 0, 0, 100], (-37.5, 62.5, 0, 25, 1)),
        ([None, nan], (None, None, None, None, 0)),
    ],
    ids=["outlier", "on the fence", "whisker ends at the box", "no values"],
)
def test_box_plot_statistics(spark, values, expected):
    summary_df = profile.describe(column(spark, values), ["x"])
    assert summary_df.select(
        "fence_lo", "fence_hi", "whisker_lo", "whisker_hi", "n_outliers"
    ).collect() == [expected]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 4, 10], [(1, 4, 2), (4, 7, 1), (7, 10, 1)]),
        ([5, 5, inf], [(4.5, 5, 0), (5, 5.5, 2)]),
    ],
    ids=["last bin is closed", "constant"],
)
def test_histogram(spark, values, expected):
    histogram_df = profile.column_histograms(
        column(spark, values), {"x": len(expected)}
    )
    assert sorted(histogram_df.select("lo", "hi", "n").collect()) == expected


def test_correlations_use_pairwise_complete_rows_and_break_ties_by_column_order(spark):
    x, y = [1, 2, None, 4, 7], [1, None, 3, 2, 9]
    shifted = [value and value + 1e9 for value in x]
    rows = zip(x, x, [0.1, 5, 0.1, 0.1, 0.1], [9, 0, 1, 3, -4], shifted, y)
    df = local_table(
        spark,
        rows,
        "a double, twin double, flat double, down double, shifted double, y double",
    )
    ranking = Correlations.of(df, ["a", "twin", "flat", "down"], "y").target_ranking()
    expected = [
        ("a", 0.917663, 1, 1, 1, None, True, True),
        ("twin", 0.917663, 1, 2, 2, None, True, True),
        ("flat", None, None, None, None, None, False, False),
        (
            "down",
            np.corrcoef([9, 1, 3, -4], [1, 3, 2, 9])[0, 1],
            -1,
            3,
            3,
            1,
            True,
            True,
        ),
    ]
    assert_same_rows(ranking, expected, 1e-6)
    assert Correlations.of(df, ["shifted"], "y").strongest()[0].r == pytest.approx(
        0.917663
    )


def test_top_feature_points_is_empty_when_correlation_is_undefined(spark):
    df = local_table(spark, [(1, 1, 5), (2, 2, 5)], "id int, a double, y double")
    assert top_feature_points(df, "id", ["a"], "y").count() == 0


def test_sketches_stay_within_rank_error_after_compaction(spark):
    values = np.random.default_rng(5).lognormal(size=300_000)
    df = spark.createDataFrame(pd.DataFrame({"g": 0, "x": values})).repartition(12)
    probabilities = [0.01, 0.25, 0.5, 0.75, 0.99]
    row = quantiles.approx_quantiles(df, ["g"], "x", probabilities).first()
    assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
    for estimate, probability in zip(row.quantiles, probabilities):
        assert_within_rank_error(estimate, values, probability)


def test_approx_outlier_counts_are_exact_for_returned_fences(spark, data_dir):
    cohort = read(data_dir, "cohort")
    rows = profiling.approx_outlier_counts(spark, data_dir).collect()
    assert sorted(row.variable for row in rows) == sorted(VARIABLES)
    for row in rows:
        values = cohort[row.variable][np.isfinite(cohort[row.variable])]
        assert_within_rank_error(row.q1, values, 0.25)
        assert_within_rank_error(row.q3, values, 0.75)
        assert (row.fence_lo, row.fence_hi) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )
        assert (row.n, row.n_outliers) == (
            len(values),
            (~values.between(row.fence_lo, row.fence_hi)).sum(),
        )


def test_scatter_sample_is_uniform(spark, data_dir):
    population = cohort_split(data_dir).rows[["row_id", *VARIABLES]]
    sample = profiling.scatter_sample(spark, data_dir).toPandas()
    assert len(sample) == len(sample.merge(population).drop_duplicates()) == 500
    for name in population:
        grid = population[name]
        sample_cdf, full_cdf = (
            np.sort(df[name]).searchsorted(grid, "right") / len(df)
            for df in (sample, population)
        )
        assert np.abs(sample_cdf - full_cdf).max() <= 0.12


def test_scatter_sample_is_independent_of_file_layout(spark, odd_dir, tmp_path):
    odd_tables.add_file(
        tmp_path, "cohort", odd_tables.generate_all_rows()["cohort"][::-1]
    )
    assert_same_rows(
        profiling.scatter_sample(spark, str(tmp_path)),
        profiling.scatter_sample(spark, odd_dir),
        0,
    )


def test_rerun_overwrites_all_profile_sections(spark, given_dir, odd_dir, tmp_path):
    for data_dir in (given_dir, odd_dir):
        profiling.profile_cohort_report(spark, data_dir, str(tmp_path))
    sections = "histograms box_stats correlation_matrix target_correlations trend_lines collinear_pairs".split()
    queries = {name: getattr(profiling_sql, name.upper()) for name in sections}
    for name, sql in (
        queries | {"summary": profiling_sql.PROFILE_COHORT_REPORT}
    ).items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, odd_dir)
