"""Tests comparing bootstrap results, standard errors and permutation importance with in-memory reference values."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from slopewise.functions.student import two_sided_p_value
from slopewise.operators import bootstrap
from slopewise.operators.importance import permutation_importance
from slopewise.operators.least_squares import Design
from slopewise.operators.study import Study
from slopewise.operators.uncertainty import coefficient_uncertainty
from slopewise.plans import diagnostics
from slopewise.sources.model_store import REGISTRY_COLUMNS
from slopewise.sources.tables import local_table
from tests.support.brute_force import DEGREES, Split, cohort_split, r2, read
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FEATURES, NEW_YEAR


def make_quadratic_data(n):
    rng = np.random.default_rng(3)
    x = rng.normal(size=n)
    return pd.DataFrame(
        {
            "id": range(n),
            "x": x,
            "z": rng.normal(size=n),
            "target": x + x**2 / 4 + rng.normal(size=n),
        }
    )


def assert_close_to_resamples(result_df, split, resamples):
    def score_resample(degree, indices):
        actual = split.y_test[indices]
        return r2(actual, predicted[degree][indices]) if np.ptp(actual) else 0.0

    predicted = {degree: split.predictions(degree) for degree in DEGREES}
    scores = np.array(
        [
            [score_resample(degree, indices) for indices in resamples]
            for degree in DEGREES
        ]
    )
    rows = sorted(result_df.collect())
    assert [(row.degree, row.n_test) for row in rows] == [
        (degree, len(split.test)) for degree in DEGREES
    ]
    assert sum(row.win_share for row in rows) == pytest.approx(1)
    for row, model_scores in zip(rows, scores):
        bounds = np.quantile(
            model_scores, [0.005, 0.055, 0.945, 0.995], method="inverted_cdf"
        )
        assert row.r2_test == pytest.approx(split.scores(row.degree, r2)[1], rel=1e-6)
        assert row.r2_lo == pytest.approx(np.clip(row.r2_lo, *bounds[:2]))
        assert row.r2_hi == pytest.approx(np.clip(row.r2_hi, *bounds[2:]))
        assert row.win_share == pytest.approx(
            np.mean(scores.argmax(axis=0) == row.degree - 1), abs=0.08
        )


def test_bootstrap_matches_naive_resampling(spark, data_dir):
    split = cohort_split(data_dir)
    resamples = np.random.default_rng(1).integers(
        len(split.test), size=(5_000, len(split.test))
    )
    assert_close_to_resamples(
        diagnostics.bootstrap_model_choice(spark, data_dir), split, resamples
    )


def test_bootstrap_matches_exhaustive_resampling_regardless_of_order_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BLOCK_ROWS", 2)
    pdf = make_quadratic_data(15)
    design = Design(("x",), "target", 3)
    input_dfs = spark.createDataFrame(pdf), spark.createDataFrame(pdf[::-1]).coalesce(1)
    first_df, second_df = (
        bootstrap.bootstrap_model_choice(Study(df, "id", design)) for df in input_dfs
    )
    assert_close_to_resamples(
        first_df, Split(pdf, "id", ["x"]), np.array(list(product(range(3), repeat=3)))
    )
    assert_same_rows(first_df, [tuple(row) for row in second_df.collect()])


@pytest.mark.parametrize(
    ("n", "expected"), [(1, []), (4, [(1, 1, None, None, None, None)])]
)
def test_bootstrap_requires_fitted_model_and_two_test_rows(spark, n, expected):
    study = Study(
        spark.createDataFrame(make_quadratic_data(n)), "id", Design(("x",), "target")
    )
    assert bootstrap.bootstrap_model_choice(study).collect() == expected


def test_combined_block_counts_follow_uniform_multinomial_distribution():
    counts = np.hstack(
        [bootstrap.draw_counts(block, 8, 37, 4_000, 1) for block in range(5)]
    )
    assert counts.shape == (4_000, 37) and (counts.sum(axis=1) == 37).all()
    assert counts.mean(axis=0) == pytest.approx(1, abs=0.07)
    assert np.cov(counts.T) == pytest.approx(np.eye(37) - 1 / 37, abs=0.12)


@pytest.mark.parametrize("t", [0.0, 0.3, -2.0, 7.0, 1e9])
def test_p_values_match_closed_form_t_distributions(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, abs=1e-12
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12
    )
    assert two_sided_p_value(t, 10**12) == pytest.approx(
        2 * NormalDist().cdf(-abs(t)), abs=1e-10
    )


def test_p_values_match_published_t_tables():
    critical_values = {10: 2.228139, 30: 2.042272, 1_000: 1.962339}
    assert [
        two_sided_p_value(t, dof) for dof, t in critical_values.items()
    ] == pytest.approx([0.05] * 3, abs=1e-6)


def test_standard_errors_match_textbook_formulas(spark, data_dir):
    split = cohort_split(data_dir)
    n = len(split.y)
    weights = np.array(split.fits[1].weights)
    x = np.column_stack([np.ones(n), split.x])
    residuals = split.y - x @ weights
    xtx_inv = np.linalg.inv(x.T @ x)
    ols_se = np.sqrt(xtx_inv.diagonal() * (residuals @ residuals) / (n - 11))
    score_sums = (
        pd.DataFrame(x * residuals[:, None])
        .groupby(split.train.clinic_id.to_numpy(), dropna=False)
        .sum()
        .to_numpy()
    )
    cluster_cov = (
        xtx_inv
        @ score_sums.T
        @ score_sums
        @ xtx_inv
        * len(score_sums)
        / (len(score_sums) - 1)
        * (n - 1)
        / (n - 11)
    )
    p_values = [round(two_sided_p_value(t, n - 11), 4) for t in weights / ols_se]
    columns = (
        ["intercept", *FEATURES],
        [n] * 11,
        weights,
        ols_se,
        weights / ols_se,
        p_values,
        cluster_cov.diagonal() ** 0.5,
    )
    assert_same_rows(
        diagnostics.coefficient_uncertainty(spark, data_dir), list(zip(*columns))
    )


@pytest.mark.parametrize(
    ("n", "change", "expected"),
    [
        (30, "x = x", [None] * 3),
        (4, "x = x", []),
        (30, "z = 2 * x", []),
        (30, "target = x - z", []),
    ],
    ids=["one cluster", "too few rows", "dependent features", "perfect fit"],
)
def test_undefined_standard_errors_are_null_or_omitted(spark, n, change, expected):
    df = spark.createDataFrame(make_quadratic_data(n).eval(change).assign(site=1))
    result_df = coefficient_uncertainty(
        Study(df, "id", Design(("x", "z"), "target")), "site"
    )
    assert [row.cluster_std_error for row in result_df.collect()] == expected


def test_permutation_importance_matches_mean_over_all_row_pairs(spark, odd_dir):
    pdf = cohort_split(odd_dir).rows[[*FEATURES, "target"]].head(90)
    expected = []
    columns = {name: pdf[name].to_numpy()[:, None] for name in pdf}

    def mse(model, values):
        terms = (
            term["coefficient"] * math.prod(values[name] for name in term["factors"])
            for term in model.terms
        )
        return np.mean((values["target"] - model.intercept - sum(terms)) ** 2)

    for model in read(odd_dir, "saved_models").itertuples():
        baseline_mse, permuted_mse = mse(model, columns), {
            name: mse(model, columns | {name: columns[name].T}) for name in FEATURES
        }
        # Round so that floating-point differences from summation order do not break exact ties.
        for rank, name in enumerate(
            sorted(
                FEATURES, key=lambda name: round(baseline_mse - permuted_mse[name], 8)
            ),
            start=1,
        ):
            expected.append(
                (
                    model.model_id,
                    name,
                    len(pdf),
                    baseline_mse,
                    permuted_mse[name],
                    permuted_mse[name] - baseline_mse,
                    rank,
                )
            )
    registry_df = spark.read.parquet(f"{odd_dir}/saved_models.parquet")
    assert_same_rows(
        permutation_importance(
            spark.createDataFrame(pdf), registry_df, FEATURES, "target"
        ),
        expected,
    )


def test_constant_and_unused_features_have_zero_importance(spark):
    terms = [{"factors": ["fixed", "fixed", "x"], "coefficient": 90.0}]
    saved_model = {
        "model_id": 1,
        "saved_at": NEW_YEAR,
        "n_train": 0,
        "intercept": 0.5,
        "terms": terms,
    }
    registry_df = spark.createDataFrame([saved_model], REGISTRY_COLUMNS)
    df = spark.createDataFrame(make_quadratic_data(70).assign(fixed=0.1))
    actual = permutation_importance(
        df, registry_df, ["z", "fixed", "x"], "target"
    ).collect()
    assert [(row.feature, row.importance == 0, row.rank) for row in actual] == [
        ("z", True, 2),
        ("fixed", True, 3),
        ("x", False, 1),
    ]
    incomplete_df = local_table(
        spark, [(None, 0.1, 1.0)], "x double, fixed double, target double"
    )
    assert (
        permutation_importance(
            incomplete_df, registry_df, ["fixed", "x"], "target"
        ).collect()
        == []
    )


def test_ranks_all_features_for_every_saved_model(spark, given_dir):
    actual_pdf = diagnostics.permutation_importance(spark, given_dir).toPandas()
    assert set(actual_pdf.n) == {len(cohort_split(given_dir).rows)}
    model_ids = read(given_dir, "saved_models").model_id
    assert sorted(zip(actual_pdf.model_id, actual_pdf["rank"])) == sorted(
        product(model_ids, range(1, 11))
    )
