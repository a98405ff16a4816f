"""Tests comparing the training jobs with in-memory least-squares fits on the full tables."""

import logging
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest

from slopewise.plans import profiling, training
from slopewise.sources.model_store import ModelStore
from tests.support import brute_force
from tests.support.brute_force import (
    DEGREES,
    Split,
    cohort_split,
    finite_rows,
    fit,
    mae,
    r2,
    read,
    rmse,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FEATURES

LINEAR_TERMS = ["intercept", *FEATURES]
MODEL_NAMES = {1: "Lineal Múltiple", 2: "Polinomial Grado 2", 3: "Polinomial Grado 3"}


@pytest.fixture
def split(data_dir):
    return cohort_split(data_dir)


def expected_ranking(split):
    model = split.fits[1]
    ranked = sorted(zip(FEATURES, model.coefficients), key=lambda pair: -abs(pair[1]))
    return [
        (name, rank, c, "↑" if c > 0 else "↓", model.intercept)
        for rank, (name, c) in enumerate(ranked, 1)
    ]


def expected_curves(split):
    grid = np.tile(split.rows[FEATURES].mean(), (200, 1))
    grid[:, 2] = np.linspace(split.rows.bmi.min(), split.rows.bmi.max(), 200)
    return [
        (d, i, grid[i, 2], value)
        for d in DEGREES
        for i, value in enumerate(split.fits[d].predict(grid))
    ]


def test_training_job_compares_models_writes_reports_and_saves_best_model(
    spark, data_dir, split, tmp_path
):
    expected = []
    for degree, n_terms in zip(DEGREES, (10, 65, 285)):
        scores = split.scores(degree, r2, rmse)
        cv_scores = split.fold_scores(degree)
        gap = scores[0] - scores[1]
        flags = gap > 0.1, degree == split.best_degree
        expected.append(
            (degree, n_terms, *scores, cv_scores.mean(), cv_scores.std(), gap, *flags)
        )
    assert_same_rows(
        training.train_select_save_model(spark, data_dir, str(tmp_path)), expected, 1e-6
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    n_incomplete = len(read(data_dir, "cohort")) - len(split.rows)
    assert_same_rows(
        read_output("row_counts"), [(len(split.y), len(split.y_test), n_incomplete)]
    )
    assert_same_rows(read_output("linear_coefficients"), expected_ranking(split))
    assert_same_rows(read_output("response_curves"), expected_curves(split), 1e-6)
    assert read_output("actual_vs_predicted").count() == 3 * len(split.y_test)
    saved_model = ModelStore(spark, str(tmp_path)).load()
    assert [value for _, value in saved_model.named_coefficients()] == pytest.approx(
        split.fits[split.best_degree].weights
    )


def test_compare_models(spark, data_dir, split):
    expected = []
    for degree in DEGREES:
        (r2_train, r2_test), cv_scores = split.scores(degree, r2), split.fold_scores(
            degree
        )
        r2_metrics = np.round(
            [r2_train, r2_test, cv_scores.mean(), cv_scores.std(), r2_train - r2_test],
            4,
        )
        expected.append(
            (
                degree,
                MODEL_NAMES[degree],
                *r2_metrics,
                *np.round(split.scores(degree, rmse, mae), 2),
            )
        )
    assert_same_rows(training.compare_models(spark, data_dir), expected, 1e-6)


def test_select_best_model(spark, data_dir, split):
    degree = split.best_degree
    r2_train, r2_test, _, rmse_test = split.scores(degree, r2, rmse)
    expected = [
        (
            degree,
            MODEL_NAMES[degree],
            r2_test,
            100 * r2_test,
            rmse_test,
            r2_train - r2_test,
            r2_train - r2_test < 0.1,
        )
    ]
    assert_same_rows(training.select_best_model(spark, data_dir), expected)


def test_coefficient_ranking(spark, data_dir, split):
    assert_same_rows(
        training.coefficient_ranking(spark, data_dir), expected_ranking(split)
    )


def test_fit_polynomial_returns_minimum_norm_solution(spark, data_dir, split):
    names = [
        "intercept",
        *(
            "*".join(t)
            for size in DEGREES
            for t in combinations_with_replacement(FEATURES, size)
        ),
    ]
    rows = training.fit_polynomial(spark, data_dir).collect()
    assert len(rows) == 66 + 286
    assert {(row.degree, row.design_rank) for row in rows} == {(2, 64), (3, 274)}
    for degree in (2, 3):
        actual = {row.term: row.coefficient for row in rows if row.degree == degree}
        weights = split.fits[degree].weights
        # Solver rounding error scales with the norm of the coefficient vector, not with each coefficient.
        assert actual == pytest.approx(
            dict(zip(names, weights)), rel=0, abs=1e-10 * np.linalg.norm(weights)
        )


def test_cross_validate(spark, data_dir, split):
    scores = {degree: split.fold_scores(degree) for degree in DEGREES}
    expected = [
        (
            degree,
            fold_index,
            len(fold),
            scores[degree][fold_index],
            scores[degree].mean(),
            scores[degree].std(),
        )
        for degree in DEGREES
        for fold_index, (_, fold) in enumerate(split.folds)
    ]
    assert_same_rows(training.cross_validate(spark, data_dir), expected, 1e-6)


def test_response_curve(spark, data_dir, split):
    assert_same_rows(
        training.response_curve(spark, data_dir), expected_curves(split), 1e-6
    )


def test_forward_feature_selection(spark, data_dir, split):
    def score_features(columns):
        model = fit(split.x[:, columns], split.y)
        return [
            r2(y, model.predict(x[:, columns]))
            for x, y in [(split.x, split.y), (split.x_test, split.y_test)]
        ]

    selected, expected = [], []
    for step in range(1, 11):
        selected.append(
            max(
                (c for c in range(10) if c not in selected),
                key=lambda c: score_features([*selected, c])[0],
            )
        )
        expected.append((step, FEATURES[selected[-1]], *score_features(selected)))
    assert_same_rows(training.forward_feature_selection(spark, data_dir), expected)


def test_ridge_penalty_sweep(spark, data_dir, split):
    cv_means = {
        exponent: split.fold_scores(3, 10.0**exponent).mean()
        for exponent in range(-10, -3)
    }
    expected = []
    for exponent, cv_mean in cv_means.items():
        model = fit(split.x, split.y, 3, 10.0**exponent)
        scores = r2(split.y, model.predict(split.x)), r2(
            split.y_test, model.predict(split.x_test)
        )
        expected.append((exponent, cv_mean, *scores, cv_mean == max(cv_means.values())))
    assert_same_rows(training.ridge_penalty_sweep(spark, data_dir), expected, 1e-8)


def test_robust_linear_fit(spark, data_dir, split):
    delta = 1.345 * split.scores(1, rmse)[0]
    huber_coefficients = brute_force.fit_huber_irls(split.x, split.y, delta)
    expected = [
        (*row, delta)
        for row in zip(LINEAR_TERMS, split.fits[1].weights, huber_coefficients)
    ]
    result_df = training.robust_linear_fit(spark, data_dir)
    assert_same_rows(result_df.drop("n_iterations"), expected, 1e-8)
    assert result_df.first().n_iterations <= 8


def test_fit_per_clinic(spark, data_dir, split):
    expected = []
    for clinic_id, clinic_pdf in split.rows.groupby("clinic_id"):
        x, y = clinic_pdf[FEATURES].to_numpy(), clinic_pdf.target.to_numpy()
        model = fit(x, y)
        score = r2(y, model.predict(x)) if len(y) >= 30 and np.ptp(y) > 0 else None
        weights = model.weights if len(y) >= 30 else [None] * 11
        expected += [
            (int(clinic_id), term, weight, len(y), score)
            for term, weight in zip(LINEAR_TERMS, weights)
        ]
    assert_same_rows(training.fit_per_clinic(spark, data_dir), expected, 1e-7)


def test_variance_inflation(spark, data_dir):
    x = finite_rows(read(data_dir, "cohort"), FEATURES)[FEATURES].to_numpy()
    expected = []
    for column, name in enumerate(FEATURES):
        other_features = np.delete(x, column, axis=1)
        r_squared = r2(
            x[:, column], fit(other_features, x[:, column]).predict(other_features)
        )
        expected.append((name, len(x), r_squared, 1 / (1 - r_squared)))
    assert_same_rows(profiling.variance_inflation(spark, data_dir), expected)


def test_order_revenue_models_are_invariant_to_feature_scaling(spark, data_dir):
    lineitem_pdf = finite_rows(
        read(data_dir, "lineitem"),
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
    )
    by_order = lineitem_pdf.groupby("l_orderkey")
    x = by_order.agg(
        {"l_quantity": "sum", "l_discount": "mean", "l_tax": "mean"}
    ).assign(lines=by_order.size())
    orders_pdf = ((x - x.mean()) / x.std()).assign(
        target=by_order.l_extendedprice.sum() / 1000
    )
    split = Split(orders_pdf.reset_index(), "l_orderkey", list(x.columns))
    expected = [
        (
            degree,
            n_terms,
            len(split.y),
            len(split.y_test),
            *split.scores(degree, r2, rmse, mae),
        )
        for degree, n_terms in zip(DEGREES, (4, 14, 34))
    ]
    assert_same_rows(training.order_revenue_models(spark, data_dir), expected, 1e-8)


def test_order_revenue_models_match_baseline_scores(spark, given_dir):
    scores_pdf = training.order_revenue_models(
        spark, str(Path(given_dir).parent / "sf0.01")
    ).toPandas()
    rounded_pdf = scores_pdf.round(
        {name: 4 if name.startswith("r2") else 2 for name in scores_pdf}
    )
    baseline = [
        (1, 4, 11_794, 2_949, 0.7414, 0.7353, 60.49, 61.90, 47.83, 48.88),
        (2, 14, 11_794, 2_949, 0.7416, 0.7346, 60.47, 61.98, 47.81, 48.93),
        (3, 34, 11_794, 2_949, 0.7423, 0.7345, 60.39, 62.00, 47.77, 48.95),
    ]
    assert_same_rows(rounded_pdf.itertuples(index=False), baseline)


def test_assemble_features_logs_dropped_row_count(spark, odd_dir, caplog):
    n_total = len(read(odd_dir, "cohort"))
    n_complete = len(cohort_split(odd_dir).rows)
    with caplog.at_level(logging.WARNING, "slopewise"):
        training.assemble_features(spark, odd_dir)
    assert f"Left out {n_total - n_complete} of {n_total} rows" in caplog.text
