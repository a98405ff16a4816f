"""Test the diagnostic jobs against in-memory reference implementations of the standard statistics."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from slopewise.plans import diagnostics
from slopewise.plans.service_sql import PREDICT_SAVED_MODELS
from tests.support import brute_force
from tests.support.brute_force import (
    DEGREES,
    cohort_split,
    filliben_quantiles,
    fit,
    mae,
    r2,
    rmse,
)
from tests.support.compare import assert_same_rows, assert_within_rank_error, run_sql

TOLERANCE = 1e-6


@pytest.fixture
def split(data_dir):
    return cohort_split(data_dir)


def holdout_residuals(split, degree):
    return zip(
        split.test.row_id,
        range(len(split.test)),
        split.predictions(degree),
        split.residuals(degree),
    )


def actual_vs_predicted(split, degree):
    values = np.array([split.y_test, split.predictions(degree)])
    return [
        (row_id, *pair, values.min(), values.max())
        for row_id, pair in zip(split.test.row_id, values.T)
    ]


def residual_histogram(split, degree):
    counts, edges = np.histogram(split.residuals(degree), 20)
    return zip(
        range(20),
        edges,
        edges[1:],
        counts,
        np.histogram(split.residuals(degree), 20, density=True)[0],
    )


def residual_normal_fit(split, degree):
    residuals = split.residuals(degree)
    normal = NormalDist(residuals.mean(), residuals.std())
    grid = np.linspace(residuals.min(), residuals.max(), 100)
    return [
        (point, normal.mean, normal.stdev, x, normal.pdf(x))
        for point, x in enumerate(grid)
    ]


def qq_points(split, degree):
    n = len(split.test)
    return zip(range(1, n + 1), filliben_quantiles(n), np.sort(split.residuals(degree)))


def qq_fit(split, degree):
    x = filliben_quantiles(len(split.test))
    y = np.sort(split.residuals(degree))
    return [(len(y), *np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1])]


def shapiro_wilk(split, degree):
    w, p = brute_force.shapiro_wilk(split.residuals(degree))
    return [(len(split.test), w, round(p, 4), p > 0.05, len(split.test) <= 5000)]


def residual_autocorrelation(split, degree):
    pdf = split.test.assign(error=split.residuals(degree))
    for ordering, ordered_pdf in [
        ("test", pdf),
        ("enrolled", pdf.sort_values(["enrolled_at", "row_id"])),
    ]:
        e = ordered_pdf.error.to_numpy()
        d = e - e.mean()
        yield ordering, len(e), (np.diff(e) ** 2).sum() / (e @ e), d[1:] @ d[:-1] / (
            d @ d
        )


def residual_spread_by_prediction(split, degree):
    pdf = split.test.assign(
        p=split.predictions(degree).round(8), e=split.residuals(degree)
    )
    pdf = pdf.sort_values(["p", "row_id"])
    deciles = pdf.groupby(10 * np.arange(len(pdf)) // len(pdf) + 1)
    return [
        (decile, len(group), group.p.mean(), group.e.mean(), group.e.std(ddof=0))
        for decile, group in deciles
    ]


def prediction_intervals(split, degree):
    train_resid = (split.y - split.fits[degree].predict(split.x)).round(8)
    test_resid = split.residuals(degree).round(8)
    for level in (50, 80, 95):
        lower, upper = np.percentile(train_resid, [50 - level / 2, 50 + level / 2])
        yield level, lower, upper, 100 * (
            (lower <= test_resid) & (test_resid <= upper)
        ).mean()


def learning_curves(split, degree):
    x, y = split.x, split.y
    for size in (step * len(split.folds[0][0]) // 10 for step in range(1, 11)):
        scores = []
        for train, val in split.folds:
            model = fit(x[train[:size]], y[train[:size]], degree)
            scores.append(
                [r2(y[idx], model.predict(x[idx])) for idx in (train[:size], val)]
            )
        train_scores, val_scores = np.transpose(scores)
        yield size, train_scores.mean(), train_scores.std(), val_scores.mean(), val_scores.std()


def expected(split, reference_fn):
    return [(degree, *row) for degree in DEGREES for row in reference_fn(split, degree)]


@pytest.mark.parametrize(
    "textbook",
    [
        holdout_residuals,
        actual_vs_predicted,
        residual_histogram,
        residual_normal_fit,
        qq_points,
        qq_fit,
        shapiro_wilk,
        residual_autocorrelation,
        residual_spread_by_prediction,
        prediction_intervals,
        learning_curves,
    ],
)
def test_job_matches_reference(spark, data_dir, split, textbook):
    job = getattr(diagnostics, textbook.__name__)
    assert_same_rows(job(spark, data_dir), expected(split, textbook), TOLERANCE)


def test_evaluation_job_writes_all_diagnostic_tables(spark, data_dir, split, tmp_path):
    def compute_metrics(split, degree):
        scores = split.scores(degree, r2, rmse, mae)
        gap = scores[0] - scores[1]
        band = "excellent" if gap < 0.05 else "mild" if gap <= 0.15 else "severe"
        is_normal = brute_force.shapiro_wilk(split.residuals(degree))[1] > 0.05
        return [
            (
                *scores,
                gap,
                band,
                gap < 0.1,
                100 * scores[1],
                is_normal,
                degree == split.best_degree,
            )
        ]

    result = diagnostics.evaluate_models_report(spark, data_dir, str(tmp_path))
    assert_same_rows(result, expected(split, compute_metrics), TOLERANCE)
    reference_by_table = {
        "metrics": compute_metrics,
        "residuals": holdout_residuals,
        "residual_densities": residual_histogram,
        "normal_curves": residual_normal_fit,
        "qq_points": qq_points,
        "qq_lines": qq_fit,
        "normality_tests": shapiro_wilk,
        "learning_curves": learning_curves,
    }
    for name, reference in reference_by_table.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).drop("actual"),
            expected(split, reference),
            TOLERANCE,
        )


def test_model_comparison_board(spark, data_dir, split, tmp_path):
    names = ["Lineal Múltiple", "Polinomial Grado 2", "Polinomial Grado 3"]
    r2_test = np.round([split.scores(degree, r2)[1] for degree in DEGREES], 4)
    rmse_test = np.round([split.scores(degree, rmse)[1] for degree in DEGREES], 2)
    expected_rows = zip(
        DEGREES,
        names,
        r2_test,
        rmse_test,
        r2_test == r2_test.max(),
        rmse_test == rmse_test.min(),
    )
    assert_same_rows(
        diagnostics.model_comparison_board(spark, data_dir, str(tmp_path)),
        expected_rows,
    )
    predictions_df = spark.read.parquet(str(tmp_path / "actual_vs_predicted"))
    assert_same_rows(predictions_df, expected(split, actual_vs_predicted), TOLERANCE)
    correlations = pd.read_parquet(tmp_path / "target_correlations").r
    assert len(correlations) == 10 and correlations.is_monotonic_decreasing


def test_influential_rows(spark, data_dir, split):
    n = len(split.y)
    design = np.column_stack([np.ones(len(split.y)), split.x])
    leverage = np.einsum("ij,ji->i", design, np.linalg.pinv(design))
    residual = split.y - split.fits[1].predict(split.x)
    cooks_distance = (
        residual**2
        * leverage
        / (11 * residual @ residual / (n - 11) * (1 - leverage) ** 2)
    )
    expected_rows = [
        row
        for row in zip(split.train.row_id, residual, leverage, cooks_distance)
        if row[-1] > 4 / n
    ]
    assert expected_rows
    assert_same_rows(diagnostics.influential_rows(spark, data_dir), expected_rows)


def test_approx_qq_points_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT model_id, list(target - prediction) FROM ({PREDICT_SAVED_MODELS}) JOIN cohort USING (row_id)
              WHERE isfinite(target - prediction) GROUP BY model_id"""
    residuals = {
        model_id: np.array(values) for model_id, values in run_sql(sql, data_dir)[1]
    }
    points = diagnostics.approx_qq_points(spark, data_dir).collect()
    assert sorted(row[:2] for row in points) == [
        (model, pct) for model in sorted(residuals) for pct in range(1, 100)
    ]
    for row in points:
        assert row.n == len(residuals[row.model_id])
        assert row.theoretical == pytest.approx(
            NormalDist().inv_cdf(row.pct / 100), rel=1e-12, abs=0
        )
        assert_within_rank_error(
            np.round(row.observed, 8), residuals[row.model_id].round(8), row.pct / 100
        )
