"""Test monthly retraining and imputation against a separate reference fit for each month and missing value."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from slopewise.operators.imputation import impute
from slopewise.plans import diagnostics, profiling, service, training
from slopewise.sources.tables import local_table
from tests.support import odd_tables
from tests.support.brute_force import finite_rows, fit, mae, r2, read, rmse
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FEATURES


def test_backtest_does_not_leak_future_labels(spark, tmp_path):
    rows = odd_tables.generate_all_rows()["cohort"]
    # Cutoff boundary: many rows are enrolled exactly 365 days before a month starts, and as many one second earlier.
    late_rows = [
        row | {"enrolled_at": odd_tables.NEW_YEAR + timedelta(days=400)}
        for row in rows[:30]
    ]
    data_dir = odd_tables.write_all(tmp_path, cohort=late_rows + rows[30:])
    cohort_df = finite_rows(read(data_dir, "cohort"), [*FEATURES, "target"])
    expected = []
    for month, test in cohort_df.groupby(
        cohort_df.enrolled_at.dt.date.map(lambda day: day.replace(day=1))
    ):
        train = cohort_df[
            cohort_df.enrolled_at + timedelta(days=365) < pd.Timestamp(month, tz="UTC")
        ]
        for degree, n_terms in ((1, 10), (2, 65), (3, 285)):
            metrics, y = [None] * 4, test.target.to_numpy()
            if len(train) > n_terms:
                y_pred = fit(
                    train[FEATURES].to_numpy(), train.target.to_numpy(), degree
                ).predict(test[FEATURES].values)
                metrics = [
                    (y - y_pred).mean(),
                    rmse(y, y_pred),
                    mae(y, y_pred),
                    r2(y, y_pred) if len(y) > 1 else None,
                ]
            expected.append((month, degree, len(train), len(test), *metrics))
    assert_same_rows(
        training.backtest_monthly_retraining(spark, data_dir), expected, 1e-6
    )
    assert expected[-1][-1] is not None


def test_imputes_each_missing_value_with_separate_regression(spark, tmp_path):
    rows = odd_tables.generate_all_rows()["cohort"]
    incomplete_rows = [rows[i] | dict.fromkeys(FEATURES[i:]) for i in range(5)]
    data_dir = odd_tables.write_all(tmp_path / "in", cohort=incomplete_rows + rows[5:])
    cohort_df = read(data_dir, "cohort")
    x = cohort_df[FEATURES].to_numpy().copy()
    is_observed = np.isfinite(x)
    x_train = finite_rows(cohort_df, FEATURES)[FEATURES].to_numpy()
    for row, column in np.argwhere(~is_observed):
        observed, y = is_observed[row], x_train[:, column]
        x[row, column] = (
            fit(x_train[:, observed], y).predict(x[[row]][:, observed])[0]
            if observed.any()
            else y.mean()
        )
    model = read(data_dir, "saved_models").sort_values("model_id").iloc[-1]
    factor_indices = [
        [FEATURES.index(name) for name in term["factors"]] for term in model.terms
    ]
    scores = model.intercept + sum(
        term["coefficient"] * x[:, idx].prod(axis=1)
        for term, idx in zip(model.terms, factor_indices)
    )
    levels = np.array(["Bajo", "Moderado", "Alto", "Muy Alto"])[
        np.digitize(scores, [100, 175, 250])
    ]
    scored_df = service.impute_then_score(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        scored_df,
        zip(cohort_df.row_id, *x.T, (~is_observed).sum(axis=1), scores, levels),
    )
    imputed_columns = (
        pd.read_parquet(tmp_path / "out" / "completed").set_index("row_id").estimated
    )
    assert imputed_columns[incomplete_rows[4]["row_id"]] == "s1,s2,s3,s4,s5,s6"


def test_leaves_missing_values_null_without_complete_rows(spark):
    result_df = impute(
        local_table(spark, [(1.0, None), (np.inf, 2.0)], "a double, b double"),
        ["a", "b"],
    )
    assert_same_rows(result_df, [(1.0, None, "b", 1), (None, 2.0, "a", 1)])


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.backtest_monthly_retraining, 0),
        (training.quantile_regression, 0),
        (service.impute_then_score, 0),
        (diagnostics.residual_moment_normality, 0),
        (profiling.joint_outliers, 0),
        (profiling.kendall_correlations, 55),
    ],
)
def test_jobs_handle_empty_cohort(spark, tmp_path, job, n_rows):
    assert (
        len(job(spark, odd_tables.write_all(tmp_path, cohort=[])).collect()) == n_rows
    )
