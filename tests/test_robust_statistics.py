"""Check joint outliers, quantile regression and the moment normality test against NumPy and their guarantees."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, exp, rand, randn

from slopewise.operators import joint_outliers
from slopewise.operators.joint_outliers import robust_distances
from slopewise.operators.least_squares import Design
from slopewise.operators.normality import moment_normality
from slopewise.operators.quantile_fit import fit_quantiles
from slopewise.plans import diagnostics, profiling, training
from tests.support.brute_force import cohort_split, finite_rows, read
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import FEATURES


def frame(spark, values, columns="abc"):
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(values)) * 3 - 50, **dict(zip(columns, values.T))}
        )
    )


def run_concentration_steps(x, chi2_median):
    """Run minimum covariance determinant (MCD) concentration steps on all rows, which must be sorted by key."""

    def mahalanobis_sq(mask):
        centred = x - x[mask].mean(axis=0)
        return np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(np.cov(x[mask].T, bias=True)), centred
        )

    support = np.ones(len(x), bool)
    support_size = (len(x) + x.shape[1] + 1) // 2
    while (
        (
            next_support := mahalanobis_sq(support).argsort(kind="stable").argsort()
            < support_size
        )
        != support
    ).any():
        support = next_support
    return (
        support,
        mahalanobis_sq(support) / np.median(mahalanobis_sq(support)) * chi2_median,
    )


def pinball_loss(errors, level):
    return np.maximum(level * errors, (level - 1) * errors).mean(axis=-1)


def quantile_fits(spark, values, levels):
    df = frame(spark, values).coalesce(2)
    design = Design(("a", "b"), "c")
    return fit_quantiles(df, design, design.summarizer.total(df), levels)


def test_cohort_joint_outliers_match_reference_concentration_steps(spark, odd_dir):
    columns = [name for name in FEATURES if name != "sex"]
    df = finite_rows(read(odd_dir, "cohort"), columns).sort_values("row_id")
    support, distances = run_concentration_steps(df[columns].to_numpy(), 8.3428)
    assert_same_rows(
        profiling.joint_outliers(spark, odd_dir),
        zip(df.row_id, support, distances, distances > 19.0228),
    )


def test_detects_joint_outliers_inside_univariate_fences(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2_000, 1)) + 0.15 * rng.normal(size=(2_000, 3))
    x[:100] = [1, -1, 0] + 0.05 * rng.normal(size=(100, 3))
    q1, q3 = np.quantile(x, [0.25, 0.75], axis=0)
    assert (np.abs(x[:100] - (q1 + q3) / 2) < 2 * (q3 - q1)).all()
    actual = (
        robust_distances(frame(spark, x), "id", "abc", 2.366).orderBy("id").toPandas()
    )
    assert actual.distance_sq[:100].min() > actual.distance_sq[100:].max()
    assert actual.distance_sq.tolist() == pytest.approx(
        run_concentration_steps(x, 2.366)[1]
    )


def test_ties_at_cutoff_are_split_by_key_without_collecting_them_all(
    spark, monkeypatch
):
    monkeypatch.setattr(joint_outliers, "BAND_ROWS", 10)
    distances = np.concatenate(
        [np.linspace(0, 1.999, 300), np.full(400, 2.0), np.linspace(2.001, 9, 300)]
    )
    df = frame(spark, distances[:, None], ["distance"]).withColumnRenamed("id", "key")
    below_band, in_band = joint_outliers._build_band_filters(df, 500, 10)
    below_keys, band_keys = (
        sorted(row.key for row in df.where(cond).collect())
        for cond in (below_band, in_band)
    )
    assert len(below_keys) < 500 <= len(below_keys + band_keys) and len(band_keys) <= 30
    assert below_keys + band_keys == list(
        range(-50, 3 * len(below_keys + band_keys) - 50, 3)
    )


@pytest.mark.parametrize("flaw", ["few", "constant", "dependent", "flat core"])
def test_robust_distances_are_empty_for_degenerate_covariance(spark, flaw):
    x = np.random.default_rng(2).normal(size=(7 if flaw == "few" else 90, 3))
    x[:, 2] = {
        "constant": 0.1,
        "dependent": x[:, 0] - x[:, 1],
        "flat core": x[:, 2] > 1,
    }.get(flaw, x[:, 2])
    assert robust_distances(frame(spark, x), "id", "abc", 1.0).collect() == []


def test_quantile_fits_reach_linear_program_optimum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(60), rng.normal(size=60), 1e4 * rng.random(60)])
    y = (x @ [5, 2, 1e-3] + rng.standard_cauchy(60)).round()
    triples = np.array(list(combinations(range(60), 3)))
    vertices = np.linalg.solve(x[triples], y[triples][..., None])[..., 0]
    for level, fit in zip(
        (0.1, 0.5), quantile_fits(spark, np.column_stack([x[:, 1:], y]), (0.1, 0.5))
    ):
        min_loss = pinball_loss(y - vertices @ x.T, level).min()
        assert fit.bound <= min_loss + 1e-12 and fit.loss <= 1.0001 * min_loss
        weights = [fit.model.intercept, *fit.model.coefficients.values()]
        assert fit.loss == pytest.approx(pinball_loss(y - x @ weights, level))


def test_perfect_fit_with_constant_feature_converges_in_one_pass(spark):
    (fit,) = quantile_fits(
        spark, np.array([[i, 1.0, 2 * i + 3] for i in range(9)]), [0.9]
    )
    assert fit.passes == 1 and fit.model.coefficients == pytest.approx(
        {("a",): 2, ("b",): 0}
    )


def test_quantile_fits_are_optimal_and_have_nominal_holdout_coverage(spark):
    rng = np.random.default_rng(4)
    x = rng.random((60_000, 2))
    rows = np.column_stack(
        [x, x[:, 1] + (0.2 + x[:, 0]) * rng.exponential(size=len(x))]
    )
    for level, fit in zip((0.1, 0.9), quantile_fits(spark, rows[:40_000], (0.1, 0.9))):
        covered = rows[:, 2] <= fit.model.intercept + x @ list(
            fit.model.coefficients.values()
        )
        # At the optimum, the rows below the fit account for a fraction `level` of each feature's sum.
        assert covered[:40_000] @ x[:40_000] / x[:40_000].sum(axis=0) == pytest.approx(
            level, abs=0.003
        )
        assert covered[40_000:].mean() == pytest.approx(level, abs=0.01)


def test_quantile_report_metrics_are_consistent_with_coefficients(spark, odd_dir):
    split = cohort_split(odd_dir)
    report = training.quantile_regression(spark, odd_dir).toPandas()
    assert len(report) == 33
    for level_pct, group in report.groupby("level_pct"):
        intercept, *slopes = group.set_index("term").coefficient[
            ["intercept", *FEATURES]
        ]
        train_err, test_err = (
            split.y - intercept - split.x @ slopes,
            split.y_test - intercept - split.x_test @ slopes,
        )
        losses = [
            pinball_loss(errors, level_pct / 100) for errors in (train_err, test_err)
        ]
        assert list(group.iloc[0, 3:]) == pytest.approx(
            [len(train_err), len(test_err), *losses, (test_err <= 0).mean()]
        )
        # Many identical rows may lie exactly on the fit, in which case they can count towards either side.
        assert (train_err < -0.5).mean() <= level_pct / 100 <= (train_err < 0.5).mean()


def test_about_five_percent_of_normal_samples_are_rejected(spark):
    def rejection_rate(expr, n_samples, size):
        df = spark.range(0, n_samples * size, numPartitions=8).select(
            (col("id") % n_samples).alias("g"), expr
        )
        return (
            moment_normality(df.toDF("g", "x"), "g", "x").where("NOT is_normal").count()
            / n_samples
        )

    assert rejection_rate(randn(1), 1_000, 6_000) == pytest.approx(0.05, abs=0.02)
    assert rejection_rate(randn(2), 4_000, 50) == pytest.approx(0.05, abs=0.02)
    assert (
        rejection_rate(rand(3), 20, 6_000)
        == rejection_rate(exp(randn(4) / 8), 20, 6_000)
        == 1
    )


def test_moment_normality_on_published_and_degenerate_samples(spark):
    # The weights of eleven men from Shapiro and Wilk (1965), a common example for normality tests.
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    samples = [weights, weights[:7], [1 + 1e-8 * i for i in range(20)]]
    df = frame(
        spark,
        np.array([(group, x) for group, sample in enumerate(samples) for x in sample]),
        "gx",
    )
    published, *degenerate = moment_normality(df, "g", "x").orderBy("g").collect()
    assert (published.z_skewness, published.z_kurtosis, published.k2) == pytest.approx(
        (2.7789, 2.3048, 13.0343), abs=1e-4
    )
    assert [row[1:] for row in degenerate] == [(n, *[None] * 7) for n in (7, 20)]


def test_residual_moments_are_computed_without_sorting(spark, odd_dir):
    actual = diagnostics.residual_moment_normality(spark, odd_dir)
    expected = []
    for degree in (1, 2, 3):
        errors = cohort_split(odd_dir).residuals(degree)
        z_scores = (errors - errors.mean()) / errors.std()
        expected.append(
            (degree, len(errors), (z_scores**3).mean(), (z_scores**4).mean())
        )
    assert_same_rows(
        actual.select("degree", "n", "skewness", "kurtosis"), expected, 1e-7
    )
    assert "Sort" not in actual._jdf.queryExecution().executedPlan().toString()
