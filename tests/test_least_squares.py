"""Test least-squares factorizations and fits, especially for singular or very small design matrices."""

import tracemalloc
from dataclasses import replace
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from slopewise.operators import (
    evaluation,
    influence,
    robust,
    selection,
    summaries,
    validation,
)
from slopewise.operators.least_squares import Design, Factor
from slopewise.operators.study import Study
from slopewise.sources.tables import local_table
from tests.support import brute_force

LINEAR = Design(("a", "b", "c"), "target")
CUBIC = replace(LINEAR, degree=3)


def block(n, seed=0):
    """Generate a (4, n) array of three features and a target, where feature `b` is binary."""
    rng = np.random.default_rng(seed)
    a, c, noise = rng.normal(0, 0.05, (3, n))
    b = rng.choice([-0.044, 0.051], n)
    return np.array([a, b, c, 150 + 500 * a - 200 * b + 4_000 * a * c + 300 * noise])


def as_table(values):
    return pd.DataFrame(values.T, columns=LINEAR.columns).reset_index(names="id")


@pytest.fixture
def study_of(spark):
    return lambda values, design=LINEAR, **kwargs: Study(
        spark.createDataFrame(as_table(values)), "id", design, **kwargs
    )


def weights(model):
    return [value for _, value in model.named_coefficients()]


@pytest.mark.parametrize("n", [1, 2, 12, 100, 20_000])
@pytest.mark.parametrize("pieces", [1, 7])
def test_merged_factors_give_minimum_norm_solution(n, pieces):
    values = block(n)
    factor = Factor.merge(
        [CUBIC.factor(chunk) for chunk in np.array_split(values, pieces, axis=1)]
    )
    expected = brute_force.fit(values[:-1].T, values[-1], 3)
    assert factor.rank(CUBIC.terms) == expected.rank
    assert weights(factor.fit()) == pytest.approx(expected.weights, rel=1e-7)


@pytest.mark.parametrize(
    ("difference", "rank"),
    [(1e-3, 3), (1e-6, 3), (1e-9, 3), (1e-11, 3), (1e-14, 2), (0, 2)],
)
def test_rank_distinguishes_near_collinearity_from_linear_dependence(difference, rank):
    values = block(50_000)
    values[2] = values[0] + difference * values[2]
    factor = LINEAR.factor(values)
    expected = np.linalg.svd(values[:3].T - values[:3].mean(axis=1), compute_uv=False)
    assert factor.rank(LINEAR.terms) == rank
    actual = np.linalg.svd(factor.r[1:, 1:-1], compute_uv=False)
    assert actual == pytest.approx(expected, abs=1e-14 * expected[0], rel=1e-9)


def test_constant_feature_coefficient_is_exactly_zero():
    values = block(5_000)
    values[1] = 0.051
    assert LINEAR.factor(values).fit().coefficients[("b",)] == 0


@pytest.mark.parametrize("n", [50, 500, 250_000])
def test_constant_target_r2_is_one_for_exact_fit_and_zero_otherwise(n):
    values = block(n)
    values[-1] = 0.1
    factor = CUBIC.factor(values)
    model = factor.fit()
    assert weights(model) == [0.1] + [0] * 19
    assert (factor.score(model).r2, factor.score(replace(model, intercept=0.2)).r2) == (
        1,
        0,
    )


def test_repeated_merges_preserve_rank_and_perfect_fit():
    values = block(600_000)
    values[-1] = 3 + 2 * values[0] * values[2]
    factor = reduce(
        lambda *pair: Factor.merge(pair),
        map(CUBIC.factor, np.array_split(values, 3_000, axis=1)),
    )
    assert factor.rank(CUBIC.terms) == 15
    assert factor.score(factor.fit()).sse == 0


def test_unit_free_fit_is_scale_invariant():
    values = block(2_000)
    baseline = CUBIC.factor(values)
    rescaled = CUBIC.factor(values * np.array([[1e9], [1], [1e-7], [1]]))
    assert rescaled.score(rescaled.fit(unit_free=True)).r2 == pytest.approx(
        baseline.score(baseline.fit()).r2, rel=1e-10
    )


@pytest.mark.parametrize("value", [np.nan, 1e200])
def test_factor_rejects_nan_and_overflowing_values(value):
    values = block(500)
    values[0, 0] = value
    with pytest.raises(ValueError, match="finite"):
        CUBIC.factor(values)


def test_tree_aggregation_merges_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(summaries, "CHUNK_ROWS", 10_000)
    values = block(150_000)
    factor = CUBIC.summarizer.total(
        spark.createDataFrame(as_table(values)).repartition(11)
    )
    assert factor.n == 150_000
    assert weights(factor.fit()) == pytest.approx(
        weights(CUBIC.factor(values).fit()), rel=1e-8
    )


@pytest.mark.parametrize(("width", "degree"), [(10, 3), (20, 2), (2, 20)])
def test_deduplicated_term_products_give_full_gram_matrix(width, degree):
    design = Design(tuple(f"x{index}" for index in range(width)), "target", degree)
    values = np.random.default_rng(0).uniform(-1, 1, (width + 1, 5_000))
    expanded = design.expand(values)
    np.testing.assert_allclose(
        design._gram(values), expanded @ expanded.T, rtol=0, atol=1e-10
    )


def test_task_peak_memory_stays_below_two_chunks(monkeypatch):
    monkeypatch.setattr(
        summaries.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    columns = list("abcdefghijk")
    keys = np.arange(9_000) % 3
    values = np.arange(99_000.0).reshape(len(columns), -1)
    batch = pa.record_batch({"key": keys, "values": values.T.tolist()})
    summarizer = summaries.Summarizer(
        columns, lambda chunk: summaries.Totals(chunk.sum(axis=1)), summaries.Totals
    )
    tracemalloc.start()
    try:
        (partials,) = summarizer._summarize_task([batch] * 100)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = {
        row["key"]: summarizer.decode(row["summary"]).values.tolist()
        for row in partials.to_pylist()
    }
    assert actual == {
        key: (100 * values[:, keys == key].sum(axis=1)).tolist() for key in range(3)
    }
    assert peak_bytes < 2 * summaries.CHUNK_ROWS * len(columns) * values.itemsize


def test_learning_curve_sizes(study_of):
    assert study_of(block(442), folds=5, curve_points=10).curve_sizes == [
        28,
        56,
        84,
        112,
        141,
        169,
        197,
        225,
        253,
        282,
    ]


def test_tiny_table_has_null_scores_and_no_model_flagged_best(study_of):
    study = study_of(block(5), CUBIC, folds=5, curve_points=10)
    assert study.curve_sizes == [1, 2, 3]
    scores_df = evaluation.compare_models(study).select("r2_test", "cv_mean", "is_best")
    assert scores_df.collect() == [(None, None, False)] * 3
    assert [row.n_rows for row in validation.cross_validate(study).collect()] == [
        1,
        1,
        1,
        1,
        0,
    ] * 3
    assert {row.val_mean for row in validation.learning_curve(study).collect()} == {
        None
    }
    assert study.best_model.degree == 1


def test_fit_raises_without_training_rows(study_of):
    with pytest.raises(ValueError, match="no complete training rows"):
        study_of(block(1)).best_model


def test_perfect_linear_fit_selects_lowest_degree_and_has_no_outliers(study_of):
    values = block(300)
    values[-1] = 3 + 2 * values[2]
    assert study_of(values, CUBIC).best_degree == 1
    linear_study = study_of(values)
    assert influence.influential_rows(linear_study).count() == 0
    assert robust.fit_huber(linear_study).model == linear_study.models[1]
    assert [
        row.feature for row in selection.forward_selection(linear_study).collect()
    ] == ["c", "a", "b"]


@pytest.mark.parametrize("n", [1, 5])
def test_no_influential_rows_without_residual_degrees_of_freedom(study_of, n):
    assert influence.influential_rows(study_of(block(n))).collect() == []


def test_row_with_unit_leverage_has_no_cooks_distance(study_of):
    values = block(200)
    unit_leverage_id = brute_force.Split(
        as_table(values), "id", ["a", "b", "c"]
    ).train.id.iloc[0]
    values[2] = np.arange(200) == unit_leverage_id
    influential_ids = [
        row.id for row in influence.influential_rows(study_of(values)).collect()
    ]
    assert influential_ids and unit_leverage_id not in influential_ids


def test_huber_fit_converges_when_feature_is_nonzero_only_for_outliers(study_of):
    values = block(400)
    values[2] = np.where(np.arange(400) < 9, 1 + np.arange(400) / 7, 0)
    values[-1, :9] += 5_000 * (-1) ** np.arange(9)
    split = brute_force.Split(as_table(values), "id", ["a", "b", "c"])
    fit = robust.fit_huber(study_of(values))
    assert weights(fit.model) == pytest.approx(
        brute_force.fit_huber_irls(split.x, split.y, fit.delta), rel=1e-6
    )


def test_variance_inflation_of_constant_and_collinear_features(spark):
    values = block(100)
    values[1], values[2] = 0.1, 1e6 * values[0] + 3
    rows = influence.variance_inflation(
        spark.createDataFrame(as_table(values)), LINEAR.columns
    ).collect()
    assert [(row.r2_others, row.vif) for row in rows[:3]] == [
        (1, None),
        (None, None),
        (1, None),
    ]
    assert rows[3].r2_others == pytest.approx(
        np.corrcoef(values[0], values[3])[0, 1] ** 2
    )


def test_best_metric_flags_include_rounded_ties_and_exclude_nulls(spark):
    make_scores_df = partial(
        local_table, spark, schema="r2_test double, rmse_test double"
    )
    flagged_df = evaluation.flag_best_metrics(
        make_scores_df([(0.50001, 2.004), (0.50004, 2.006), (None, 1.996)])
    )
    assert flagged_df.collect() == [
        (0.5, 2.0, True, True),
        (0.5, 2.01, True, False),
        (None, 2.0, False, True),
    ]
    assert evaluation.flag_best_metrics(make_scores_df([(None, 1.0)])).collect() == [
        (None, 1.0, False, True)
    ]
