"""Residual diagnostics across partition boundaries and on very small or constant samples."""

import numpy as np
import pytest

from slopewise.operators import residuals
from slopewise.operators.ranking import with_rank
from slopewise.sources.tables import local_table
from tests.support.compare import assert_same_rows


def table(spark, **samples):
    rows = [
        (name, key, value)
        for name, values in samples.items()
        for key, value in enumerate(values)
    ]
    return local_table(spark, rows[::-1], "model string, id int, residual double")


def rank_sample_residuals(spark, **samples):
    return residuals.rank_residuals(table(spark, **samples), "model", "id")


def test_ranks_are_consecutive_across_partitions_with_skewed_values(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    samples = {
        "hot": rng.permutation([0.5] * 600 + [*rng.uniform(size=600)]),
        "small": rng.uniform(size=3),
    }
    expected = [
        (name, key, rank, len(values))
        for name, values in samples.items()
        for rank, key in enumerate(np.argsort(values, kind="stable"), start=1)
    ]
    ranked_df = with_rank(table(spark, **samples), "model", ["residual", "id"])
    assert_same_rows(ranked_df.select("model", "id", "rank", "n"), expected)


def test_serial_correlation_includes_adjacent_rows_across_partitions(
    spark, many_partitions
):
    walk = np.random.default_rng(4).normal(size=200).cumsum()
    centred = walk - walk.mean()
    expected = [
        (
            "walk",
            200,
            (np.diff(walk) ** 2).sum() / (walk @ walk),
            centred[1:] @ centred[:-1] / (centred @ centred),
        ),
        ("flat", 150, 0.0, None),
        ("zero", 2, None, None),
        ("single", 1, None, None),
    ]
    df = table(spark, walk=walk, flat=[0.1] * 150, zero=[0, 0], single=[3])
    assert_same_rows(residuals.serial_correlation(df, "model", ["id"]), expected)


def test_shapiro_wilk_on_known_samples(spark):
    samples = {
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "five": [1, 2, 3, 4, 5],
        "three": [1, 2, 4],
        "two": [1, 2],
        "flat": [0.1] * 20,
    }
    expected = [
        ("weights", 11, 0.788815, 0.0067, False, True),
        ("five", 5, 0.986762, 0.9672, True, True),
        ("three", 3, 0.964286, 0.6369, True, True),
        ("two", 2, None, None, None, False),
        ("flat", 20, None, None, None, True),
    ]
    assert_same_rows(
        residuals.shapiro_wilk(rank_sample_residuals(spark, **samples), "model"),
        expected,
        1e-6,
    )


def test_qq_points_and_lines_on_small_samples(spark):
    points = residuals.qq_points(
        rank_sample_residuals(spark, four=[4, 1, 3, 2], flat=[0.1] * 3, single=[5]),
        "model",
    )
    quantiles = [row.theoretical for row in sorted(points.collect())]
    assert quantiles[3:7] == pytest.approx([-0.9981, -0.2912, 0.2912, 0.9981], abs=1e-4)
    assert quantiles[1] == quantiles[7] == 0
    lines = {row.model: row for row in residuals.qq_fit(points, "model").collect()}
    assert (lines["flat"].slope, lines["flat"].r, lines["single"].r) == (
        pytest.approx(0),
        None,
        None,
    )
