"""Test that input at parser, floating-point and plan limits drops no rows and fails no jobs. All data is synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark import RDD

from slopewise.operators import influence, summaries
from slopewise.operators.correlation import compute_pair_moments
from slopewise.operators.grouped_fit import fit_by_group
from slopewise.plans import diagnostics, live, service
from slopewise.sources.tables import SchemaError
from tests.support import brute_force, odd_tables
from tests.support.odd_tables import NEW_YEAR, body
from tests.test_least_squares import CUBIC, LINEAR, as_table, block, weights


def test_incorrect_partition_count_drops_no_rows(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(RDD, "getNumPartitions", lambda _: 1)
    df = (
        spark.createDataFrame(as_table(block(600)))
        .selectExpr("*", "id % 2 AS half")
        .repartition(6)
    )
    assert (
        compute_pair_moments(df, [("a", "b")])[0].n
        == LINEAR.summarizer.total(df).n
        == 600
    )
    fits = fit_by_group(df, "half", LINEAR, min_rows=30).filter("term = 'a'")
    assert sorted(fits.select("half", "n").collect()) == [(0, 300), (1, 300)]


@pytest.mark.parametrize(
    "job", [service.score_requests_batch, live.score_requests_stream]
)
def test_request_bodies_exceeding_native_parser_limits_are_scored(spark, tmp_path, job):
    colliding_keys = dict.fromkeys(map("".join, product(["Ab", "BA"], repeat=11)), "1")
    valid = [
        body(),
        body(x="[" * 50_000 + "]" * 50_000),
        body(x="9" * 5_000),
        body(**{"k" * 60_000: "1"}, **colliding_keys),
    ]
    malformed = [
        body(x="[" * 1_100 + "1,]" + "]" * 1_099),
        body(x="9" * 1_200) + "x",
        body(x="9" * 1_200, y="NaN"),
    ]
    rows = [
        (key, 1, None, NEW_YEAR, text)
        for key, text in enumerate([*valid, *malformed, body(x="9" * 1_200, bp="true")])
    ]
    responses = sorted(
        job(spark, odd_tables.write_all(tmp_path, api_requests=rows)).collect()
    )
    assert [row.errors for row in responses] == [""] * 4 + ["body"] * 3 + ["bp"]
    assert len({row.prediccion for row in responses[:4]}) == 1


@pytest.mark.parametrize("value", [1e50, 1e250])
def test_fit_handles_extreme_target_value(value):
    values = block(500)
    values[-1, 0] = value
    factor = CUBIC.factor(values)
    expected = brute_force.fit(values[:-1].T, values[-1] / value, 3)
    assert np.divide(weights(factor.fit()), value) == pytest.approx(
        expected.weights, rel=1e-6
    )
    assert 0 < factor.score(factor.fit()).r2 < 1


def test_extreme_value_affects_only_its_own_group(spark):
    values = block(300)
    values[0, :2] = 1e60, 1e200
    df = spark.createDataFrame(as_table(values)).selectExpr("*", "id % 3 AS third")
    extreme, overflowing, unaffected = sorted(
        fit_by_group(df, "third", CUBIC, 30).filter("term = 'intercept'").collect()
    )
    assert np.isfinite(extreme.coefficient) and (
        overflowing.coefficient,
        overflowing.n,
    ) == (None, 100)
    assert unaffected.coefficient == pytest.approx(
        CUBIC.factor(values[:, 2::3]).fit().intercept
    )


def test_streaming_refit_handles_extreme_value(spark, tmp_path):
    rows = [
        dict.fromkeys(odd_tables.FEATURES, 0.0) | {"bmi": value, "target": value}
        for value in (0.0, 1.0, 1e200)
    ]
    fitted = (
        live.stream_refit_linear(spark, odd_tables.write_all(tmp_path, cohort=rows))
        .filter("term = 'bmi'")
        .first()
    )
    assert fitted[1:] == pytest.approx((1, 3, 1))


def test_variance_inflation_is_invariant_to_large_shift(spark):
    values = block(1_000)
    values[2] = values[0] + 0.3 * values[2]
    baseline, shifted = (
        [
            row.vif
            for row in influence.variance_inflation(
                spark.createDataFrame(as_table(data)), ["a", "b", "c"]
            ).collect()
        ]
        for data in (values, values + [[1e11], [0], [0], [0]])
    )
    assert shifted == pytest.approx(baseline, rel=1e-2)


@pytest.mark.parametrize(
    "job",
    [
        diagnostics.holdout_residuals,
        diagnostics.actual_vs_predicted,
        diagnostics.qq_points,
    ],
)
def test_empty_table_has_no_residuals(spark, tmp_path, job):
    assert job(spark, odd_tables.write_all(tmp_path, cohort=[])).collect() == []


def test_stream_raises_schema_error_on_missing_column(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/cohort.parquet").drop("s6").write.parquet(
        str(tmp_path / "cohort.parquet")
    )
    with pytest.raises(SchemaError, match="s6"):
        live.stream_refit_linear(spark, str(tmp_path))
