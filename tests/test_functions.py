"""Test column expressions on small inputs, covering both sides of every threshold."""

from datetime import date, datetime, timezone
from math import inf, nan
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from slopewise.clinical import BMI_BANDS, GLUCOSE_BANDS, PRESSURE_BANDS, RISK_BANDS
from slopewise.functions import aggregates, polynomial
from slopewise.functions.columns import literal
from slopewise.functions.dates import utc_date, utc_month
from slopewise.functions.normal import normal_pdf, with_normal_quantile
from slopewise.functions.numeric import bin_index, clamp
from slopewise.model import Model, monomials
from slopewise.operators.evaluation import GAP_BANDS, generalizes, is_overfit
from slopewise.operators.predict import polynomial_features
from slopewise.sources.tables import local_table


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="double"):
        df = local_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("bands", "labels"),
    [
        (RISK_BANDS, {99.99: "Bajo", 100: "Moderado", 174.99: "Moderado"}),
        (RISK_BANDS, {175: "Alto", 249.99: "Alto", 250: "Muy Alto"}),
        (
            BMI_BANDS,
            {
                18.4: "Bajo peso",
                18.5: "Peso normal",
                25: "Sobrepeso",
                29.9: "Sobrepeso",
                30: "Obesidad",
            },
        ),
        (
            PRESSURE_BANDS,
            {
                69: "Hipotensión",
                70: "Normal",
                100: "Normal",
                120: "Elevada",
                121: "Hipertensión",
            },
        ),
        (
            GLUCOSE_BANDS,
            {
                99: "Normal",
                100: "Prediabetes",
                125: "Prediabetes",
                126: "Rango diabético",
            },
        ),
        (
            GAP_BANDS,
            {
                -1: "excellent",
                0.049: "excellent",
                0.05: "mild",
                0.15: "mild",
                0.151: "severe",
            },
        ),
    ],
)
def test_band_labels_at_boundaries(apply, bands, labels):
    assert apply(bands.label("x"), [*labels, None, nan, inf, -inf]) == [
        *labels.values(),
        None,
        None,
        None,
        None,
    ]


def test_gap_at_threshold_neither_overfits_nor_generalizes(apply):
    assert apply(is_overfit("x"), [0.09, 0.1, 0.11]) == [False, False, True]
    assert apply(generalizes("x"), [0.09, 0.1, 0.11]) == [True, False, False]


def test_clamp_preserves_null(apply):
    assert apply(clamp("x", 25.0, 346.0), [10, 200, 400, None]) == [25, 200, 346, None]


@pytest.mark.parametrize(
    "value",
    ["it's", 'a\\"b\\', "${spark.app.name}", "ñ⚪\n", 0.1 + 0.2, -5e-324, -(2**63)],
)
def test_literals_round_trip_through_sql(apply, value):
    assert apply(expr(literal(value)), [0]) == [value]


@pytest.mark.parametrize("bins", [1, 20, 25, 30])
def test_bin_index_matches_numpy_at_bin_edges(spark, bins):
    values = np.arange(11) / 100
    df = local_table(
        spark,
        [(x, 0.0, 0.1 / bins) for x in values],
        "x double, low double, width double",
    )
    actual = [
        row[0] for row in df.select(bin_index("x", "low", "width", bins)).collect()
    ]
    assert np.bincount(actual).tolist() == np.histogram(values, bins)[0].tolist()


def test_date_functions_use_utc_before_and_after_epoch(apply):
    timestamps = [
        datetime(year, month, 31, 23, 59, 59, 999_999, timezone.utc)
        for year, month in [(2024, 3), (1969, 12)]
    ]
    assert apply(utc_date("x"), timestamps, "timestamp") == [
        date(2024, 3, 31),
        date(1969, 12, 31),
    ]
    assert apply(utc_month("x"), timestamps, "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 1),
    ]


def test_normal_quantiles_are_accurate_in_extreme_tails(spark):
    tail_probs = [0.5, 0.49, 0.3, 0.075, 0.074, 1e-3, 2e-11, 1e-11, 1e-15, 1e-100]
    df = local_table(spark, [(p,) for p in tail_probs], "p double")
    actual = [
        row.z for row in with_normal_quantile(df, "z", col("p"), lit(-1)).collect()
    ]
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in tail_probs], rel=1e-14, abs=0
    )


def test_normal_density(apply):
    assert apply(normal_pdf(col("x"), lit(1.0), lit(2.0)), [0, 76]) == [
        pytest.approx(NormalDist(1, 2).pdf(0)),
        0,
    ]
    assert apply(normal_pdf(col("x"), lit(1.0), lit(0.0)), [1]) == [None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 3), (2, 2), (3, 1)], (-3, 1.632993, 1.333333, 0)),
        ([(0.1, 0.1)] * 3, (1, 0, 0, 0)),
        ([(0.1, 1.1)] * 3, (0, 1, 1, -1)),
        ([(5, 3)], (None, 2, 2, 2)),
        ([], (None, None, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    metrics = (
        metric("y", "p")
        for metric in (
            aggregates.r2_score,
            aggregates.rmse,
            aggregates.mae,
            aggregates.bias,
        )
    )
    assert tuple(
        local_table(spark, pairs, "y double, p double").agg(*metrics).first()
    ) == pytest.approx(expected)


def test_constant_column_has_zero_std_across_partitions(spark):
    df = spark.range(0, 1_003, numPartitions=7).select(lit(0.1).alias("x"))
    assert df.agg(
        aggregates.sample_std("x"), aggregates.population_std("x")
    ).first() == (0, 0)


def test_terms_are_ordered_by_degree_then_position(spark):
    df = local_table(
        spark, [(1, 2, 3, 5), (2, 2, nan, 5)], "id int, a double, b double, c double"
    )
    assert polynomial_features(df, "id", "abc", 2).collect() == [
        (1, [2, 3, 5, 4, 6, 10, 9, 15, 25])
    ]


def test_native_and_arrow_predictions_are_bitwise_identical(spark, monkeypatch):
    rng = np.random.default_rng(1)
    terms = monomials(["a", "b b", "c"], 3)
    model = Model(1.5, dict(zip(terms, rng.normal(size=len(terms)))))
    df = local_table(
        spark,
        [*rng.normal(size=(50, 3)), (1.0, None, 2.0)],
        "a double, `b b` double, c double",
    )
    native = df.select(polynomial.prediction(model)).collect()
    monkeypatch.setattr(polynomial, "MAX_NATIVE_TERMS", 0)
    assert df.select(polynomial.prediction(model)).collect() == native
    assert native[-1] == (None,)
