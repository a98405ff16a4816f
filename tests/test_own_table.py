"""Operators on a user-supplied table with integer and decimal columns whose names collide with internal columns."""

import pytest

from slopewise.operators import evaluation, profile, residuals
from slopewise.operators.correlation import Correlations
from slopewise.operators.least_squares import Design
from slopewise.operators.predict import predict
from slopewise.operators.study import Study
from tests.support.brute_force import DEGREES, Split, mae, r2
from tests.support.compare import assert_same_rows

FEATURES = ["floor area", "degree", "value"]


@pytest.fixture(scope="module")
def houses(spark):
    return spark.range(0, 400, numPartitions=3).selectExpr(
        "concat('house-', id) AS code",
        "array('small', 'large')[id % 2] AS size",
        "int(40 + pmod(hash(id, 1), 170)) AS `floor area`",
        "tinyint(pmod(hash(id, 2), 30)) AS degree",
        "decimal(pmod(hash(id, 3), 900)) AS value",
        "1000 * `floor area` + hash(id) % 9000 AS target",
    )


@pytest.fixture(scope="module")
def in_memory(houses):
    return houses.toPandas().astype(dict.fromkeys([*FEATURES, "target"], float))


def test_profile_matches_pandas(houses, in_memory):
    expected = [
        (size, name, group[name].mean(), group[name].std(), group[name].quantile(0.25))
        for size, group in in_memory.groupby("size")
        for name in FEATURES
    ]
    summary_df = profile.describe(houses, FEATURES, by=["size"])
    assert_same_rows(
        summary_df.select("size", "variable", "mean", "std", "q25"), expected
    )
    matrix = (
        Correlations.of(houses, FEATURES, "target")
        .matrix()
        .select("col_a", "col_b", "r")
    )
    assert_same_rows(
        matrix,
        [
            (*pair, r)
            for pair, r in in_memory[[*FEATURES, "target"]].corr().stack().items()
        ],
    )


def test_fit_diagnose_and_predict(houses, in_memory):
    features = in_memory[FEATURES]
    split = Split(
        in_memory.assign(**(features - features.mean()) / features.std()),
        "code",
        FEATURES,
    )
    study = Study(
        houses, "code", Design(tuple(FEATURES), "target", degree=3), unit_free=True
    )

    metrics_df = evaluation.compare_models(study).join(
        evaluation.absolute_errors(study), "degree"
    )
    scores_df = metrics_df.select(
        "degree", "r2_train", "r2_test", "mae_train", "mae_test"
    )
    assert_same_rows(
        scores_df, [(degree, *split.scores(degree, r2, mae)) for degree in DEGREES]
    )

    residuals_df = (
        residuals.holdout_residuals(study)
        .where("degree = 3")
        .select("code", "residual")
    )
    assert_same_rows(residuals_df, zip(split.test.code, split.residuals(3)), 1e-6)
    predictions_df = predict(study.holdout.test, study.models[2]).select(
        "code", "prediction"
    )
    assert_same_rows(predictions_df, zip(split.test.code, split.predictions(2)))
