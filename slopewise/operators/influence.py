"""Regression diagnostics for unstable coefficients: multicollinearity and influential observations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from slopewise.functions.columns import projection_barrier
from slopewise.functions.numeric import is_finite
from slopewise.functions.polynomial import predictions
from slopewise.operators.least_squares import Design
from slopewise.operators.study import Study
from slopewise.sources.tables import local_table

# R² or leverage above this threshold is numerically indistinguishable from 1.
_MAX_LEVERAGE = 1 - 1e-10


def variance_inflation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) over the rows where all features are finite."""
    factor = Design(tuple(features[:-1]), features[-1]).summarizer.total(
        df.filter(is_finite(*features))
    )
    rows = []
    for feature in features:
        r2 = None
        if not factor.is_constant(feature):
            auxiliary_factor = factor.explaining(feature)
            centred_model = replace(auxiliary_factor.fit(unit_free=True), intercept=0.0)
            r2 = max(0.0, auxiliary_factor.centred().score(centred_model).r2)
        rows.append(
            (
                feature,
                factor.n,
                r2,
                None if r2 is None or r2 > _MAX_LEVERAGE else 1 / (1 - r2),
            )
        )
    return local_table(
        df.sparkSession, rows, "feature string, n bigint, r2_others double, vif double"
    )


def influential_rows(study: Study) -> DataFrame:
    """Return the training rows whose Cook's distance exceeds 4 / n under the study's highest-degree model.

    A row's leverage is its squared norm in an orthonormal basis of the design matrix, so it can be
    computed per row without building the hat matrix.
    """
    design, train = study.design, study.train
    num_params = len(design.terms) + 1
    if train.n <= num_params:
        null_metrics = dict.fromkeys(
            ["residual", "leverage", "cooks_distance"], lit(None).cast("double")
        )
        return (
            study.holdout.rows.select(study.holdout.key)
            .withColumns(null_metrics)
            .filter(lit(False))
        )
    model = study.models[design.degree]
    residual_variance = train.score(model).sse / (train.n - num_params)
    basis_models = [design.model(weights) for weights in train.orthonormal_basis().T]
    leverage_sql = " + ".join(
        f"fitted[{index}] * fitted[{index}]"
        for index in range(1, len(basis_models) + 1)
    )
    fitted_df = study.holdout.train.withColumn(
        "fitted", predictions([model, *basis_models])
    )
    error = col(design.target) - col("fitted")[0]
    diagnostics_df = fitted_df.select(
        study.holdout.key,
        projection_barrier(
            error.alias("residual"), expr(leverage_sql).alias("leverage")
        ),
    )
    residual = col("residual")
    leverage = col("leverage")
    cooks_distance = try_divide(
        residual * residual * leverage,
        num_params * residual_variance * (1 - leverage) * (1 - leverage),
    )
    return diagnostics_df.withColumn("cooks_distance", cooks_distance).filter(
        (leverage < _MAX_LEVERAGE) & (col("cooks_distance") > 4 / train.n)
    )
