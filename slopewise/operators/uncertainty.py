"""Classical and cluster-robust standard errors for linear regression coefficients (Liang and Zeger, 1986)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slopewise.functions.columns import projection_barrier, literal, quoted
from slopewise.functions.polynomial import prediction
from slopewise.functions.student import two_sided_p_value
from slopewise.model import Model, monomials
from slopewise.operators.study import Study
from slopewise.sources.tables import local_table

P_VALUE_DECIMALS = 4

_OUTPUT_SCHEMA = (
    "term string, n bigint, coefficient double, std_error double, t_value double, p_value double, "
    "cluster_std_error double"
)


def coefficient_uncertainty(study: Study, cluster_col: str) -> DataFrame:
    """Fit a linear model on the training set and return its intercept and slopes with standard errors and t-tests.

    `cluster_std_error` allows for correlated errors among rows with the same `cluster_col` value. Null values form
    their own cluster, and `cluster_std_error` is null if there is only one cluster. The result is empty if standard
    errors are undefined because of too few training rows, linearly dependent features or a perfect fit.
    """
    train = study.train
    features = study.design.features
    terms = monomials(features, 1)
    dof = train.n - len(features) - 1
    if dof < 1 or train.rank(terms, unit_free=True) < len(terms):
        return local_table(study.spark, [], _OUTPUT_SCHEMA)
    model = train.fit(terms, unit_free=True)
    residual_variance = train.score(model).sse / dof
    if residual_variance == 0:
        return local_table(study.spark, [], _OUTPUT_SCHEMA)

    r_inverse = np.linalg.inv(train.r[: len(terms) + 1, : len(terms) + 1])
    std_errors = (
        math.sqrt(residual_variance) * np.hypot.reduce(r_inverse, axis=1)
    ).tolist()
    cluster_std_errors = _cluster_robust_std_errors(
        study, cluster_col, model, r_inverse, dof
    )
    rows = [
        (
            term,
            train.n,
            coef,
            se,
            coef / se,
            round(two_sided_p_value(coef / se, dof), P_VALUE_DECIMALS),
            cluster_se,
        )
        for (term, coef), se, cluster_se in zip(
            model.named_coefficients(), std_errors, cluster_std_errors
        )
    ]
    return local_table(study.spark, rows, _OUTPUT_SCHEMA)


def _cluster_robust_std_errors(
    study: Study, cluster_col: str, model: Model, r_inverse: np.ndarray, dof: int
) -> list[float | None]:
    """Compute each coefficient's sandwich standard error from the root sum of squares of per-cluster influences.

    A cluster's influence is linear in its sums of residual times feature, which are partially aggregated within
    each task. Features are centred before summing to avoid precision loss when their means are large.
    """
    train, design = study.train, study.design
    residual = col(quoted(design.target)) - prediction(model)
    centred = [
        lit(1.0),
        *(col(quoted(name)) - train.mean(name) for name in design.features),
    ]
    residuals_df = study.holdout.train.select(
        col(quoted(cluster_col)).alias("cluster"),
        *(column.alias(f"x{index}") for index, column in enumerate(centred)),
        projection_barrier(residual.alias("residual")),
    )
    cluster_sums = residuals_df.groupBy("cluster").agg(
        *(
            F.expr(f"sum(residual * x{index}) AS g{index}")
            for index in range(len(centred))
        )
    )

    centred_r_inverse = r_inverse.copy()
    centred_r_inverse[0, 1:] = 0.0
    influence_exprs = (
        " + ".join(
            f"{literal(weight)} * g{index}" for index, weight in enumerate(weights)
        )
        for weights in (r_inverse @ centred_r_inverse.T).tolist()
    )
    n_clusters, *sums_of_squares = cluster_sums.agg(
        count("*"), *(F.expr(f"sum(pow({expr}, 2))") for expr in influence_exprs)
    ).first()
    if n_clusters == 1:
        return [None] * len(sums_of_squares)
    return [
        math.sqrt(sum_sq * n_clusters / (n_clusters - 1) * (train.n - 1) / dof)
        for sum_sq in sums_of_squares
    ]
