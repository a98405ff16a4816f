"""Permutation importance for polynomial models, computed as the exact expectation over all permutations.

For a given feature, a row's prediction is a constant plus `slopes · powers`: the powers of that feature, weighted by
slopes that depend only on the row's other features. Permuting substitutes another row's powers, so the expected squared
error needs only their mean and covariance. No actual permutation or pairing of rows is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from slopewise.functions.columns import quoted
from slopewise.functions.numeric import is_finite
from slopewise.functions.polynomial import evaluate
from slopewise.model import Model
from slopewise.operators.summaries import Summarizer
from slopewise.sources.model_store import SavedModel, iter_model_history
from slopewise.sources.tables import local_table

_OUTPUT_SCHEMA = "model_id bigint, feature string, n bigint, mse double, mse_shuffled double, importance double, rank int"


@dataclass(frozen=True)
class _ImportanceSums:
    """Mergeable sums over rows. Array axes are (model, feature, power, power), omitting any that do not apply.

    `rises` holds the increase in squared error when a row's powers are replaced by their means.
    """

    squared_errors: np.ndarray
    rises: np.ndarray
    slope_products: np.ndarray
    power_products: np.ndarray

    @staticmethod
    def merge(partial_sums: Sequence[_ImportanceSums]) -> _ImportanceSums:
        return _ImportanceSums(*map(sum, zip(*(sums.pack() for sums in partial_sums))))

    def pack(self) -> tuple:
        return self.squared_errors, self.rises, self.slope_products, self.power_products

    @staticmethod
    def unpack(packed: tuple) -> _ImportanceSums:
        return _ImportanceSums(*packed)


def permutation_importance(
    df: DataFrame, registry_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the increase in mean squared error from permuting each feature, for every model in the registry.

    Rows with non-finite values are skipped; the result is empty if none remain. Constant or unused features have an
    importance of exactly 0. `rank` orders by descending importance, breaking ties by feature order.
    """
    valid_df = df.filter(is_finite(*features, target))
    result_batches = (
        _compute_importances(valid_df, saved_models, tuple(features), target)
        for saved_models in iter_model_history(registry_df)
    )
    return reduce(
        DataFrame.union,
        (local_table(df.sparkSession, rows, _OUTPUT_SCHEMA) for rows in result_batches),
    )


def _compute_importances(
    df: DataFrame,
    saved_models: Sequence[SavedModel],
    features: tuple[str, ...],
    target: str,
) -> list[tuple]:
    models = [entry.model for entry in saved_models]
    n, means = _mean_powers(df, features, max(1, *(model.degree for model in models)))
    if not n:
        return []
    sums = Summarizer(
        (*features, target),
        partial(_summarize, models, features, means),
        _ImportanceSums,
    ).total(df)
    covariance_terms = (
        np.where(sums.slope_products == 0, 0.0, sums.power_products / n)
        * sums.slope_products
    )
    importances = (sums.rises + covariance_terms.sum(axis=(2, 3))) / n
    ranks = np.argsort(np.argsort(-importances, kind="stable")) + 1
    return [
        (entry.model_id, feature, n, mse, mse + importance, importance, rank)
        for entry, mse, *feature_metrics in zip(
            saved_models,
            (sums.squared_errors / n).tolist(),
            importances.tolist(),
            ranks.tolist(),
        )
        for feature, importance, rank in zip(features, *feature_metrics)
    ]


def _mean_powers(
    df: DataFrame, features: Sequence[str], degree: int
) -> tuple[int, np.ndarray]:
    """Return the row count and each feature's raw moments of order 1 to `degree` (exact for constant features)."""
    powers = [
        " * ".join([f"double({quoted(name)})"] * power)
        for name in features
        for power in range(1, degree + 1)
    ]
    means = (
        expr(f"if(min({power}) = max({power}), min({power}), avg({power}))")
        for power in powers
    )
    n, *values = df.agg(count("*"), *means).first()
    return n, np.array(values, float).reshape(len(features), degree)


def _power_coefficients(model: Model, feature: str) -> list[Model]:
    """Return the coefficient of each power of `feature`, from 1 to its highest, as a polynomial in the other features."""
    terms_by_power = [
        {}
        for _ in range(
            max((term.count(feature) for term in model.coefficients), default=0)
        )
    ]
    for term, coefficient in model.coefficients.items():
        if feature in term:
            terms_by_power[term.count(feature) - 1][
                tuple(name for name in term if name != feature)
            ] = coefficient
    return [Model(terms.pop((), 0.0), terms) for terms in terms_by_power]


def _summarize(
    models: Sequence[Model],
    features: Sequence[str],
    means: np.ndarray,
    block: np.ndarray,
) -> _ImportanceSums:
    feature_values = dict(zip(features, block))
    degree = means.shape[1]
    gram_shape = (len(features), degree, degree)
    sums = _ImportanceSums(
        *map(
            np.zeros,
            [
                len(models),
                (len(models), len(features)),
                (len(models), *gram_shape),
                gram_shape,
            ],
        )
    )
    with np.errstate(over="ignore", invalid="ignore"):
        centred_powers = (
            np.cumprod(np.repeat(block[:-1, None], degree, axis=1), axis=1)
            - means[:, :, None]
        )
        sums.power_products[:] = centred_powers @ centred_powers.transpose(0, 2, 1)
        for model_index, model in enumerate(models):
            residuals = block[-1] - evaluate(model, feature_values)
            sums.squared_errors[model_index] = residuals @ residuals
            for feature_index, feature in enumerate(features):
                if slope_models := _power_coefficients(model, feature):
                    slopes = np.stack(
                        [
                            np.broadcast_to(
                                evaluate(slope, feature_values), residuals.shape
                            )
                            for slope in slope_models
                        ]
                    )
                    deltas = (
                        slopes * centred_powers[feature_index, : len(slope_models)]
                    ).sum(axis=0)
                    sums.rises[model_index, feature_index] = deltas @ (
                        2 * residuals + deltas
                    )
                    sums.slope_products[
                        model_index,
                        feature_index,
                        : len(slope_models),
                        : len(slope_models),
                    ] = (
                        slopes @ slopes.T
                    )
    return sums
