"""Accumulated local effects (ALE; Apley and Zhu, 2020): a feature's effect on predictions, conditional on its value.

A response curve holds the other features at their means, which gives unrealistic inputs when features are correlated.
ALE only varies a feature across the narrow bin that contains each row. For a polynomial, the mean change follows from
the per-bin means of lower-degree monomials, so one pass serves any number of models without scoring individual rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from slopewise.functions.numeric import is_finite
from slopewise.model import Model, Term, monomials
from slopewise.operators.order_statistics import order_statistics
from slopewise.operators.summaries import Summarizer, Totals, iter_slices
from slopewise.sources.model_store import iter_model_history
from slopewise.sources.tables import local_table

BINS = 20

_OUTPUT_SCHEMA = "model_id bigint, feature string, point int, x double, n_rows bigint, local_effect double, effect double"


def accumulated_effects(
    df: DataFrame, features: Sequence[str], registry_df: DataFrame, bins: int = BINS
) -> DataFrame:
    """Return one ALE row per registered model, `feature` and `point`, using only rows whose features are all finite.

    The points `x` are the distinct edges of `bins` quantile bins, including the minimum. `n_rows` counts the rows above
    the previous point up to and including this one, and `local_effect` is their mean change in prediction as the
    feature moves between the two points. `effect` is the cumulative sum, centred to a mean of zero over the rows.
    """
    finite_df = df.filter(is_finite(*features))
    spark = df.sparkSession
    edges = _compute_bin_edges(finite_df, features, bins)
    if not edges:
        return local_table(spark, [], _OUTPUT_SCHEMA)
    degree = (
        registry_df.select(inline("terms")).agg(F.max(size("factors"))).first()[0] or 1
    )
    lower = [(), *monomials(sorted(features), degree - 1)]
    sums = (
        Summarizer(features, partial(_sum_by_bin, features, lower, edges), Totals)
        .total(finite_df)
        .values
    )

    def iter_curve_rows(model_id: int, model: Model) -> Iterator[tuple]:
        for feature, bin_edges, term_sums in zip(features, edges, sums):
            points = _compute_effect_curve(
                model,
                feature,
                bin_edges,
                dict(zip(lower, term_sums[:, : len(bin_edges)])),
            )
            yield from (
                (model_id, feature, point, *values)
                for point, values in enumerate(points)
            )

    batches = (
        [row for entry in batch for row in iter_curve_rows(entry.model_id, entry.model)]
        for batch in iter_model_history(registry_df)
    )
    return reduce(
        DataFrame.union,
        (local_table(spark, batch, _OUTPUT_SCHEMA) for batch in batches),
    )


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    quantiles = order_statistics(
        df, features, lambda n: np.maximum(np.arange(bins + 1) * n - 1, 0) // bins
    )
    return [np.unique(values) for n, values in quantiles if n]


def _sum_by_bin(
    features: Sequence[str],
    lower: list[Term],
    edges: list[np.ndarray],
    block: np.ndarray,
) -> Totals:
    """Sum each monomial over the rows in each bin. The result is indexed by feature, monomial and point."""
    points = np.arange(max(map(len, edges)))
    sums = np.zeros((len(features), len(lower), len(points)))
    for chunk in iter_slices(block):
        term_values = np.array(
            [
                chunk[[features.index(name) for name in term]].prod(axis=0)
                for term in lower
            ]
        )
        for term_sums, bin_edges, column in zip(sums, edges, chunk):
            term_sums += term_values @ (
                np.maximum(bin_edges.searchsorted(column), 1)[:, None] == points
            )
    return Totals(sums)


def _compute_effect_curve(
    model: Model, feature: str, edges: np.ndarray, sums: dict[Term, np.ndarray]
) -> Iterator[tuple]:
    counts = sums[()]
    total_change = np.zeros(len(edges))
    for term, coefficient in model.coefficients.items():
        if feature in term:
            other_factors = tuple(sorted(name for name in term if name != feature))
            total_change[1:] += (
                coefficient
                * np.diff(edges ** term.count(feature))
                * sums[other_factors][1:]
            )
    local_effects = total_change / np.maximum(counts, 1)
    cumulative = np.cumsum(local_effects)
    mean_effect = (
        counts[1:] @ (cumulative[1:] + cumulative[:-1]) / (2 * max(counts.sum(), 1))
    )
    return zip(
        edges.tolist(),
        counts.astype(int).tolist(),
        local_effects.tolist(),
        (cumulative - mean_effect).tolist(),
    )
