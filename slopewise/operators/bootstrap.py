"""Bootstrap the test set to measure how sensitive model selection is to sampling variation.

Each resample has exactly as many rows as the test set, but no task processes more than one block at a time. Draws are
allocated to blocks by repeatedly bisecting the row range with seeded binomial splits, which each block can reproduce
independently. Blocks return partial aggregates, so resamples are never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slopewise.functions.polynomial import predictions
from slopewise.operators.least_squares import RANK_CUTOFF
from slopewise.operators.split import HASH, SEED
from slopewise.operators.study import Study
from slopewise.sources.tables import local_table

# Gives a standard error of at most 0.016 for a win share, and 0.005 in quantile rank for an interval bound.
RESAMPLES = 1_000
INTERVAL = (0.025, 0.975)

# At this size, a block's matrix of draw counts (resamples by rows) takes 8 MB.
BLOCK_ROWS = 1_024

_COLUMNS = "degree int, n_test bigint, r2_test double, r2_lo double, r2_hi double, win_share double"


def bootstrap_model_choice(
    study: Study, n_resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return each degree's test R², its 95% bootstrap percentile interval, and the share of resamples it wins.

    All models are scored on the same resamples without refitting, and ties go to the lowest degree. The interval and
    win share are null with fewer than two test rows. Without training rows there is no model, so the result is empty.
    """
    if not study.holdout.n_train:
        return local_table(study.spark, [], _COLUMNS)
    bootstrap_stats = [(None, None, None)] * len(study.models)
    if study.holdout.n_test >= 2:
        scores = resampled_r2(study, n_resamples, seed)
        win_shares = (
            np.bincount(scores.argmax(axis=0), minlength=len(scores)) / n_resamples
        )
        bootstrap_stats = np.vstack(
            [np.quantile(scores, INTERVAL, axis=1, method="inverted_cdf"), win_shares]
        ).T.tolist()
    rows = [
        (degree, study.holdout.n_test, study.test.score(model).r2, *model_stats)
        for (degree, model), model_stats in zip(study.models.items(), bootstrap_stats)
    ]
    return local_table(study.spark, rows, _COLUMNS)


def resampled_r2(study: Study, n_resamples: int, seed: int) -> np.ndarray:
    """Return R² with one row per model and one column per resample. The score is 1 or 0 for a constant target."""
    holdout = study.holdout
    n = study.holdout.n_test
    block_size = BLOCK_ROWS
    target_mean = float(study.test.r[0, -1] / study.test.r[0, 0])
    sse_cols = [f"sse_{degree}" for degree in study.models]
    sum_cols = ["linear", "square", *sse_cols]

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("_position")
        actual = block["_actual"].to_numpy()
        predicted = (
            block["_predicted"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )
        squared_errors = (actual[:, None] - predicted.reshape(len(actual), -1)) ** 2
        counts = draw_counts(
            block["block"][0].as_py(), block_size, n, n_resamples, seed
        )
        sums = counts @ np.column_stack(
            [actual - target_mean, (actual - target_mean) ** 2, squared_errors]
        )
        actual_matrix = np.broadcast_to(actual, counts.shape)
        is_sampled = counts > 0
        bounds = {
            "low": actual_matrix.min(1, where=is_sampled, initial=np.inf),
            "high": actual_matrix.max(1, where=is_sampled, initial=-np.inf),
        }
        return pa.table(
            {
                "resample": np.arange(n_resamples),
                **bounds,
                **dict(zip(sum_cols, sums.T)),
            }
        )

    predictions_df = holdout.test.select(
        holdout.key,
        HASH,
        col(study.design.target).cast("double").alias("_actual"),
        predictions(list(study.models.values())).alias("_predicted"),
    )
    indexed_df = holdout.numbered(predictions_df, "_position")
    blocks_df = indexed_df.selectExpr(
        f"_position div {block_size} AS block", "_position", "_actual", "_predicted"
    )
    schema = "resample bigint, " + ", ".join(
        f"{name} double" for name in ["low", "high", *sum_cols]
    )
    grouped_partials = (
        blocks_df.groupBy("block")
        .applyInArrow(resample_block, schema)
        .groupBy("resample")
    )
    totals_df = grouped_partials.agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *(F.sum(name) for name in sum_cols),
    )
    _, low, high, sum_dev, sum_sq_dev, *sse = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("resample").columns
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        is_exact = np.sqrt(np.array(sse) / n) <= RANK_CUTOFF * np.abs(low)
        return np.where(
            low == high,
            is_exact,
            1 - np.array(sse) / (sum_sq_dev - sum_dev * sum_dev / n),
        )


def draw_counts(
    block: int, block_size: int, n: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return how often each resample draws each row of one block. Each resample's counts sum to `n` over all blocks."""

    def count_rows(start: int, stop: int) -> int:
        return min(stop * block_size, n) - start * block_size

    start, stop, draws = 0, -(-n // block_size), np.full(n_resamples, n)
    while stop - start > 1:
        mid = (start + stop) // 2
        left_draws = np.random.default_rng([seed, start, stop]).binomial(
            draws, count_rows(start, mid) / count_rows(start, stop)
        )
        start, stop, draws = (
            (start, mid, left_draws) if block < mid else (mid, stop, draws - left_draws)
        )
    n_rows = count_rows(start, stop)
    row_indices = np.random.default_rng([seed, start, stop]).integers(
        n_rows, size=draws.sum()
    )
    flat_indices = np.repeat(np.arange(n_resamples) * n_rows, draws) + row_indices
    return np.bincount(flat_indices, minlength=n_resamples * n_rows).reshape(
        n_resamples, n_rows
    )
