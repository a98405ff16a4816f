"""Exact Kendall's tau-b for all column pairs, without materializing row pairs.

Each column is split into buckets (*slabs*) at approximate quantiles. Each cut point gets its own odd-numbered bucket,
so a frequent value needs no shuffle: all its rows are tied. Rows in different buckets of both columns are ordered by
bucket ID, so a contingency table counts those pairs. All other pairs share a bucket, where one task counts inversions.

That task needs the values of its own column and later columns, but only the bucket IDs of earlier ones. Only that data
is shuffled, in columnar batches, which compress far better than individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from slopewise.functions.numeric import finite_or_null
from slopewise.sources.tables import local_table

# Target row count for a bucket between two cut points. The actual count is at most 1.5 times this.
ROWS_PER_BUCKET = 500_000

PAIR_COUNT_COLUMNS = ("n_concordant", "n_discordant", "untied_a", "untied_b")

# Pair counts overflow 64-bit integers beyond four billion rows.
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def kendall_tau(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair (`col_a` before `col_b`), computed over the `n` rows where both are finite.

    `n_concordant` and `n_discordant` count row pairs in the same and opposite order; `untied_a` and `untied_b` count
    those that differ in that column. All four are decimals. `tau_b` is null if either column is constant.
    """
    value_cols = [f"value_{index}" for index in range(len(columns))]
    values_df = df.select(
        *(finite_or_null(name).cast("double") for name in columns)
    ).toDF(*value_cols)
    n_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), 8)
    quantiles = values_df.approxQuantile(
        value_cols, [step / n_buckets for step in range(1, n_buckets)], 0.25 / n_buckets
    )
    cuts = [np.unique(column_quantiles) for column_quantiles in quantiles]
    bucket_counts = [2 * len(column_cuts) + 1 for column_cuts in cuts]
    pair_rows = [
        (a, b, columns[a], columns[b], bucket_counts[a], bucket_counts[b])
        for a, b in combinations(range(len(columns)), 2)
    ]
    pairs_df = local_table(
        df.sparkSession,
        pair_rows,
        "a long, b long, col_a string, col_b string, size_a long, size_b long",
    )

    partials_df = _count_pairs_across_buckets(values_df, cuts, pairs_df).unionByName(
        _count_pairs_within_buckets(values_df, cuts), allowMissingColumns=True
    )
    sum_exprs = (
        F.sum(col(name).cast(_WIDE_DECIMAL_TYPE)).alias(name)
        for name in PAIR_COUNT_COLUMNS
    )
    totals_df = partials_df.groupBy("a", "b").agg(F.sum("n").alias("n"), *sum_exprs)
    tau_expr = "try_divide(double(n_concordant - n_discordant), sqrt(double(untied_a) * double(untied_b))) AS tau_b"
    return totals_df.join(pairs_df, ["a", "b"]).selectExpr(
        "col_a", "col_b", "n", *PAIR_COUNT_COLUMNS, tau_expr
    )


def _count_pairs_across_buckets(
    values_df: DataFrame, cuts: list[np.ndarray], pairs_df: DataFrame
) -> DataFrame:
    """For each contingency table cell `(i, j)`, count the pairs its rows form with rows in earlier buckets."""
    cell_counts_df = values_df.mapInArrow(
        partial(_count_cells, cuts), "a long, b long, i long, j long, n long"
    )
    grid_rows_df = pairs_df.selectExpr(
        "*", "explode(sequence(0, size_a - 1)) AS i"
    ).repartition("a", "b", "i")
    zero_counts_df = grid_rows_df.selectExpr(
        "a", "b", "i", "explode(sequence(0, size_b - 1)) AS j", "0L AS n"
    )
    contingency_df = (
        cell_counts_df.union(zero_counts_df)
        .groupBy("a", "b", "i", "j")
        .agg(F.sum("n").alias("n"))
    )
    row_window = Window.partitionBy("a", "b", "i")
    column_window = Window.partitionBy("a", "b", "j")
    row_sums_df = contingency_df.withColumns(
        {
            "lower": _exclusive_running_sum("n", row_window.orderBy("j")),
            "whole": F.sum("n").over(row_window),
        }
    )
    row_sums_df = row_sums_df.withColumn(
        "higher", col("whole") - col("lower") - col("n")
    )
    preceding_sums = [
        _exclusive_running_sum(name, column_window.orderBy("i"))
        for name in ("lower", "higher", "whole")
    ]
    pairs_per_row = zip(
        PAIR_COUNT_COLUMNS, [*preceding_sums, F.sum("lower").over(column_window)]
    )
    return row_sums_df.select(
        "a",
        "b",
        "n",
        *(
            (col("n").cast(_WIDE_DECIMAL_TYPE) * count).alias(name)
            for name, count in pairs_per_row
        ),
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _count_pairs_within_buckets(
    values_df: DataFrame, cuts: list[np.ndarray]
) -> DataFrame:
    slab_type = np.min_scalar_type(-1 - 2 * max(map(len, cuts), default=0))
    sql_type = from_arrow_type(pa.from_numpy_dtype(slab_type)).simpleString()
    shuffle_schema = f"variable long, slab long, n long, earlier_slabs array<{sql_type}>, values array<double>"
    bucketed_df = values_df.mapInArrow(
        partial(_partition_by_bucket, cuts, slab_type), shuffle_schema
    )
    output_schema = ", ".join(
        f"{name} long" for name in ("a", "b", *PAIR_COUNT_COLUMNS)
    )
    return bucketed_df.groupBy("variable", "slab").applyInArrow(
        _count_bucket_pairs, output_schema
    )


def _slabs(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bucket ID: twice the number of cuts below it, plus one if it equals a cut; -1 if missing."""
    return np.where(
        np.isnan(values),
        -1,
        cuts.searchsorted(values) + cuts.searchsorted(values, "right"),
    )


def _bucketize_batch(cuts: list[np.ndarray], batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        _slabs(column_cuts, column.to_numpy(zero_copy_only=False))
        for column_cuts, column in zip(cuts, batch.columns)
    ]


def _count_cells(
    cuts: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (a, buckets_a), (b, buckets_b) in combinations(
            enumerate(_bucketize_batch(cuts, batch)), 2
        ):
            width = 2 * len(cuts[b]) + 1
            cells, counts = np.unique(
                (buckets_a * width + buckets_b)[(buckets_a >= 0) & (buckets_b >= 0)],
                return_counts=True,
            )
            pair_keys = {"a": np.full_like(cells, a), "b": np.full_like(cells, b)}
            yield pa.record_batch(
                pair_keys | {"i": cells // width, "j": cells % width, "n": counts}
            )


def _partition_by_bucket(
    cuts: list[np.ndarray], slab_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit one record per column and bucket between cut points, holding that bucket's `n` rows."""
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        buckets = np.array(_bucketize_batch(cuts, batch), slab_type)
        for col_index, column_buckets in enumerate(buckets):
            order = np.argsort(values[col_index])
            order = order[column_buckets[order] % 2 == 0]
            bucket_ids, offsets = np.unique(column_buckets[order], return_index=True)
            if groups := np.split(order, offsets)[1:]:
                yield pa.record_batch(
                    {
                        "variable": [col_index] * len(groups),
                        "slab": bucket_ids.tolist(),
                        "n": [len(rows) for rows in groups],
                        "earlier_slabs": [
                            buckets[:col_index, rows].ravel() for rows in groups
                        ],
                        "values": [values[col_index:, rows].ravel() for rows in groups],
                    }
                )


def _columns(slab: pa.Table, name: str) -> np.ndarray:
    """Concatenate the `name` lists of a bucket's records into a 2D array with one row per input column."""
    return np.hstack(
        [
            chunk.values.to_numpy().reshape(-1, n)
            for chunk, n in zip(slab[name], slab["n"].to_pylist())
        ]
    )


def _count_bucket_pairs(slab: pa.Table) -> pa.Table:
    """Count pairs in one bucket. Pairs sharing a bucket in both columns count for the earlier and tie for the later."""
    col_index = slab["variable"][0].as_py()
    columns = [*_columns(slab, "earlier_slabs"), *_columns(slab, "values")]
    rows = []
    for other_index in set(range(len(columns))) - {col_index}:
        is_valid = (
            ~np.isnan(columns[other_index])
            if col_index < other_index
            else columns[other_index] >= 0
        )
        concordant, discordant, untied = count_pairs(
            columns[col_index][is_valid], columns[other_index][is_valid]
        )
        rows.append(
            (
                *sorted([col_index, other_index]),
                concordant,
                discordant,
                untied * (col_index < other_index),
                untied * (col_index > other_index),
            )
        )
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, 6).T), ["a", "b", *PAIR_COUNT_COLUMNS]
    )


def count_pairs(x: np.ndarray, y: np.ndarray) -> tuple[int, int, int]:
    """Count concordant pairs, discordant pairs, and pairs that differ in `x` (Knight, 1966)."""
    x, y = (np.unique(values, return_inverse=True)[1] for values in (x, y))
    points = np.sort(x * len(y) + y)
    untied = math.comb(len(x), 2) - _count_tied_pairs(x)
    discordant = _count_inversions(points % max(len(y), 1))
    return (
        untied - (_count_tied_pairs(y) - _count_tied_pairs(points)) - discordant,
        discordant,
        untied,
    )


def _count_tied_pairs(values: np.ndarray) -> int:
    counts = np.unique(values, return_counts=True)[1]
    return int(counts @ (counts - 1)) // 2


def _count_inversions(ranks: np.ndarray) -> int:
    """Count each inversion at its highest differing bit: a one before a zero among ranks with equal higher bits.

    A stable partition after each bit, zeros first, keeps ranks with equal higher bits contiguous and in order.
    """
    total = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_one = (ranks >> bit) & 1 == 1
        ones_before = np.cumsum(is_one) - is_one
        ones_before_group = np.maximum.accumulate(
            ones_before * (np.diff(ranks >> (bit + 1), prepend=-1) != 0)
        )
        total += int((ones_before - ones_before_group)[~is_one].sum())
        ranks = np.concatenate([ranks[~is_one], ranks[is_one]])
    return total
