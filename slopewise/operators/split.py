"""Exact, reproducible train/test splits, folds and samples, based on a seeded hash of each row's key.

Rows are ordered by the MD5 of `<seed>:<key>`, so results are independent of storage layout and
partitioning. Splitting needs no global sort: counting rows by hash prefix locates the hash at any
position, after which a row's split or fold is determined by comparing its hash with a literal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    lit,
    lpad,
    md5,
    row_number,
    shiftleft,
    substring,
    when,
)

from slopewise.functions.aggregates import sample_std
from slopewise.operators.summaries import Summarizer, Summary
from slopewise.sources.workspace import materialize

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

HASH = "shuffle_hash"
_HASH_DIGITS = 32

# Limit on candidate hashes collected to the driver. Above it, the search is narrowed by counting longer prefixes.
MAX_FETCHED_HASHES = 100_000

# Conservative initial estimate of table size for sampling. A wrong estimate costs an extra pass but does not affect results.
_FEWEST_ROWS_PER_TASK = 100


def shuffle_hash(key: str, seed: int | str) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def _row_number_as_hash(df: DataFrame, order: str) -> Column:
    """Scale row numbers across the 64-bit range and hex-encode them, so they sort and bucket like hashes."""
    max_row_number = df.agg(F.max(order)).first()[0] or 1
    return F.lower(
        lpad(
            F.hex(shiftleft(col(order).cast("long"), 64 - max_row_number.bit_length())),
            16,
            "0",
        )
    )


def _hash_prefix(digits: int) -> Column:
    return substring(HASH, 1, digits)


def _count_by_prefix(df: DataFrame, digits: int) -> tuple[np.ndarray, np.ndarray]:
    counts = (
        df.groupBy(_hash_prefix(digits).alias("prefix"))
        .count()
        .toArrow()
        .sort_by("prefix")
    )
    return counts["prefix"].to_numpy(), counts["count"].to_numpy()


def _locate_buckets(
    counts: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's bucket, a mask selecting those buckets, and the positions relative to the selected rows."""
    buckets = np.searchsorted(np.cumsum(counts), positions, side="right")
    bucket_mask = np.isin(np.arange(len(counts)), buckets)
    return (
        buckets,
        bucket_mask,
        positions - np.cumsum(np.where(bucket_mask, 0, counts))[buckets],
    )


def _bucket_digits(df: DataFrame) -> int:
    """Return the hex prefix length for 4,096 buckets, or for 65,536 if 4,096 would skew the shuffle partitions.

    With more buckets than that, a task would shuffle nearly as many partial counts as it has rows.
    """
    return (
        3 if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= 512 else 4
    )


def _count_preceding_boundaries(boundaries: Sequence[str], before: int = 0) -> Column:
    """Count the boundaries (ascending hashes or hash prefixes) at or below the row's hash, using binary search."""
    if not boundaries:
        return lit(before)
    middle = len(boundaries) // 2
    lower = _count_preceding_boundaries(boundaries[:middle], before)
    upper = _count_preceding_boundaries(boundaries[middle + 1 :], before + middle + 1)
    return when(col(HASH) < boundaries[middle], lower).otherwise(upper)


class Holdout:
    """A train/test split in hash order: the first `n_test` rows are the test set and the rest are the training set.

    `key` must be unique and non-null. `rows` is the input with its hash in the column `HASH`.
    To reproduce an external split, set `order` to a column holding each row's zero-based position in that split's shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
        order: str | None = None,
    ) -> None:
        if not 0 <= test_share <= 1:
            raise ValueError(f"The test share must be from 0 to 1, not {test_share}.")
        self.key = key
        self.rows = df.withColumn(
            HASH, _row_number_as_hash(df, order) if order else shuffle_hash(key, seed)
        )
        self._digits = _bucket_digits(df)
        self._prefixes, self._counts = _count_by_prefix(self.rows, self._digits)
        if None in self._prefixes:
            raise ValueError(f"The key {key} holds nulls.")
        self.n = int(self._counts.sum())
        self.n_test = math.ceil(self.n * Fraction(str(test_share)))
        self.n_train = self.n - self.n_test
        # The endpoints need no lookup: these sentinels sort below and above every hex hash.
        self._hash_at = {0: "", self.n: "g"}

    @property
    def is_test(self) -> Column:
        return col(HASH) < self._hashes([self.n_test])[0]

    @property
    def split(self) -> Column:
        return when(self.is_test, "test").otherwise("train")

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~self.is_test)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(self.is_test)

    def fold_edges(self, folds: int) -> list[int]:
        """Return the boundary positions of contiguous training folds. Any remainder adds one row to each of the first folds."""
        fold_size, remainder = divmod(self.n_train, folds)
        return [
            self.n_test + fold * fold_size + min(fold, remainder)
            for fold in range(folds + 1)
        ]

    def segment(self, cuts: Sequence[int]) -> Column:
        """Return each row's segment index: the number of ascending positions in `cuts` at or before the row's position."""
        return _count_preceding_boundaries(self._hashes(cuts))

    def summarize(
        self, summarizer: Summarizer[Summary], cuts: Sequence[int]
    ) -> dict[int, Summary]:
        """Summarise each `segment`. `cuts` must be distinct, ascending positions strictly between 0 and `n`.

        The bucket counts identify the buckets that contain a cut. If those are small, their rows are collected in the pass that
        summarises the rest, then split and merged on the driver. Otherwise an extra pass first looks up the boundary hashes.
        """
        buckets, bucket_mask, offsets = _locate_buckets(
            self._counts, np.array(cuts, np.int64)
        )
        n_boundary_rows = self._counts[bucket_mask].sum()
        if not 0 < n_boundary_rows <= MAX_FETCHED_HASHES:
            return summarizer.collect(self.rows, self.segment(cuts))
        in_boundary_bucket = _hash_prefix(self._digits).isin(
            self._prefixes[bucket_mask].tolist()
        )
        segment = when(
            ~in_boundary_bucket,
            _count_preceding_boundaries(self._prefixes[buckets].tolist()),
        )
        summaries, hashes, values = summarizer.collect_apart(
            self.rows, segment, when(in_boundary_bucket, col(HASH))
        )
        if not len(hashes) == len(set(hashes)) == n_boundary_rows:
            raise self._unsteady_key()
        self._hash_at.update(
            (cut, hashes[offset]) for cut, offset in zip(cuts, offsets)
        )
        for segment_id, block in enumerate(np.split(values, offsets, axis=1)):
            if block.size:
                block_summary = summarizer.summarize(block)
                existing = [summaries[segment_id]] if segment_id in summaries else []
                summaries[segment_id] = summarizer.kind.merge(
                    [*existing, block_summary]
                )
        return summaries

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's zero-based position. `df` must contain all rows, or all test rows, without duplicates.

        Hash buckets are balanced regardless of data skew, and their fixed count bounds the broadcast size.
        """
        bucket_offsets = pa.table(
            {
                "_bucket": self._prefixes.tolist(),
                "_start": np.cumsum(self._counts) - self._counts,
            }
        )
        bucket_offsets = df.sparkSession.createDataFrame(
            bucket_offsets, "_bucket string, _start bigint"
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy("_bucket").orderBy(HASH, self.key)
        )
        ranked = df.withColumn("_bucket", _hash_prefix(self._digits)).withColumn(
            name, rank_in_bucket
        )
        with_offsets = ranked.join(broadcast(bucket_offsets), "_bucket", "left")
        return with_offsets.withColumn(name, col("_start") + col(name) - 1).drop(
            "_bucket", "_start"
        )

    def _hashes(self, positions: Sequence[int]) -> list[str]:
        uncached = sorted(set(positions) - set(self._hash_at))
        if uncached:
            self._hash_at.update(zip(uncached, self._look_up(np.array(uncached))))
        return [self._hash_at[position] for position in positions]

    def _look_up(self, positions: np.ndarray) -> list[str]:
        """Find the hashes at `positions` by narrowing the candidate buckets until they are small enough to collect."""
        candidates = self.rows.select(HASH)
        digits = self._digits
        prefixes = self._prefixes
        counts = self._counts
        while digits < _HASH_DIGITS:
            _, bucket_mask, positions = _locate_buckets(counts, positions)
            candidates = candidates.filter(
                _hash_prefix(digits).isin(prefixes[bucket_mask].tolist())
            )
            if counts[bucket_mask].sum() <= max(MAX_FETCHED_HASHES, len(positions)):
                hashes = np.unique(candidates.toArrow()[HASH].to_numpy())
                if len(hashes) != counts[bucket_mask].sum():
                    break
                return hashes[positions].tolist()
            # Repartition to compact the small filtered output of each scan task into a few files.
            candidates = materialize(candidates.repartition(HASH))
            digits = digits + 3
            prefixes, counts = _count_by_prefix(candidates, digits)
        raise self._unsteady_key()

    def _unsteady_key(self) -> ValueError:
        return ValueError(
            f"The key {self.key} is not unique, or the table changed while it was being split."
        )


def train_test_split(holdout: Holdout) -> DataFrame:
    """Return all rows with their `split` ('train' or 'test') and zero-based position `pos` within it."""
    position = col("pos")
    is_test = position < holdout.n_test
    split_cols = {
        "split": when(is_test, "test").otherwise("train"),
        "pos": when(is_test, position).otherwise(position - holdout.n_test),
    }
    return holdout.numbered(holdout.rows, "pos").withColumns(split_cols).drop(HASH)


def kfold_assign(holdout: Holdout, folds: int = FOLDS) -> DataFrame:
    """Return the training rows with their position `pos` and contiguous `fold`, both zero-based."""
    position = col("pos")
    fold = sum(
        ((position >= edge).cast("int") for edge in holdout.fold_edges(folds)[1:-1]),
        lit(0),
    )
    train = holdout.numbered(holdout.rows, "pos").filter(position >= holdout.n_test)
    return train.withColumns({"fold": fold, "pos": position - holdout.n_test}).drop(
        HASH
    )


def split_summary(holdout: Holdout, features: Sequence[str], target: str) -> DataFrame:
    """Return the row count, percentage of rows and target statistics for each non-empty split."""
    return holdout.rows.groupBy(holdout.split.alias("split")).agg(
        count("*").alias("n_rows"),
        (100.0 * count("*") / holdout.n).alias("pct"),
        lit(len(features)).alias("n_features"),
        avg(target).alias("target_mean"),
        sample_std(target).alias("target_std"),
    )


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer, independently of the train/test split.

    The sample is the rows with the lowest hashes. To avoid every task returning `size` rows on a large
    table, only the low end of the hash range is searched, and the range is widened if it yields too few.
    """
    hashed = df.withColumn(HASH, shuffle_hash(key, f"sample-{seed}"))
    fraction = size / (_FEWEST_ROWS_PER_TASK * max(1, df.rdd.getNumPartitions()))
    while fraction < 1:
        candidates = hashed.filter(col(HASH) < f"{int(fraction * 16**12):012x}")
        sample = materialize(candidates.orderBy(HASH, key).limit(size))
        if sample.count() == size:
            return sample.drop(HASH)
        fraction *= _FEWEST_ROWS_PER_TASK
    return hashed.orderBy(HASH, key).limit(size).drop(HASH)
