"""Aggregation into mergeable matrix summaries, such as regression factors and pairwise moments.

This follows Spark's partial/final aggregation pattern for aggregates that need matrix arithmetic.
Each task reduces its partition to one summary per key, so input rows are never shuffled and hot
keys cause no skew. The partial summaries are then combined by tree aggregation on the executors.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, floor, lit

from slopewise.functions.blocks import to_numpy_block, to_double_array

Summary = TypeVar("Summary")

# Maximum rows buffered per task: about 25 MB for 12 columns.
CHUNK_ROWS = 250_000

# Partial summaries combined per merge: about 20 MB for cubic regression factors.
MERGE_FAN_IN = 64

# Rows per slice during feature expansion, small enough for the result to fit in the CPU cache.
_SLAB_ROWS = 4_000

_PARTIAL_COLUMNS = "key bigint, slot bigint, summary binary"


def iter_slices(block: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over consecutive slices of `block`, each covering at most `_SLAB_ROWS` input rows."""
    return (
        block[:, start : start + _SLAB_ROWS]
        for start in range(0, block.shape[1], _SLAB_ROWS)
    )


@dataclass(frozen=True)
class Totals:
    """A mergeable summary that holds an array of sums."""

    values: np.ndarray

    @staticmethod
    def merge(partials: Sequence[Totals]) -> Totals:
        return Totals(sum(partial.values for partial in partials))

    def pack(self) -> np.ndarray:
        return self.values

    @staticmethod
    def unpack(values: np.ndarray) -> Totals:
        return Totals(values)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(keys, values)` chunks of up to `CHUNK_ROWS` rows. Each chunk overwrites the previous one's buffers."""
    keys = np.empty(CHUNK_ROWS, np.int64)
    values = np.empty((n_columns, CHUNK_ROWS))
    offset = 0
    for batch in batches:
        while batch.num_rows:
            n_rows = min(batch.num_rows, CHUNK_ROWS - offset)
            keys[offset : offset + n_rows] = batch["key"][:n_rows].to_numpy()
            values[:, offset : offset + n_rows] = to_numpy_block(
                batch["values"][:n_rows], n_columns
            )
            batch = batch.slice(n_rows)
            offset = offset + n_rows
            if offset == CHUNK_ROWS:
                yield keys, values
                offset = 0
    if offset:
        yield keys[:offset], values[:, :offset]


def _blocks_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Sort `values` by key in place and return one `(key, block)` pair per distinct key."""
    sort_indices = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[sort_indices], return_index=True)
    if len(distinct_keys) > 1:
        for row in values:
            row[:] = row[sort_indices]
    return zip(distinct_keys.tolist(), np.split(values, starts[1:], axis=1))


@dataclass(frozen=True)
class _PassthroughRows:
    """Null-key rows that are passed through unaggregated alongside the summaries."""

    rows: pa.Table

    @staticmethod
    def merge(partials: Sequence[_PassthroughRows]) -> _PassthroughRows:
        return _PassthroughRows(
            pa.concat_tables([partial.rows for partial in partials]).combine_chunks()
        )

    def pack(self) -> pa.Table:
        return self.rows

    @staticmethod
    def unpack(rows: pa.Table) -> _PassthroughRows:
        return _PassthroughRows(rows)


def _route_batches(
    batches: Iterable[pa.RecordBatch], passthrough: list[_PassthroughRows]
) -> Iterator[pa.RecordBatch]:
    """Yield batches without the `label` column, routing labelled rows with a null key to `passthrough`."""
    for batch in batches:
        if "label" in batch.column_names:
            if batch["key"].null_count:
                passthrough.append(
                    _PassthroughRows(
                        pa.table(batch.filter(batch["key"].is_null())).drop_columns(
                            "key"
                        )
                    )
                )
            batch = batch.drop_columns("label").filter(batch["key"].is_valid())
        yield batch


@dataclass(frozen=True)
class Summarizer(Generic[Summary]):
    """A mergeable aggregate over numeric `columns`.

    `summarize` reduces a block of values (one array row per input column, NaN for null) to an instance
    of `kind`. `kind.merge` combines a list of instances into one of the same size. `pack` and `unpack`
    convert an instance to and from plain values for serialization between tasks.

    Tasks reuse their block buffers, so a summary must not hold a view of its input block.
    """

    columns: Sequence[str]
    summarize: Callable[[np.ndarray], Summary]
    kind: type[Summary]

    def by_key(self, df: DataFrame, key: Column) -> DataFrame:
        """Return one `(key, summary)` row per value of a non-null integer key. Deserialize summaries with `decode`.

        Getting the partition count of `df` triggers any shuffle in its plan, so materialize such a DataFrame first.
        """
        return self._merged(self._partials(df, key, MERGE_FAN_IN).groupBy("key")).drop(
            "slot"
        )

    def collect(self, df: DataFrame, key: Column) -> dict[int, Summary]:
        """Collect one summary per distinct key to the driver. The key must have low, bounded cardinality."""
        return self._gathered(self._partials(df, key, 1))

    def collect_apart(
        self, df: DataFrame, key: Column, label: Column
    ) -> tuple[dict[int, Summary], list, np.ndarray]:
        """Like `collect`, but collect null-key rows unaggregated. The caller must check that their count is small.

        Returns `(summaries, labels, values)`, with the labels and value block of the null-key rows sorted by `label`.
        """
        summaries = self._gathered(self._partials(df, key, 1, label.alias("label")))
        if None not in summaries:
            return summaries, [], np.empty((len(self.columns), 0))
        values, labels = summaries.pop(None).rows.sort_by("label").columns
        return (
            summaries,
            labels.to_pylist(),
            to_numpy_block(values.combine_chunks(), len(self.columns)),
        )

    def total(self, df: DataFrame) -> Summary:
        """Aggregate all rows into a single summary."""
        return self.collect(df, lit(0)).get(0) or self.empty()

    def empty(self) -> Summary:
        return self.summarize(np.empty((len(self.columns), 0)))

    def decode(self, summary: bytes) -> Summary:
        return self.kind.unpack(pickle.loads(summary))

    def _gathered(self, partials: DataFrame) -> dict:
        encoded_by_key = defaultdict(list)
        for row in partials.toArrow().to_pylist():
            encoded_by_key[row["key"]].append(row["summary"])
        return {
            key: self._merge_encoded(key, encoded)
            for key, encoded in encoded_by_key.items()
        }

    def _merge_encoded(
        self, key: int | None, encoded: Sequence[bytes]
    ) -> Summary | _PassthroughRows:
        summary_cls = _PassthroughRows if key is None else self.kind
        return summary_cls.merge(
            [summary_cls.unpack(pickle.loads(payload)) for payload in encoded]
        )

    def _partials(
        self, df: DataFrame, key: Column, target_slots: int, *label: Column
    ) -> DataFrame:
        """Compute per-partition summaries and tree-aggregate them to about `target_slots` per key.

        The executed plan may have more partitions than `df` reports. The partition count therefore only
        sets the tree depth, and every caller must finish by merging the remaining partials for each key.
        """
        input_df = df.select(
            key.cast("long").alias("key"),
            to_double_array(self.columns).alias("values"),
            *label,
        )
        partials = input_df.mapInArrow(self._summarize_task, _PARTIAL_COLUMNS)
        n_slots = df.rdd.getNumPartitions()
        while n_slots > target_slots:
            n_slots = math.ceil(n_slots / MERGE_FAN_IN)
            bucketed = partials.withColumn("slot", floor(col("slot") / MERGE_FAN_IN))
            partials = self._merged(bucketed.groupBy("key", "slot"))
        return partials

    def _merged(self, groups: GroupedData) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            key = group["key"][0].as_py()
            return _to_partials_table(
                {key: self._merge_encoded(key, group["summary"].to_pylist())},
                group["slot"][0].as_py(),
            )

        return groups.applyInArrow(merge_group, _PARTIAL_COLUMNS)

    def _summarize_task(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        summaries, passthrough = {}, []
        for chunk in _iter_chunks(
            _route_batches(batches, passthrough), len(self.columns)
        ):
            for key, block in _blocks_by_key(*chunk):
                partial = self.summarize(block)
                summaries[key] = (
                    self.kind.merge([summaries[key], partial])
                    if key in summaries
                    else partial
                )
        if passthrough:
            summaries[None] = _PassthroughRows.merge(passthrough)
        if summaries:
            yield from _to_partials_table(
                summaries, TaskContext.get().partitionId()
            ).to_batches()


def _to_partials_table(
    summaries: dict[int | None, Summary | _PassthroughRows], slot: int
) -> pa.Table:
    encoded = [pickle.dumps(summary.pack()) for summary in summaries.values()]
    return pa.table(
        {
            "key": pa.array(list(summaries), pa.int64()),
            "slot": [slot] * len(summaries),
            "summary": encoded,
        }
    )
