"""Rank suffixes by sample sort, for orderings with no sort key for `orderBy` and where a third of the rows may tie.

*Splitters* are chosen from a sample. Rows between two splitters form an even-numbered *range*, which one task ranks.
Rows equal to a splitter form the odd-numbered range in between; they need no sorting and are spread across all tasks.
A frequent value almost certainly becomes a splitter, so it does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from slopewise.llm.arrays import run_starts
from slopewise.llm.frames import get_shuffle_partitions

# A global rank is the range id shifted left by this many bits, plus the rank within that range.
PLACE_BITS = 32

# Target number of rows per range, subject to the cap on the number of splitters.
RANGE_ROWS = 200_000
MAX_SPLITTERS = 1 << 16

_DRAWS_PER_SPLITTER = 16
_FEWEST_RANGE_ROWS = 64

# Returns the zero-based dense rank of each row in a table. Tied rows get the same rank.
ArgsortFn = Callable[[pa.Table], np.ndarray]


def column_order(rows: pa.Table) -> np.ndarray:
    """Dense-rank rows lexicographically by all columns. This is the default `ArgsortFn`."""
    sort_indices = pc.sort_indices(
        rows, [(name, "ascending") for name in rows.column_names]
    )
    is_new_key = np.zeros(rows.num_rows, bool)
    ranks = np.empty(rows.num_rows, np.int64)
    for column in rows.take(sort_indices).columns:
        is_new_key[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    ranks[sort_indices.to_numpy()] = np.cumsum(is_new_key)
    return ranks


def rank_suffixes(
    suffixes: DataFrame, keys: Sequence[str], size: int, order: ArgsortFn = column_order
) -> DataFrame:
    """Rank about `size` rows by `keys` and return `(sequence, position, rank)`. Ranks ascend but may have gaps.

    `suffixes` is scanned twice, so it should come directly from a materialized DataFrame.
    """
    splitters = _sample_splitters(suffixes, keys, size, order)
    assign_ranges = partial(
        _assign_ranges, suffixes.sparkSession.sparkContext.broadcast(splitters), order
    )
    with_ranges = suffixes.mapInArrow(
        assign_ranges, suffixes.withColumn("range", lit(0).cast("long")).schema
    )
    task_key = expr(
        f"if(range % 2 = 0, range DIV 2, pmod(hash(sequence, position), {splitters.num_rows + 1}))"
    )
    groups = with_ranges.withColumn("task", task_key).groupBy("task")
    return groups.applyInArrow(
        lambda rows: _rank_range(keys, order, rows),
        "sequence long, position int, rank long",
    )


def _sample_splitters(
    suffixes: DataFrame, keys: Sequence[str], size: int, order: ArgsortFn
) -> pa.Table:
    """Sample distinct splitters in ascending order. Using several per shuffle partition keeps partitions balanced."""
    target_splitters = max(
        size // RANGE_ROWS,
        min(4 * get_shuffle_partitions(suffixes), size // _FEWEST_RANGE_ROWS),
        1,
    )
    stride = max(
        size // (min(target_splitters, MAX_SPLITTERS) * _DRAWS_PER_SPLITTER), 1
    )
    sample = (
        suffixes.filter(pmod(xxhash64("sequence", "position"), stride) == 0)
        .select(*keys)
        .toArrow()
    )
    ranks = order(sample)
    splitter_indices = np.argsort(ranks)[_DRAWS_PER_SPLITTER::_DRAWS_PER_SPLITTER]
    return sample.take(splitter_indices[run_starts(ranks[splitter_indices])])


def _assign_ranges(
    shared: Broadcast[pa.Table], order: ArgsortFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `range` column by ranking each batch with the splitters and counting the splitters before each row."""
    splitters = shared.value
    for batch in batches:
        rows = pa.table(
            batch.select(splitters.column_names).columns, schema=splitters.schema
        )
        ranks = order(pa.concat_tables([splitters, rows]))
        splitter_ranks, row_ranks = np.split(ranks, [splitters.num_rows])
        range_by_rank = 2 * np.cumsum(np.bincount(splitter_ranks, minlength=len(ranks)))
        range_by_rank[splitter_ranks] = 2 * np.arange(splitters.num_rows) + 1
        yield batch.append_column("range", pa.array(range_by_rank[row_ranks]))


def _rank_range(keys: Sequence[str], order: ArgsortFn, rows: pa.Table) -> pa.Table:
    """Compute global ranks for one even range and any odd-range rows assigned to the same task."""
    range_ids = rows["range"].to_numpy()
    ranks = range_ids << PLACE_BITS
    is_even_range = range_ids % 2 == 0
    ranks[is_even_range] += order(rows.select(keys).filter(is_even_range))
    return pa.table(
        {"sequence": rows["sequence"], "position": rows["position"], "rank": ranks}
    )
