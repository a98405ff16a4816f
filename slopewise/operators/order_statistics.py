"""Exact order statistics of a few ungrouped columns, for fits that need them as constants.

`exact_quantiles` supports any number of groups and keeps its state in tables. With a fixed number of columns, the
counts fit in a mergeable summary, which needs a third as many Spark jobs. Values are bucketed into histogram cells by
the longest bit prefix that keeps the number of cells bounded, and each subsequent pass refines only the cells that
contain a target rank. Columns whose target values are resolved are not read again. Overlapping row sets share the same
passes: each disjoint subset is counted once, and each row set merges the counts of its subsets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slopewise.operators.summaries import Summarizer

# Maximum histogram cells per column. Must be several times the number of target ranks.
MAX_CELLS = 8_192

# Subsets share the cell budget, but each gets enough to split every pending cell into this many subcells.
_MIN_SUBDIVISIONS = 32

_MAGNITUDE_MASK = np.int64(2**63 - 1)

# (number of low bits dropped, sorted cell ids, count per cell)
_CellCounts = tuple[int, np.ndarray, np.ndarray]


class RowSets(NamedTuple):
    """Row sets, each defined by a list of subset ids. The SQL expression `piece` maps a row to its subset id."""

    piece: str
    members: Sequence[Sequence[int]]


ALL_ROWS = RowSets("0", [[0]])


class _RankSearch(NamedTuple):
    """Search state: the cell containing each target value (with `shift` low bits dropped) and its rank in that cell."""

    shift: int
    cells: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(ranks: np.ndarray, histogram: _CellCounts) -> _RankSearch:
        shift, cells, counts = histogram
        starts = np.cumsum(counts) - counts
        cell_indices = starts.searchsorted(ranks, "right") - 1
        return _RankSearch(shift, cells[cell_indices], ranks - starts[cell_indices])

    def narrowed(self, histogram: _CellCounts) -> _RankSearch:
        """Refine the search using a finer histogram, which may also cover cells outside this search."""
        shift, cells, counts = histogram
        if shift >= self.shift:
            return self
        first_subcells = (cells >> (self.shift - shift)).searchsorted(self.cells)
        return _RankSearch.of(
            (np.cumsum(counts) - counts)[first_subcells] + self.places, histogram
        )


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], np.ndarray],
    row_sets: RowSets = ALL_ROWS,
) -> list[tuple[int, np.ndarray]]:
    """Return each column's count `n` of finite values and the values at the zero-based ranks `get_ranks(n)`.

    With multiple `row_sets`, results are ordered by row set, then by column.
    """
    sizes, searches = [], []
    for histograms in _count_cells_by_set(df, columns, [None] * len(columns), row_sets):
        column_sizes = [int(counts.sum()) for _, _, counts in histograms]
        target_ranks = [
            np.asarray(get_ranks(n) if n else [], np.int64) for n in column_sizes
        ]
        sizes += column_sizes
        searches.append(list(map(_RankSearch.of, target_ranks, histograms)))
    while pending := [
        index
        for index in range(len(columns))
        if any(set_searches[index].shift for set_searches in searches)
    ]:
        pending_cols = [columns[index] for index in pending]
        pending_cells = [
            _get_pending_cells([set_searches[index] for set_searches in searches])
            for index in pending
        ]
        for set_searches, histograms in zip(
            searches, _count_cells_by_set(df, pending_cols, pending_cells, row_sets)
        ):
            for index, histogram in zip(pending, histograms):
                set_searches[index] = set_searches[index].narrowed(histogram)
    values = (
        _flip_negatives(search.cells).view(np.float64)
        for set_searches in searches
        for search in set_searches
    )
    return list(zip(sizes, values))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    row_sets: RowSets = ALL_ROWS,
) -> list[list[float]]:
    """Return quantiles per row set and column, linearly interpolated at p * (n - 1); empty if no value is finite."""

    def get_ranks(n: int) -> np.ndarray:
        return np.concatenate(
            [
                round_fn(np.multiply(probabilities, n - 1))
                for round_fn in (np.floor, np.ceil)
            ]
        )

    def interpolate(n: int, values: np.ndarray) -> list[float]:
        lower, upper = np.split(values, 2)
        return (
            lower + np.multiply(probabilities, n - 1) % 1 * (upper - lower)
        ).tolist()

    return [
        interpolate(n, values) if n else []
        for n, values in order_statistics(df, columns, get_ranks, row_sets)
    ]


def _get_pending_cells(searches: Sequence[_RankSearch]) -> tuple[int, np.ndarray]:
    """Return the coarsest shift and, at that resolution, the cells needed by a column's unresolved searches."""
    shift = max(search.shift for search in searches)
    return shift, np.unique(
        np.concatenate(
            [
                search.cells >> (shift - search.shift)
                for search in searches
                if search.shift
            ]
        )
    )


def _count_cells_by_set(
    df: DataFrame,
    columns: Sequence[str],
    chosen: Sequence[tuple[int, np.ndarray] | None],
    row_sets: RowSets,
) -> Iterator[list[_CellCounts]]:
    """Yield each row set's column histograms, restricted to the `chosen` cells and computed in a single pass."""
    cell_budget = MAX_CELLS // max(len(set().union(*row_sets.members)), 1)
    min_cells = _MIN_SUBDIVISIONS * max(
        (len(cell_filter[1]) for cell_filter in chosen if cell_filter), default=1
    )
    summarizer = Summarizer(
        columns,
        partial(_build_histograms, chosen, min(max(cell_budget, min_cells), MAX_CELLS)),
        _Histograms,
    )
    by_subset = summarizer.collect(df, expr(row_sets.piece))
    for subsets in row_sets.members:
        yield _Histograms.merge(
            [by_subset[subset] for subset in subsets if subset in by_subset]
            or [summarizer.empty()]
        ).columns


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The mapping is its own inverse."""
    return np.where(bits < 0, bits ^ _MAGNITUDE_MASK, bits)


def _merge_cell_counts(
    shift: int, cells: np.ndarray, counts: np.ndarray, max_cells: int
) -> _CellCounts:
    """Sum the counts per cell after dropping the fewest additional low bits needed to stay within `max_cells`."""
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    extra_shift = bisect_left(
        range(64),
        True,
        key=lambda bits: np.count_nonzero(np.diff(cells >> bits)) < max_cells,
    )
    merged_cells, starts = np.unique(cells >> extra_shift, return_index=True)
    return shift + extra_shift, merged_cells, np.add.reduceat(counts[order], starts)


@dataclass(frozen=True)
class _Histograms:
    columns: list[_CellCounts]
    max_cells: int

    @staticmethod
    def merge(parts: Sequence[_Histograms]) -> _Histograms:
        merged, max_cells = [], parts[0].max_cells
        for column in zip(*(part.columns for part in parts)):
            shift = max(part_shift for part_shift, _, _ in column)
            cells = np.concatenate(
                [cells >> (shift - part_shift) for part_shift, cells, _ in column]
            )
            merged.append(
                _merge_cell_counts(
                    shift,
                    cells,
                    np.concatenate([counts for _, _, counts in column]),
                    max_cells,
                )
            )
        return _Histograms(merged, max_cells)

    def pack(self) -> tuple[list[_CellCounts], int]:
        return self.columns, self.max_cells

    @staticmethod
    def unpack(packed: tuple[list[_CellCounts], int]) -> _Histograms:
        return _Histograms(*packed)


def _build_histograms(
    chosen: Sequence[tuple[int, np.ndarray] | None], max_cells: int, block: np.ndarray
) -> _Histograms:
    histograms = []
    for cell_filter, values in zip(chosen, block):
        keys = _flip_negatives(values[np.isfinite(values)].view(np.int64))
        if cell_filter:
            keys = keys[np.isin(keys >> cell_filter[0], cell_filter[1])]
        histograms.append(
            _merge_cell_counts(0, *np.unique(keys, return_counts=True), max_cells)
        )
    return _Histograms(histograms, max_cells)
