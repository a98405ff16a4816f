"""Generalized suffix array construction using the DC3 difference-cover algorithm, with every sort distributed.

See Kärkkäinen, Sanders and Burkhardt (2006), and Kulla and Sanders (2007) for the distributed version. Positions not
divisible by three form the *sample*. Any two suffixes both reach sampled positions at a common offset of at most two,
so once the sampled suffixes are ranked, any pair can be compared using two symbols and a rank.

A *sequences* DataFrame has a unique `sequence` id and a `symbols` array. Ids and symbols are non-negative integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, size, sort_array, struct

from slopewise.llm.frames import store
from slopewise.llm.sample_sort import PLACE_BITS, column_order, rank_suffixes

# Padding for positions past the end of a sequence.
_END_SENTINEL = -1

_TRIPLE_COLUMNS = ("symbol_0", "symbol_1", "symbol_2")
_MERGE_KEYS = ("residue", "symbol_0", "symbol_1", "rank_0", "rank_1", "rank_2")


def collect_ranks_by_sequence(ranks: DataFrame, output_column: str) -> DataFrame:
    """Aggregate `(sequence, position, rank)` rows into one array of ranks per sequence, ordered by position."""
    ordered_ranks = sort_array(collect_list(struct("position", "rank")))["rank"]
    # A sequence's rows are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    return (
        ranks.repartition("sequence")
        .groupBy("sequence")
        .agg(ordered_ranks.alias(output_column))
    )


def compute_suffix_ranks(sequences: DataFrame, depth: int) -> DataFrame:
    """Return `(sequence, position, rank)` for each suffix of the materialized `sequences`. Ranks are unique.

    Suffixes that differ within their first `depth` symbols are ranked lexicographically. The order of the others is
    unspecified, which limits the recursion to a few levels regardless of repeat length.
    """
    n_suffixes = sequences.agg(F.sum(size("symbols"))).first()[0] or 0
    return _rank_level(sequences, depth, n_suffixes)


def compute_lcp_lengths(sequences: DataFrame, depth: int) -> DataFrame:
    """Compute each suffix's longest common prefix (LCP) length with its predecessor and successor, capped at `depth`.

    Returns `(sequence, position, before, after)` rows, omitting suffixes with no common prefix. A suffix on the
    boundary of two ranges is compared in both and may have one row per side, with zero for the other side.
    """
    ranked = sequences.join(
        collect_ranks_by_sequence(compute_suffix_ranks(sequences, depth), "ranks"),
        "sequence",
    )
    suffixes = store(ranked).select(
        "sequence", "symbols", posexplode("ranks").alias("position", "rank")
    )
    range_id = f"shiftright(rank, {PLACE_BITS})"
    # Ranks are unique, so an odd-numbered range holds a single suffix. Replicate it to both adjacent ranges.
    ranges = f"explode(if({range_id} % 2 = 0, array({range_id}), array({range_id} - 1, {range_id} + 1))) AS range"
    prefix = f"slice(symbols, position + 1, {depth}) AS prefix"
    groups = suffixes.selectExpr(
        "sequence", "position", "rank", prefix, ranges
    ).groupBy("range")
    return groups.applyInArrow(
        _compute_adjacent_lcp, "sequence long, position int, before long, after long"
    )


def _rank_level(sequences: DataFrame, depth: int, n_suffixes: int) -> DataFrame:
    suffixes = _explode_suffixes(sequences).select(
        "sequence", "position", *_TRIPLE_COLUMNS
    )
    if depth <= len(_TRIPLE_COLUMNS):
        return rank_suffixes(
            suffixes, [*_TRIPLE_COLUMNS, "sequence", "position"], n_suffixes
        )

    # Rank the sampled triples. The ranks for each residue form a reduced sequence one third as long.
    triple_ranks = rank_suffixes(
        suffixes.filter("position % 3 != 0"), _TRIPLE_COLUMNS, 2 * n_suffixes // 3
    )
    reduced = triple_ranks.selectExpr(
        "2 * sequence + position % 3 - 1 AS sequence",
        "position DIV 3 AS position",
        "rank",
    )

    # Suffixes of the reduced sequences sort in the same order as the sampled suffixes.
    reduced_ranks = _rank_level(
        store(collect_ranks_by_sequence(reduced, "symbols")),
        math.ceil(depth / 3),
        2 * n_suffixes // 3,
    )
    sampled = reduced_ranks.selectExpr(
        "3 * position + sequence % 2 + 1 AS position",
        "sequence DIV 2 AS sequence",
        "rank",
    )
    ranked = store(
        sequences.join(collect_ranks_by_sequence(sampled, "ranks"), "sequence", "left")
    )

    # Positions past the end get a negative rank unique to the sequence, which breaks ties between equal suffixes.
    indices = (
        f"position + {step} - (position + {step}) DIV 3 - 1" for step in range(3)
    )
    ranks = (
        f"coalesce(get(ranks, int({index})), -1 - sequence) AS rank_{step}"
        for step, index in enumerate(indices)
    )
    keyed = _explode_suffixes(ranked).selectExpr(
        "sequence", "position", "position % 3 AS residue", *_TRIPLE_COLUMNS[:2], *ranks
    )
    return rank_suffixes(keyed, _MERGE_KEYS, n_suffixes, merge_order)


def _explode_suffixes(sequences: DataFrame) -> DataFrame:
    exploded = sequences.select(
        "*", posexplode("symbols").alias("position", _TRIPLE_COLUMNS[0])
    )
    next_symbols = (
        f"coalesce(get(symbols, position + {step}), {_END_SENTINEL}) AS {_TRIPLE_COLUMNS[step]}"
        for step in (1, 2)
    )
    return exploded.selectExpr("*", *next_symbols)


def merge_order(suffixes: pa.Table) -> np.ndarray:
    """Return the merged sort order, placing each unsampled suffix after the largest sampled suffix smaller than it.

    An unsampled suffix and a residue-1 suffix both reach sampled positions at offset 1; residue 2 needs offset 2.
    """
    residue, symbol_0, symbol_1, rank_0, rank_1, rank_2 = (
        suffixes[name].to_numpy() for name in _MERGE_KEYS
    )
    is_unsampled = residue == 0
    sample_rank = np.where(is_unsampled, -1, rank_0)
    predecessor_rank = np.full(len(residue), -1)
    for sample_residue, keys in (
        (1, (rank_1, symbol_0)),
        (2, (rank_2, symbol_1, symbol_0)),
    ):
        rows = np.flatnonzero(is_unsampled | (residue == sample_residue))
        rows = rows[np.lexsort([key[rows] for key in keys])]
        predecessor_rank[rows] = np.maximum(
            predecessor_rank[rows], np.maximum.accumulate(sample_rank[rows])
        )
    merge_rank = np.where(is_unsampled, predecessor_rank, sample_rank)
    return column_order(
        pa.table(
            {
                "place": merge_rank,
                "remaining": is_unsampled,
                "symbol": symbol_0,
                "next": rank_1,
            }
        )
    )


def _compute_adjacent_lcp(suffixes: pa.Table) -> pa.Table:
    suffixes = suffixes.sort_by("rank")
    lengths = pc.list_value_length(suffixes["prefix"]).to_numpy()
    is_valid = np.arange(lengths.max()) < lengths[:, None]
    prefixes = np.full(is_valid.shape, _END_SENTINEL)
    prefixes[is_valid] = pc.list_flatten(suffixes["prefix"]).to_numpy()
    lcp_lengths = np.logical_and.accumulate(
        (prefixes[1:] == prefixes[:-1]) & is_valid[1:], axis=1
    ).sum(axis=1)
    before = np.append(0, lcp_lengths)
    after = np.append(lcp_lengths, 0)
    columns = {
        "sequence": suffixes["sequence"],
        "position": suffixes["position"],
        "before": before,
        "after": after,
    }
    return pa.table(columns).filter(before + after > 0)
