"""Exact substring deduplication across a corpus using a suffix array (Lee et al., 2022).

A *window* is a substring of the minimum repeat length. A suffix array with one entry per byte would be several times
the size of the corpus, so it is built over a reduced input without missing any repeated window:

1. Discard windows whose probe occurs only once, as they cannot repeat. The remaining text forms the *excerpts*.
2. Split excerpts into phrases and rank the phrases by their bytes. Sort the suffixes of these rank sequences with
   DC3. A window within the longest common prefix (LCP) of two adjacent suffixes is a repeat.
3. Repeats begin and end inside phrases, which leaves some windows unresolved. Compare those directly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from slopewise.llm.arrays import to_list_array, map_slices, run_starts
from slopewise.llm.frames import (
    as_text,
    broadcast_if_small,
    document_key,
    estimate_id_bytes,
    build_lookup_table,
    store,
)
from slopewise.llm.minimizers import Minimizers
from slopewise.llm.sample_sort import rank_suffixes
from slopewise.llm.spans import (
    slice_by_span,
    complement_spans,
    merge_spans,
    empty_spans,
    span,
)
from slopewise.llm.suffix_array import collect_ranks_by_sequence, compute_lcp_lengths

MIN_REPEAT_BYTES = 400

# Maximum windows per tile. Longer texts are split into overlapping tiles.
TILE_WINDOWS = 1 << 20

# Suffix sort depth in phrases, twice the span of a typical window. Windows that span more remain unresolved.
DEPTH = 18

# Most unresolved windows are unique and can be ruled out in bulk. Only the rest are compared individually.
_CELL_WIDTHS = (16, 1)

# Window states from the suffix array: also in an earlier suffix, only in a later suffix, or unresolved.
_FOLLOWING, _FIRST, _OPEN = range(3)


def remove_repeated_bytes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = MIN_REPEAT_BYTES,
) -> DataFrame:
    """Remove repeated substrings, returning one `(doc_id, n_bytes, spans, kept)` row per input row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also occurs elsewhere, in
    the same text or another, so every occurrence is removed. `spans` lists the maximal removed `(start, stop)` ranges.
    `kept` holds the remaining bytes; it is binary because a range can end inside a multi-byte character.

    Null texts are treated as empty. Duplicate rows count as repeats of each other, null ids are preserved, and texts
    of any length are searched in full. Other columns are ignored, and empty input returns an empty result.
    """
    minimizers = Minimizers(min_bytes)
    text = coalesce(as_text(text_column), lit("")).cast("binary")
    texts = docs.select(
        document_key(docs, id_column, text_column).alias("key"), text.alias("text")
    )
    excerpts = store(_extract_candidate_excerpts(texts, minimizers))
    repeats = _find_repeated_windows(_build_sequences(excerpts, minimizers), minimizers)

    offset = col("offset")
    byte_spans = transform(
        "windows",
        lambda run: span(offset + run["start"], offset + run["stop"] + (min_bytes - 1)),
    )
    runs = (
        excerpts.select("key", "offset", "digest")
        .join(repeats, "digest")
        .select("key", explode(byte_spans).alias("run"))
    )
    runs_by_doc = runs.groupBy("key").agg(sort_array(collect_set("run")).alias("runs"))
    removals = broadcast_if_small(
        runs_by_doc, 64 + estimate_id_bytes("key.doc_id") + 32 * size("runs")
    )
    annotated = texts.join(removals, "key", "left").withColumn(
        "spans", coalesce(merge_spans(col("runs")), empty_spans())
    )
    parts = transform(
        complement_spans(col("spans"), length("text")),
        lambda gap: slice_by_span(col("text"), gap).cast("string"),
    )
    cleaned = array_join(parts, "").cast("binary")
    return annotated.select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        cleaned.alias("kept"),
    )


def _extract_candidate_excerpts(texts: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Return `(key, offset, text, digest)` for excerpts covering every window whose probe occurs more than once.

    Tiles with colliding hashes share their anchors, which only makes their excerpts longer.
    """
    window = minimizers.window
    tiles = (
        texts.filter(length("text") >= window)
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {window}, {TILE_WINDOWS})) AS offset",
        )
        .withColumn(
            "text", expr(f"substr(text, offset + 1, {TILE_WINDOWS + window - 1})")
        )
        .withColumn("tile", xxhash64("text"))
    )
    anchor_probes = _map_text_to_structs(
        partial(_compute_anchor_probes, minimizers), "anchor: int, probe: long"
    )
    probes = store(tiles.select("tile", anchor_probes.alias("probed"))).select(
        "tile", inline("probed")
    )
    repeated = build_lookup_table(probes, ["probe"], count("*").alias("n")).filter(
        "n > 1"
    )
    hits = (
        probes.join(repeated, "probe")
        .groupBy("tile")
        .agg(sort_array(collect_set("anchor")).alias("anchors"))
    )
    anchor_spans = transform(
        "anchors",
        lambda pos: span(greatest(pos - (minimizers.reach - 1), lit(0)), pos + window),
    )
    tile_spans = store(
        hits.select("tile", anchor_spans.alias("parts")).withColumn(
            "parts", merge_spans(col("parts"))
        )
    )
    candidate_tiles = tiles.join(
        broadcast_if_small(tile_spans, 48 + 32 * size("parts")), "tile"
    )
    return (
        candidate_tiles.withColumn("part", explode("parts"))
        .select(
            "key",
            expr("offset + part.start AS offset"),
            slice_by_span(col("text"), col("part")).alias("text"),
        )
        .filter(length("text") >= window)
        .withColumn("digest", unhex(sha2("text", 256)))
    )


def _build_sequences(excerpts: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Add a `sequence` id and phrase boundaries (`cuts`) to each excerpt.

    At most two copies of an excerpt are kept, which is enough to detect that it repeats.
    """
    counts = excerpts.groupBy("digest", "text").count()
    copies = counts.withColumn("copy", expr("explode(sequence(1, least(count, 2)))"))
    boundaries = _map_text_to_structs(
        lambda text: {"cut": minimizers.cuts(text).astype(np.int32)}, "cut: int"
    )["cut"]
    sequences = copies.withColumns(
        {"cuts": boundaries, "sequence": monotonically_increasing_id()}
    )
    return store(sequences.drop("count"))


def _find_repeated_windows(excerpts: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Return the start positions of repeated windows for each `digest`, as spans in the `windows` column."""
    phrases = excerpts.selectExpr(
        "*", "explode(sequence(0, size(cuts) - 2)) AS position"
    ).selectExpr(
        "sequence",
        "position",
        "substr(text, cuts[position] + 1, cuts[position + 1] - cuts[position]) AS phrase",
    )
    phrase_ranks = rank_suffixes(
        phrases, ["phrase"], excerpts.agg(F.sum(size("cuts") - 1)).first()[0] or 0
    )
    lcp = compute_lcp_lengths(
        store(collect_ranks_by_sequence(phrase_ranks, "symbols")), DEPTH
    ).repartition("sequence")
    lcp_by_sequence = lcp.groupBy("sequence").agg(
        collect_list(struct("position", "before", "after")).alias("shared")
    )

    fields = "state: int, start: int, stop: int, anchor: int, probe: long"
    window_runs = _map_text_to_structs(
        partial(_find_window_runs, minimizers), fields, "shared"
    )
    classified = store(
        excerpts.join(lcp_by_sequence, "sequence", "left").select(
            "sequence", window_runs.alias("stretches")
        )
    )
    unique = _unique_windows(
        classified.select("sequence", inline("stretches")), excerpts, minimizers.window
    )
    sizes = excerpts.filter("copy = 1").selectExpr(
        "sequence", "digest", f"length(text) - {minimizers.window - 1} AS n"
    )
    windows = complement_spans(coalesce("unique", empty_spans()), col("n"))
    return store(
        sizes.join(unique, "sequence", "left").select(
            "digest", windows.alias("windows")
        )
    )


def _unique_windows(
    stretches: DataFrame, excerpts: DataFrame, window: int
) -> DataFrame:
    """Return the unresolved windows that have no duplicate, as spans in the `unique` column for each `sequence`.

    A duplicate has the same probe and the same offset from its anchor, and is either unresolved or a first occurrence.
    """
    is_unresolved = col("state") == _OPEN
    probe_bounds = build_lookup_table(
        stretches.filter(is_unresolved),
        ["probe"],
        expr("min(start - anchor) AS low"),
        expr("max(stop - anchor) AS high"),
    )
    clamped_bounds = {
        "start": expr("greatest(start, anchor + low)"),
        "stop": expr("least(stop, anchor + high)"),
    }
    candidates = (
        stretches.join(probe_bounds, "probe")
        .withColumns(clamped_bounds)
        .filter("start < stop")
    )
    candidates = store(candidates.drop("probe", "low", "high"))
    unique_dfs = []
    for width in _CELL_WIDTHS:
        unique_cells = store(
            _find_unique_cells(
                _split_into_cells(excerpts.join(candidates, "sequence"), width),
                width,
                window,
            )
        )
        unique_dfs.append(unique_cells.filter(is_unresolved))
        candidates = (
            _split_into_cells(candidates, width)
            .drop("cell")
            .join(unique_cells, ["sequence", "start"], "left_anti")
        )
    sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias("unique")
    return (
        reduce(DataFrame.union, unique_dfs)
        .repartition("sequence")
        .groupBy("sequence")
        .agg(sorted_spans)
    )


def _split_into_cells(stretches: DataFrame, width: int) -> DataFrame:
    """Split window runs into cells of `width` windows, counting back from the anchor. `cell` is the start position."""
    first_cell = f"start - pmod(start - anchor - 1, {width})"
    cells = stretches.withColumn(
        "cell", expr(f"explode(sequence({first_cell}, stop - 1, {width}))")
    )
    return cells.withColumns(
        {"start": greatest("start", "cell"), "stop": least("stop", col("cell") + width)}
    )


def _find_unique_cells(cells: DataFrame, width: int, window: int) -> DataFrame:
    """Return cells where the substring common to all their windows is unique, compared by 128-bit digest."""
    substrings = cells.withColumn(
        "common", expr(f"substr(text, cell + {width}, {window - width + 1})")
    )
    groups = substrings.groupBy(xxhash64("common"), xxhash64(lit(1), "common"))
    output_columns = ("sequence", "state", "start", "stop")
    counts = groups.agg(
        count("*").alias("n"), *(F.max(name).alias(name) for name in output_columns)
    )
    return counts.filter("n = 1").select(*output_columns)


def _map_text_to_structs(
    row_func: Callable[..., dict[str, np.ndarray]], fields: str, *extra_columns: str
) -> Column:
    """Apply `row_func` to each row's `text` and `extra_columns`, zipping its equal-length arrays into structs."""

    def map_batch(rows: pa.StructArray) -> pa.Array:
        texts, *extra_arrays = rows.flatten()
        results = [row_func(*row) for row in zip(texts.to_pylist(), *extra_arrays)]
        columns = [
            np.concatenate(parts)
            for parts in zip(*(result.values() for result in results))
        ]
        counts = [len(next(iter(result.values()))) for result in results]
        return to_list_array(
            pa.StructArray.from_arrays(columns, list(results[0])), np.array(counts)
        )

    return map_slices(
        struct("text", *extra_columns),
        partial(map, map_batch),
        f"array<struct<{fields}>>",
    )


def _compute_anchor_probes(
    minimizers: Minimizers, text: bytes
) -> dict[str, np.ndarray]:
    anchors = minimizers.anchors(text)
    anchors = anchors[run_starts(anchors)]
    return {"anchor": anchors, "probe": minimizers.probes(text, anchors)}


def _find_window_runs(
    minimizers: Minimizers, text: bytes, shared: pa.ListScalar
) -> dict[str, np.ndarray]:
    """Return runs of windows with the same anchor and state, excluding those covered by an earlier suffix."""
    anchors = minimizers.anchors(text)
    boundaries = minimizers.cuts(text)
    states = np.full(len(anchors), _OPEN, np.int32)
    if shared.is_valid:
        positions, before, after = (
            field.to_numpy() for field in shared.values.flatten()
        )
        window_ends = np.arange(len(anchors)) + minimizers.window
        for state, lcp_lengths in ((_FIRST, after), (_FOLLOWING, before)):
            match_ends = np.zeros(len(boundaries) - 1, np.int64)
            np.maximum.at(match_ends, positions, boundaries[positions + lcp_lengths])
            states[
                window_ends
                <= np.repeat(match_ends, np.diff(boundaries))[: len(anchors)]
            ] = state
    starts = np.flatnonzero(run_starts(anchors, states)).astype(np.int32)
    stops = np.append(starts[1:], np.int32(len(anchors)))
    starts, stops = (bounds[states[starts] != _FOLLOWING] for bounds in (starts, stops))
    probes = minimizers.probes(text, anchors[starts])
    return {
        "state": states[starts],
        "start": starts,
        "stop": stops,
        "anchor": anchors[starts],
        "probe": probes,
    }
