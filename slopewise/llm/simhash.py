"""Near-duplicate detection using SimHash fingerprints, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. At a Hamming distance of at most three, either one segment matches
exactly and another differs in at most one bit, or each differs in exactly one. Each fingerprint gets about fifty
blocking keys covering both cases, and only fingerprints that share a key are compared.

Fingerprints are deduplicated before key generation. Skewed keys are split into tiles of bounded size, and each task
emits a spanning forest of the edges it finds rather than every matching pair.

All joins are sort-merge joins. Spark estimates the size of the key table from the much smaller fingerprint table, so
without the hints it would collect all keys on the driver for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    xxhash64,
)

from slopewise.llm import golay
from slopewise.llm.arrays import map_slices, counts_to_offsets, ranges, iter_slices
from slopewise.llm.components import connected_components, union_edges
from slopewise.llm.frames import (
    as_text,
    document_key,
    to_keyed_rows,
    build_lookup_table,
    get_shuffle_partitions,
)
from slopewise.llm.words import TokenizedTexts
from slopewise.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Fingerprints sharing a key are hashed into buckets of about this size. A tile compares one pair of buckets.
PART_SIZE = 256

_SHINGLE_SEED = 42
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Key bits at and above this offset identify the segments used to build the key.
_CASE_SHIFT = 3 * golay.INDEX_BITS


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in the XXH64 of over half of the shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. A text shorter than
    `shingle_words` words forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return map_slices(
        text, partial(map, partial(_compute_fingerprints, shingle_words)), "long"
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one `(doc_id, fingerprint, component_id)` row per input row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null and empty texts are matched like any others. Rows with null ids
    connect other rows but never supply the component id, so it is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns an empty result.
    """
    members = _members(docs, id_column, text_column, shingle_words, max_distance)
    component_ids = build_lookup_table(
        members, ["root"], F.min("key.doc_id").alias("component_id")
    )
    return members.join(component_ids.hint("merge"), "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns regardless of their names.

    The smallest id is kept, with nulls last and ties broken by text hash. Duplicate rows are reduced to one.
    """
    members = _members(docs, id_column, text_column, shingle_words, max_distance)
    canonical = members.groupBy("root").agg(
        expr("min_by(key, struct(isnull(key.doc_id), key)) AS key")
    )
    rows = to_keyed_rows(docs, id_column, text_column).join(
        canonical.select("key").hint("merge"), "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `(fingerprint, root)` for each non-root `fingerprint`, where `root` is the minimum of its component."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {MAX_DISTANCE} bits.")
    # Repartition explicitly: Spark would size partitions without accounting for the 50x fan-out into keys.
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    distinct = distinct.repartition(
        get_shuffle_partitions(distinct), xxhash64("fingerprint")
    )
    keyed = distinct.mapInArrow(_deal_keys, "key long, fingerprint long")
    shared_keys = build_lookup_table(keyed, ["key"], count("*").alias("size")).filter(
        "size > 1"
    )
    tiles = (
        keyed.join(shared_keys.hint("merge"), "key")
        .withColumn("parts", ceil(col("size") / PART_SIZE))
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .groupBy("key", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("fingerprint").alias("tile"))
    )
    edges = tiles.select("tile").mapInArrow(
        partial(_verify_tiles, max_distance), "node long, other long"
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _members(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root`, the smallest fingerprint in its component."""
    key = document_key(docs, id_column, text_column)
    simhash = fingerprint(as_text(text_column), shingle_words)
    hashed = materialize(docs.select(key.alias("key"), simhash.alias("fingerprint")))
    clustered = hashed.join(
        cluster_fingerprints(hashed, max_distance).hint("merge"), "fingerprint", "left"
    )
    return clustered.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    nonempty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - widths + 1
    starts = ranges(words.first[nonempty_rows], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
        np.uint64,
        len(starts),
    )
    result = np.zeros(len(texts), np.uint64)
    offsets = counts_to_offsets(shingle_counts)[:-1]
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
        result[nonempty_rows[2 * bit_counts > shingle_counts]] |= np.uint64(1 << bit)
    return pa.array(result.view(np.int64))


def segment_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row of blocking keys per fingerprint. Negative entries are padding."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    fuzzy_keys = [golay.fuzzy_keys(segment) for segment in segments]
    one_exact = [
        (case << _CASE_SHIFT)
        | (segments[exact_idx][:, None] << golay.INDEX_BITS)
        | fuzzy_keys[fuzzy_idx]
        for case, (exact_idx, fuzzy_idx) in enumerate(
            permutations(range(len(_SEGMENTS)), 2), start=1
        )
    ]
    all_fuzzy = fuzzy_keys[0]
    for keys in fuzzy_keys[1:]:
        all_fuzzy = (
            (all_fuzzy[:, :, None] << golay.INDEX_BITS) | keys[:, None, :]
        ).reshape(len(fingerprints), -1)
    return np.hstack([all_fuzzy, *one_exact])


def _deal_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys = segment_keys(fingerprints)
        is_valid = keys >= 0
        yield pa.record_batch(
            {
                "key": keys[is_valid],
                "fingerprint": np.repeat(fingerprints, is_valid.sum(axis=1)),
            }
        )


def _verify_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile, vectorized across tiles, and yield a spanning forest of the matches."""
    for tiles in (chunk for batch in batches for chunk in iter_slices(batch["tile"])):
        members = tiles.flatten().to_numpy()
        sizes = tiles.value_lengths().to_numpy()
        values, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(values))
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(members))
        for gap in range(1, sizes.max()):
            left = left[left + gap < tile_ends[left]]
            matches = left[
                np.bitwise_count((members[left] ^ members[left + gap]).view(np.uint64))
                <= max_distance
            ]
            union_edges(roots, nodes[matches], nodes[matches + gap])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch(
            {"node": values[non_roots], "other": values[roots[non_roots]]}
        )
