"""Task-level kernels for `substrings`, each processing one shard of documents or one bucket of anchors.

A word's *place* is a 64-bit address with its row index in the upper 32 bits and its position in the lower 32 bits.
Shard rows are sorted, so places are stable across reads. An *anchor* is the hash of a block-length word n-gram, with
its bucket in the upper 32 bits. Blocks are stored as matrices whose leading rows are the anchor, document id, shard
and place. Matches are stored as matrices with one row per field in `_MATCH_FIELDS`.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from slopewise.llm.arrays import to_list_array, ranges, rolling_hashes, run_starts
from slopewise.llm.packets import BLOCK_BITS, PROBE_BITS, BucketRouting
from slopewise.llm.words import TokenizedTexts

LOWER_HALF = (1 << 32) - 1

# NOT NULL avoids recomputation: a join would otherwise push a null filter into one of two consumers, preventing reuse.
REPLIES = "shard long NOT NULL, source_shard long NOT NULL, source_place long NOT NULL"
SOURCES = "source_shard long, first_block long, last_block long, source_id long, excerpt string"
MATCHES = "shard long, digest binary, places array<long>, length long, source_id long, source_start long"
REMOVALS = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>"
)

_MATCH_FIELDS = ("place", "length", "source_id", "source_start")
# Probes omit the low bits of their anchor, at the cost of a few false-positive replies.
_UNSENT_BITS = BLOCK_BITS - PROBE_BITS


def pack_texts(texts: pa.Array) -> pa.Array:
    """Compress texts for shard storage. Zstandard output is just over half the size of Spark's shuffle codec's."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [text and compress(text) for text in texts.cast(pa.large_binary()).to_pylist()],
        pa.binary(),
    )


class _Shard:
    """A shard's sorted rows and tokenized texts. `excerpts` from other shards are addressed as additional rows."""

    def __init__(self, rows: pa.Table, *excerpts: pa.Array) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [
            compressed and decompress(compressed)
            for compressed in self.rows["text"].to_pylist()
        ]
        self.texts = pa.array(texts, pa.binary()).view(pa.string())
        self.number = rows["shard"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.words = TokenizedTexts(pa.concat_arrays([self.texts, *excerpts]))

    def word_at(self, places: np.ndarray) -> np.ndarray:
        return self.words.first[places >> 32] + (places & LOWER_HALF)

    def room(
        self, places: np.ndarray, before: int | np.ndarray, after: int | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Clamp the word counts `before` and `after` each place to its text's bounds. `after` includes the place."""
        positions = places & LOWER_HALF
        return np.minimum(positions, before), np.minimum(
            self.words.counts[places >> 32] - positions, after
        )

    def covered(self, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given spans."""
        starts = self.word_at(places)
        size = len(self.words) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )[:-1]
            > 0
        )


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor-based substring matching. Blocks are half a `window` long, so every window contains a full block."""

    window: int
    routing: BucketRouting

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend beyond a block it contains."""
        return self.window - self.block

    def publish(self, rows: pa.Table) -> pa.Table:
        """Build packets with the shard's earliest block per anchor and its distinct unaligned anchors as probes."""
        shard = _Shard(rows)
        places = self._probed(shard)
        anchors = self._anchors(shard)[shard.word_at(places)]
        is_aligned = self._aligned(places)
        blocks = _first_block_per_anchor(
            np.vstack([anchors[is_aligned], _build_origins(shard, places[is_aligned])])
        )
        probes = np.sort(anchors[~is_aligned] >> _UNSENT_BITS)
        return self.routing.send(
            shard.number, probes[run_starts(probes)], blocks[[0, 1, 3]]
        )

    def answer_probes(self, packets: pa.Table) -> pa.Table:
        """For each shard, return the earliest blocks in other shards that match one of its anchor prefixes."""
        probes, blocks = self.routing.receive(packets)
        query_prefixes, query_shards = np.hstack(
            [probes, [blocks[0] >> _UNSENT_BITS, blocks[2]]]
        )
        index = _first_block_per_anchor(blocks)
        index_prefixes = index[0] >> _UNSENT_BITS
        starts = index_prefixes.searchsorted(query_prefixes)
        counts = index_prefixes.searchsorted(query_prefixes, "right") - starts
        sources = index.take(ranges(starts, counts), axis=1)
        query_shards = np.repeat(query_shards, counts)
        return pa.table([query_shards, *sources[2:]], names=_names(REPLIES)).filter(
            query_shards != sources[2]
        )

    def sources(self, rows: pa.Table, requests: pa.Table) -> pa.Table:
        """Return an excerpt for each requested block range, including a margin on both sides."""
        shard = _Shard(rows)
        first = requests["first_block"].to_numpy()
        last = requests["last_block"].to_numpy()
        starts, (before, after) = shard.word_at(first), shard.room(
            first, self.margin, last - first + self.window
        )
        excerpts = pa.array(
            shard.words.phrases(starts - before, starts + after), pa.binary()
        ).view(pa.string())
        return pa.table(
            [
                requests["source_shard"],
                first,
                last,
                shard.doc_ids[first >> 32],
                excerpts,
            ],
            _names(SOURCES),
        )

    def find_matches(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Return the repeats extended from anchor hits and the unresolved windows around them, with all their `places`.

        A row with a `digest` is a window that occurs in no earlier document of this shard. It references itself as its
        source and is a repeat only if another shard has an earlier occurrence. All other rows are already resolved, so
        a window shared by many documents reaches the resolving task only once per shard.
        """
        shard = _Shard(rows, *sources["excerpt"].cast(pa.string()).chunks)
        hits = self._hits(shard, sources)
        repeats = self._extend(shard, hits)
        windows, digests = self._open_windows(shard, hits[0], repeats)
        is_first = windows[2] == shard.doc_ids[windows[0] >> 32]
        resolved = _merge_matches(np.hstack([repeats, windows[:, ~is_first]]))
        digests = pa.concat_arrays(
            [pa.nulls(resolved.shape[1], pa.binary()), digests.filter(is_first)]
        )
        matches = pa.table(
            [*np.hstack([resolved, windows[:, is_first]]), digests],
            [*_MATCH_FIELDS, "digest"],
        )
        grouped = matches.group_by(
            matches.column_names[1:], use_threads=False
        ).aggregate([("place", "list")])
        grouped = grouped.append_column(
            "shard", pa.array(np.full(grouped.num_rows, shard.number))
        )
        return grouped.rename_columns({"place_list": "places"}).select(_names(MATCHES))

    def _hits(self, shard: _Shard, sources: pa.Table) -> np.ndarray:
        """Return hits on each anchor's earliest block as (place, block's local place, source id, source start).

        A probe only matches a block in an earlier document. An aligned block also matches an earlier block in its
        own document, because its context may differ from that block's and be a first occurrence.
        """
        anchors = self._anchors(shard)
        places = self._probed(shard)
        local = places[self._aligned(places)]
        blocks = np.hstack(
            [
                np.vstack([_build_origins(shard, local), local]),
                self._received_blocks(shard, sources),
            ]
        )
        index = _first_block_per_anchor(
            np.vstack([anchors[shard.word_at(blocks[-1])], blocks])
        )
        hit_indices, (_, source_ids, _, source_places, block_places) = _look_up(
            anchors[shard.word_at(places)], index
        )
        places = places[hit_indices]
        is_valid = (source_ids < shard.doc_ids[places >> 32]) | (
            self._aligned(places) & (block_places != places)
        )
        return np.stack([places, block_places, source_ids, source_places & LOWER_HALF])[
            :, is_valid
        ]

    def _received_blocks(self, shard: _Shard, sources: pa.Table) -> np.ndarray:
        """Return the origin and local place of each block in the received excerpts."""
        origins = [
            sources[name].to_numpy()
            for name in ("source_id", "source_shard", "first_block")
        ]
        counts = (sources["last_block"].to_numpy() - origins[2]) // self.block + 1
        places = (shard.rows.num_rows + np.arange(len(counts))) << 32 | np.minimum(
            origins[2] & LOWER_HALF, self.margin
        )
        blocks = np.repeat([*origins, places], counts, axis=1)
        blocks[2:] += self.block * ranges(np.zeros_like(counts), counts)
        return blocks

    def _extend(self, shard: _Shard, hits: np.ndarray) -> np.ndarray:
        """Find repeats of earlier documents by extending hits up to a margin each way, so consecutive hits merge."""
        places, block_places, source_ids, source_starts = hits[
            :, hits[2] < shard.doc_ids[hits[0] >> 32]
        ]
        before, after = shard.room(
            block_places, *shard.room(places, self.margin, self.window)
        )
        codes = shard.words.codes()
        left = shard.word_at(places)
        right = shard.word_at(block_places)
        before = _match_lengths(codes, left - 1, right - 1, before, -1)
        after = _match_lengths(codes, left, right, after, 1)
        extended = np.stack(
            [places - before, before + after, source_ids, source_starts - before]
        )
        return _merge_matches(extended[:, before + after >= self.window])

    def _open_windows(
        self, shard: _Shard, hit_places: np.ndarray, repeats: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return unresolved windows around hits, matched to their first occurrence in the shard, and their digests."""
        before, after = shard.room(hit_places, self.margin, self.window)
        is_candidate = shard.covered(
            hit_places - before, before + after - self.window + 1
        )
        starts = np.flatnonzero(
            is_candidate & ~shard.covered(repeats[0], repeats[1] - self.window + 1)
        )
        row_indices = shard.words.first.searchsorted(starts, "right") - 1
        doc_ids = shard.doc_ids[row_indices]
        positions = starts - shard.words.first[row_indices]
        phrases = pa.array(
            shard.words.phrases(starts, starts + self.window), pa.large_binary()
        ).dictionary_encode()
        phrase_ids = phrases.indices.to_numpy()
        first = np.unique(phrase_ids, return_index=True)[1][phrase_ids]
        digests = pa.array(
            [
                hashlib.sha256(text).digest()[:16]
                for text in phrases.dictionary.to_pylist()
            ],
            pa.binary(),
        )
        windows = [
            row_indices << 32 | positions,
            np.full(len(starts), self.window),
            doc_ids[first],
            positions[first],
        ]
        return np.stack(windows), digests.take(phrase_ids)

    def _anchors(self, shard: _Shard) -> np.ndarray:
        """Compute the anchor starting at each word."""
        hashes = rolling_hashes(shard.words.rough_hashes(), self.block)
        return (hashes >> (32 - self.routing.bucket_bits)).view(np.int64)

    def _probed(self, shard: _Shard) -> np.ndarray:
        """Return every place where a block fits, in documents with a non-null id and at least `window` words."""
        n_words = shard.words.counts[: shard.rows.num_rows]
        is_eligible = (n_words >= self.window) & shard.rows[
            "doc_id"
        ].is_valid().to_numpy()
        return ranges(
            np.arange(len(n_words)) << 32,
            np.where(is_eligible, n_words - self.block + 1, 0),
        )

    def _aligned(self, places: np.ndarray) -> np.ndarray:
        return places.astype(np.uint32) % self.block == 0


def remove_matches(rows: pa.Table, matches: pa.Table) -> pa.Table:
    """Remove matched words from the shard's rows and report the matches merged into maximal repeats."""
    shard = _Shard(rows)
    places, lengths, source_ids, source_starts = _merge_matches(
        _explode_matches(matches)
    )
    is_removed = shard.covered(places, lengths)
    n_removed = shard.words.count_marked(is_removed)
    repeats = pa.StructArray.from_arrays(
        [places & LOWER_HALF, lengths, source_ids, source_starts],
        ["start", "length", "source_id", "source_start"],
    )
    passthrough = shard.rows.drop_columns(["shard", "doc_id", "text"])
    return pa.table(
        [
            pc.if_else(n_removed > 0, shard.words.texts_of(~is_removed), shard.texts),
            shard.words.counts,
            n_removed,
            to_list_array(repeats, np.bincount(places >> 32, minlength=len(n_removed))),
            *passthrough.columns,
        ],
        names=["text", "n_words", "n_removed", "repeats", *passthrough.column_names],
    )


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(",")]


def _build_origins(shard: _Shard, places: np.ndarray) -> np.ndarray:
    return np.stack(
        [shard.doc_ids[places >> 32], np.full(len(places), shard.number), places]
    )


def _first_block_per_anchor(blocks: np.ndarray) -> np.ndarray:
    """Return the earliest block for each anchor, sorted by anchor."""
    order = np.lexsort(blocks[::-1])
    return blocks.take(order[run_starts(blocks[0, order])], axis=1)


def _look_up(anchors: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the anchors found in the index, and their matching blocks."""
    block_indices = pc.index_in(anchors, pa.array(index[0])).fill_null(-1).to_numpy()
    hit_indices = np.flatnonzero(block_indices >= 0)
    return hit_indices, index.take(block_indices[hit_indices], axis=1)


def _match_lengths(
    codes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive equal words from each pair of word indices in the direction of `step`, up to its limit."""
    lengths = np.zeros_like(limits)
    active = np.flatnonzero(limits)
    while len(active):
        offsets = step * lengths[active]
        active = active[codes[left[active] + offsets] == codes[right[active] + offsets]]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _explode_matches(matches: pa.Table) -> np.ndarray:
    """Explode the `places` lists into a matrix with one match per place."""
    shared_fields = np.stack([matches[name].to_numpy() for name in _MATCH_FIELDS[1:]])
    counts = pc.list_value_length(matches["places"]).to_numpy()
    return np.vstack(
        [
            pc.list_flatten(matches["places"]).to_numpy(),
            np.repeat(shared_fields, counts, axis=1),
        ]
    )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge matches that overlap or are adjacent in both the document and the source, and sort them by place."""
    place, _, source_id, source_start = matches
    place, length, source_id, source_start = fields = matches[
        :, np.lexsort([place, source_id, place - source_start])
    ]
    # Put an alignment id in the upper 32 bits so that a single running maximum handles all alignments.
    start = (np.cumsum(run_starts(place - source_start, source_id)) << 32) | (
        place & LOWER_HALF
    )
    max_end = np.maximum.accumulate(start + length)
    group_starts = np.flatnonzero(start > np.append(0, max_end)[:-1])
    merged = fields[:, group_starts]
    merged[1] = np.maximum.reduceat(max_end, group_starts) - start[group_starts]
    return merged.take(np.argsort(merged[0], kind="stable"), axis=1)
