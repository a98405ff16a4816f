"""Exact integer inner products using lookup tables: the Method of Four Russians (Arlazarov et al., 1970).

A vector is the sum of its bit planes, each weighted by a power of two. Eight dimensions of a plane pack into one byte,
and their inner product with an anchor is a subset sum of eight of the anchor's components. All 256 subset sums are
precomputed, so a score needs one lookup per byte, one shift per plane and no multiplication.

All matrices hold 64-bit integers, with one vector per row and a column count that is a multiple of `GROUP`.
"""

from __future__ import annotations

import numpy as np

GROUP = 8

# Small enough for a batch's score accumulators to stay in the CPU cache.
_CANDIDATE_BATCH_SIZE = 512


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables indexed by (group, byte, anchor) that sum the components selected by the byte's set bits."""
    components = anchors.T.reshape(-1, GROUP, len(anchors))
    tables = np.zeros((len(components), 1 << GROUP, len(anchors)), np.int64)
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def pack_planes(candidates: np.ndarray) -> np.ndarray:
    """Pack two's complement bit planes into bytes indexed by (plane, group, candidate), from sign bit to lowest bit."""
    sign_bit = int(np.maximum(candidates, ~candidates).max(initial=0)).bit_length()
    planes = ((candidates >> bit) & 1 for bit in range(sign_bit, -1, -1))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Score every anchor against every candidate. Scores that fit in 64 bits are exact despite intermediate overflow."""
    scores = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for start in range(0, len(scores), _CANDIDATE_BATCH_SIZE):
        batch_scores = scores[start : start + _CANDIDATE_BATCH_SIZE]
        for plane_index, plane in enumerate(
            planes[:, :, start : start + _CANDIDATE_BATCH_SIZE]
        ):
            batch_scores <<= 1
            for table, packed in zip(tables, plane):
                batch_scores += table.take(packed, axis=0)
            if plane_index == 0:
                np.negative(batch_scores, out=batch_scores)
    return scores.T
