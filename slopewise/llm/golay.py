"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, which it decodes to. After a single bit flip,
it decodes to the same codeword or to one of five others, so a word has at most six nearby codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
_NUM_NEARBY_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (
            ((words >> bit) & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks of its nearby codewords, nearest first and repeated if there is only one."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [
            sum(subset)
            for weight in range(4)
            for subset in combinations(bit_masks, weight)
        ]
    )
    coset_leaders = error_patterns[np.argsort(_syndromes(error_patterns))]
    flip_masks = np.array([0, *bit_masks])
    corrections = (
        flip_masks ^ coset_leaders[_syndromes(coset_leaders[:, None] ^ flip_masks)]
    )
    return np.array(
        [
            np.resize(list(dict.fromkeys(row)), _NUM_NEARBY_CODEWORDS)
            for row in corrections.tolist()
        ],
        np.int32,
    )


_CORRECTION_TABLE = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of six 12-bit codeword indices per word, with the nearest codeword first."""
    return (words[:, None] ^ _CORRECTION_TABLE[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return a row of hash keys per word, with -1 for unused entries. Words within Hamming distance 1 share a key.

    Each of two such words has the other's nearest codeword among its nearby codewords. Matching on the smaller of
    the two indices is enough, so indices above a word's own are dropped, which leaves about three keys.
    """
    keys = nearby_indices(words)
    secondary_keys = keys[:, 1:]
    secondary_keys[secondary_keys >= keys[:, :1]] = -1
    return keys
