"""Select content-defined positions in a text, so that duplicate passages get them at the same relative byte offsets.

Among any `reach` consecutive 8-byte n-grams, the one with the smallest hash is a minimizer (Schleimer, Wilkerson and
Aiken, 2003). Hashes are only used to select positions, never to decide that two strings are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from slopewise.llm.arrays import ranks_in_runs, run_starts

MIN_WINDOW_BYTES = 12

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Minimizers:
    """Minimizer selection for substrings of `window` bytes. Input texts must be at least that long."""

    window: int

    def __post_init__(self) -> None:
        if self.window < MIN_WINDOW_BYTES:
            raise ValueError(f"A repeat has at least {MIN_WINDOW_BYTES} bytes.")

    @property
    def reach(self) -> int:
        """The largest power of two that does not exceed a third of the window size."""
        return 1 << ((self.window // 3).bit_length() - 1)

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the position of each window's minimizer among its first `reach` positions.

        Identical windows have their anchor at the same relative offset.
        """
        return self._smallest(text)[: len(text) - self.window + 1].astype(np.int32)

    def probes(self, text: bytes, anchors: np.ndarray) -> np.ndarray:
        """Hash the bytes starting at each anchor that are shared by every window that could have that anchor."""
        length = self.window - self.reach + 1
        hashes = [
            xxhash.xxh3_64_intdigest(text[anchor : anchor + length])
            for anchor in anchors.tolist()
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the phrase boundaries: the start of the text, its minimizer positions, and its end.

        Periodic text such as `ababab` has a minimizer in every period, so only about one per `reach` bytes is kept.
        """
        window_minima = self._smallest(text)
        minimizers = window_minima[run_starts(window_minima)]
        positions = minimizers.astype(np.int32)
        period_indices = ranks_in_runs(np.cumsum(run_starts(minimizers & _HASH_MASK)))
        keep_mask = period_indices % (self.reach // np.diff(positions, prepend=-1)) == 0
        return np.concatenate(
            [[0], positions[keep_mask & (positions > 0)], [len(text)]]
        )

    def _smallest(self, text: bytes) -> np.ndarray:
        """Return the minimizer for each start offset, packed as its hash (high 32 bits) and position (low 32 bits)."""
        n_ngrams = len(text) - _NGRAM_BYTES + 1
        minima = np.ndarray(n_ngrams, "<u8", text, strides=(1,)) * _HASH_MULTIPLIER
        minima &= _HASH_MASK
        minima |= np.arange(n_ngrams, dtype=np.uint64)
        for step in range(self.reach.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << step)], minima[1 << step :])
        return minima
