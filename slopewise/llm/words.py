"""Vectorized word tokenization. Words are stored as byte ranges to avoid creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.llm.arrays import to_list_array, counts_to_offsets, mix_hash64

# Regex for word separators: ASCII whitespace (space, and tab through carriage return).
SEPARATOR_PATTERN = r"[\x20\x09-\x0D]+"


class TokenizedTexts:
    """Words indexed across a batch of texts. Text `i` has `counts[i]` words starting at `first[i]`; nulls have none."""

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        self._bytes = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        self._blank = (self._bytes == 0x20) | (
            (self._bytes >= 0x09) & (self._bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self._blank, prepend=True))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.first = np.searchsorted(boundaries, offsets) // 2
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self._starts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each `[start, stop)` range as UTF-8 bytes, joined by single spaces."""
        normalized = self._bytes.copy()
        keep_mask = ~self._blank
        normalized[self._ends], keep_mask[self._ends] = 0x20, True
        joined = normalized[keep_mask].tobytes()
        offsets = counts_to_offsets(self._ends - self._starts + 1)
        return (
            joined[start:stop]
            for start, stop in zip(offsets[starts].data, (offsets[stops] - 1).data)
        )

    def rough_hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. Only suitable for finding candidate matches."""
        padded = np.append(self._bytes, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self._bytes), "<u8", padded, strides=(1,))
        lengths = self._ends - self._starts
        hashes = uint64_windows[self._starts] << (
            64 - 8 * np.minimum(lengths, 8)
        ).astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] += mix_hash64(
            uint64_windows[self._ends[long_words] - 8]
        ) + lengths[long_words].astype(np.uint64)
        return mix_hash64(hashes)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, so that only identical words share a code."""
        return (
            pc.ascii_rtrim_whitespace(self._spaced())
            .dictionary_encode()
            .indices.to_numpy()
        )

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(counts_to_offsets(mask)[self.first])

    def texts_of(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `mask`. All but the last keep their trailing whitespace."""
        selected_words = to_list_array(
            self._spaced().filter(mask), self.count_marked(mask)
        )
        return pc.ascii_rtrim_whitespace(pc.binary_join(selected_words, ""))

    def _spaced(self) -> pa.Array:
        """Return each word with its trailing whitespace."""
        offsets = np.append(self._starts, len(self._bytes)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(self._bytes)
        )
