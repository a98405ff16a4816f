"""Streaming Viterbi segmentation of text into subword pieces.

The search reads one character at a time. Its window holds the best path to each position where a partially matched
piece starts, so the number of paths is bounded by the length of the longest piece. Once all paths share a boundary,
later input cannot change the pieces before it, and their ids are committed.

A unigram model scores a piece by its log probability. BPE scores only rank merges, but a segmentation is the BPE
segmentation if and only if running BPE on each adjacent pair in isolation reproduces that pair (Berglund and van der
Merwe, 2023). These transitions score zero and all others negative infinity, so one search supports both models.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Hashable, Iterable
from itertools import takewhile
from typing import Any, NamedTuple

import numpy as np

from slopewise.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

# Capacity of each of the word, piece-pair and transition caches (about 90 MB in total). Does not affect the output.
REMEMBERED = 170_000
_LONGEST_REMEMBERED_WORD = 48

# Frequent keys appear early, so a full cache is only cleared once its misses reach this multiple of its capacity.
_PATIENCE = 16

# How far an unknown character scores below the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE_SYMBOL}*[^{SPACE_SYMBOL}]*")
# The UTF-8 encoded space symbol, and a delimiter byte that never occurs in UTF-8.
_MARK, _CUT = SPACE_SYMBOL.encode(), b"\xff"


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, that flags the character boundaries no piece can span.

    All paths converge at these boundaries, for example between a letter and a full stop, so a word is searched only
    once regardless of the surrounding punctuation.
    """
    is_boundary = np.ones((256, 256), bool)
    codes = np.frombuffer(_CUT.join(map(str.encode, pieces)), np.uint8)
    is_boundary[codes[:-1], codes[1:]] = is_boundary[:, 0x80:0xC0] = is_boundary[
        ord(_CUT)
    ] = is_boundary[:, ord(_CUT)] = False
    return is_boundary.ravel()


class _BoundedCache(dict):
    """Memoizes a function, with limits on the number of entries and the key length."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function, self._misses = function, 0

    def __missing__(self, key: Hashable) -> Any:
        self._misses += 1
        if self._misses % (_PATIENCE * REMEMBERED) == 0:
            self.clear()
        result = self._function(key)
        if len(self) < REMEMBERED and len(key) <= _LONGEST_REMEMBERED_WORD:
            self[key] = result
        return result


class _Path(NamedTuple):
    """A path's last piece and a backpointer to the rest. `opening` is the first piece since the last commit."""

    before: _Path | None
    piece: str
    score: float
    opening: str

    def pieces(self) -> list[str]:
        path, pieces = self, []
        while path.before is not None:
            pieces.append(path.piece)
            path = path.before
        return pieces[::-1]


class _Window(dict):
    """Search state: the surviving paths, oldest first, each paired with the characters read since it ended.

    A window depends only on the text since the last commit, so windows recur often. The dictionary caches
    transitions, mapping the next character to the next window and the ids that transition commits.
    """

    __slots__ = ("_flat", "_search", "closing_ids")

    def __init__(
        self, search: StreamingViterbi, survivors: list[tuple[_Path, str]]
    ) -> None:
        # One flat tuple takes a third of the memory of a list of pairs.
        self._search = search
        self._flat = sum(survivors, ())
        # The remaining ids to commit if the text ends at this window. Computed lazily.
        self.closing_ids: bytes | None = None

    @property
    def survivors(self) -> list[tuple[_Path, str]]:
        return list(zip(self._flat[::2], self._flat[1::2]))

    def __missing__(self, char: str) -> tuple[_Window, bytes]:
        transition = self._search.advance(self, char)
        self._search.remember(self, char, transition)
        return transition


class StreamingViterbi:
    """Streaming Viterbi encoder. Ids are packed into four bytes each, making them cheap to cache and concatenate."""

    def __init__(self, model: PieceModel) -> None:
        normal = model.ids_of(NORMAL)
        reserved = model.ids_of(USER_DEFINED)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in normal.items()
        }
        # Intern the pieces and their prefixes so that all windows and pairs share one copy of each string.
        self._pieces = {piece: piece for piece in normal}
        self._beginnings = {
            piece[:length]: piece[:length]
            for piece in normal
            for length in range(1, len(piece))
        }
        self._packed = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in (normal | reserved).items()
        }
        self._byte_ids = model.ids_of(BYTE)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._merges_pairs = model.merges_pairs
        reserved_pattern = "|".join(
            map(re.escape, sorted(reserved, key=len, reverse=True))
        )
        self._reserved = re.compile(f"({reserved_pattern})") if reserved else None
        # If no piece spans a word boundary, all paths converge there and words can be searched independently.
        self._converges_at_words = all(map(_WORD.fullmatch, self._packed))
        self._converges_between = _build_boundary_table(self._packed)
        self._words, self._pairs = _BoundedCache(
            lambda word: self._search(word.decode())
        ), _BoundedCache(self._score_pair)
        self.empty_window = _Window(self, [(_Path(None, "", 0.0, ""), "")])
        self._step_holders: list[_Window] = []
        self._missed_steps = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode normalized text as ids. User-defined pieces are never split, and consecutive unknown ids collapse."""
        raw = text.encode()
        if self._converges_at_words:
            raw = raw.replace(_MARK, _CUT + _MARK).replace(_MARK + _CUT, _MARK)
        codes = np.frombuffer(raw, np.uint8)
        split_offsets = (
            np.flatnonzero(
                self._converges_between.take(
                    codes[:-1].astype(np.uint16) << 8 | codes[1:]
                )
            )
            + 1
        )
        words = np.insert(codes, split_offsets, ord(_CUT)).tobytes().split(_CUT)
        ids = np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.intc)
        return (
            ids
            if self._byte_ids
            else ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]
        )

    def advance(self, window: _Window, char: str) -> tuple[_Window, bytes]:
        """Consume one character and return the next window and any newly committed ids."""
        survivors, best_path, best_score = [], None, -math.inf
        for path, pending in window.survivors:
            pending = self._beginnings.get(pending + char) or pending + char
            if pending in self._beginnings:
                survivors.append((path, pending))
            if pending in self._pieces or len(pending) == 1:
                piece = self._pieces.get(pending, pending)
                score = path.score + self._score_step(path.piece, piece)
                if score > best_score:
                    best_path, best_score = (
                        _Path(path, piece, score, path.opening or piece),
                        score,
                    )
        if any(path.opening != best_path.opening for path, _ in survivors):
            return _Window(self, [*survivors, (best_path, "")]), b""
        pieces = best_path.pieces()
        aligned_pieces = zip(pieces, *(path.pieces() for path, _ in survivors))
        prefix_length = sum(
            1
            for _ in takewhile(
                lambda candidates: len(set(candidates)) == 1, aligned_pieces
            )
        )
        window, ids = self._read("".join(pieces[prefix_length:]))
        return window, b"".join(map(self._pack, pieces[:prefix_length])) + ids

    def remember(
        self, window: _Window, char: str, transition: tuple[_Window, bytes]
    ) -> None:
        """Cache a transition if there is room. Eviction clears windows to break reference cycles and free them."""
        self._missed_steps += 1
        if self._missed_steps % (_PATIENCE * REMEMBERED) == 0:
            while self._step_holders:
                self._step_holders.pop().clear()
        if len(self._step_holders) < REMEMBERED:
            window[char] = transition
            self._step_holders.append(window)

    def _read(self, text: str) -> tuple[_Window, bytes]:
        """Consume `text` starting at a boundary, and return the final window and the committed ids."""
        window, committed = self.empty_window, []
        for char in text:
            window, ids = window[char]
            committed.append(ids)
        return window, b"".join(committed)

    def _search(self, text: str) -> bytes:
        if self._reserved and len(parts := self._reserved.split(text)) > 1:
            return b"".join(
                self._pack(part) if index % 2 else self._search(part)
                for index, part in enumerate(parts)
            )
        window, ids = self._read(text)
        if window.closing_ids is None:
            window.closing_ids = b"".join(
                map(self._pack, window.survivors[-1][0].pieces())
            )
        return ids + window.closing_ids

    def _score_step(self, before: str, piece: str) -> float:
        return (
            self._pairs[before, piece]
            if self._merges_pairs
            else self._scores.get(piece, self._unknown_score)
        )

    def _score_pair(self, pair: tuple[str, str]) -> float:
        """Return 0 if BPE reproduces the pair, else -inf. The best merge is applied first, the leftmost on ties."""
        parts = list("".join(pair))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
        return 0.0 if parts == [piece for piece in pair if piece] else -math.inf

    def _pack(self, piece: str) -> bytes:
        if piece in self._packed:
            return self._packed[piece]
        ids = (
            [self._byte_ids[f"<0x{byte:02X}>"] for byte in piece.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return array("i", ids).tobytes()
