"""Helpers for the NumPy and Arrow work inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Working arrays are tens of times larger than the text they describe, so a task takes this much at a time.
SLICE_BYTES = 1 << 20


def iter_slices(batch: Batch) -> Iterator[Batch]:
    """A batch in consecutive parts, each of at most `SLICE_BYTES` or else a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        half = len(batch) // 2
        yield from iter_slices(batch.slice(0, half))
        yield from iter_slices(batch.slice(half))
    elif len(batch):
        yield batch


def map_slices(
    values: Column,
    transform: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    kind: str,
) -> Column:
    """A column of type `kind`. `transform` runs once in each task and answers each slice of `values` in turn."""

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        yield from transform(part for batch in batches for part in iter_slices(batch))

    return arrow_udf(in_slices, kind)(values)


def _release_memory() -> None:
    """Hand back what earlier tasks of this worker have freed. Arrow and the C library keep it from Python's objects."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def to_python_strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings. Null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, in one array."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values grouped into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """True for the first entry, and wherever any key differs from the entry before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def ranks_in_runs(ordered: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, how many equal ones come before it."""
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


# The multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A hash of unsigned 64-bit numbers in which every bit depends on all of theirs."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive unsigned numbers, by the position of the first."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(width):
        hashes *= _STEP
        hashes += values[shift : shift + count]
    return mix_hash64(hashes)
