"""Small numpy helpers shared by the operators' Arrow functions."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def filled(texts: pa.Array) -> pa.Array:
    """Texts with nulls read as empty."""
    return pc.fill_null(texts, "")


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes each, so that memory follows the slice, not the batch.

    A single longer text forms its own slice.  After the last of several the
    memory that they took goes back to the system, since Python workers live on.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop
    if at and ends[-1] > limit:
        release_memory()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of each run of ``lengths`` and, last, the total."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + length]`` for every pair."""
    ends = offsets(lengths)
    kind = np.int32 if max(len(flat), ends[-1]) < 1 << 31 else np.int64
    at = np.repeat((starts - ends[:-1]).astype(kind), lengths)
    at += np.arange(ends[-1], dtype=kind)
    return flat[at]


def list_array(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose rows are ``values[ends[i]:ends[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, type=kind))


def run_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[ends[i]:ends[i + 1]]`` for every run; zero for an empty run."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[ends[1:]] - total[ends[:-1]]
