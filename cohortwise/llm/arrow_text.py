"""Text columns in Arrow batches: bounded slices, flat UTF-8 bytes, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handled at once by a task; one longer text is still handled whole.
SLICE_BYTES = 1 << 20

#: Powers of each base that a process keeps, 16 MB.
KEPT_POWERS = 1 << 21
_kept_powers: dict[int, np.ndarray] = {}

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each byte, so that hashes don't follow the bytes' order.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64. Don't change the array: up to KEPT_POWERS are kept for the next call."""
    if n <= len(held := _kept_powers.get(base, ())):
        return held[:n]
    out = np.full(n, base & _MASK, np.uint64)
    out[:1] = 1
    out = np.multiply.accumulate(out)
    if n <= KEPT_POWERS:
        _kept_powers[base] = out
    return out


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array and the offset at which each begins (one more at the end).

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]: at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that each slice holds about `limit` bytes of text, or one row."""
    for batch in batches:
        lengths = batch.column(text).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset: lengths.offset + len(lengths) + 1] if len(lengths) else [0]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str | StructType,
               text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to slices of df's rows with about `limit` bytes of text; `make` builds it once in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(make(), slices(batches, text, limit))
        pa.default_memory_pool().release_unused()  # the process waits for other tasks, maybe for long

    return df.mapInArrow(run, schema)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case A-Z and find the words, runs of bytes other than ASCII white space.

    Returns the bytes' running hash (one longer than the bytes), each word's
    start and end in them, and the number of words before each text.
    """
    data, offsets = flat_bytes(texts)
    return running_hash(_LOWER[data]), *word_bounds(data, offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial in the bytes, from which `span_hash` takes any span's hash."""
    return running_sums(BYTE_VALUES[data])


def running_sums(values: np.ndarray) -> np.ndarray:
    """The same for a sequence of 64-bit values, such as the hashes of words."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    shift = powers(_INVERSE, len(running))
    return mix((running[ends] - running[starts]) * shift[starts] + (ends - starts).astype(np.uint64))
