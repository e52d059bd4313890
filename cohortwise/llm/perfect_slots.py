"""Minimal perfect hashing of 128-bit digests in numpy."""

from __future__ import annotations

import numpy as np

from cohortwise.llm.arrow_text import mix

_SPARE = 1.5
_STEP, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def perfect_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """Each row's slot, from 0 without gaps, and the number of slots.

    Rows share a slot exactly if both halves of their digests are equal. A digest
    keeps the place that its hash gives it if no other digest wants the same place,
    which is checked on both halves; the others try again with another hash. The
    places taken are then numbered.
    """
    slots, used = np.zeros(len(high), np.int64), 0
    left = np.arange(len(high))
    for level in range(1, 1 + 10_000):
        if not len(left):
            return slots, used
        a, b = high[left], low[left]
        size = int(len(left) * _SPARE) + 1
        place = (mix(a + np.uint64(level * _STEP & _MASK)) ^ mix(b)) % np.uint64(size)
        holder = np.zeros(size, np.int64)
        holder[place] = np.arange(len(left))
        same = (a[holder[place]] == a) & (b[holder[place]] == b)
        free = np.zeros(size, bool)
        free[place] = True
        free[place[~same]] = False
        settled = free[place]
        slots[left[settled]] = used + (np.cumsum(free) - 1)[place[settled]]
        used += int(free.sum())
        left = left[~settled]
    raise ValueError("the digests can't be told apart")
