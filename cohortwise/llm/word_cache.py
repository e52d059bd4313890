"""A task's memory of what it has worked out for words, bounded in size."""

from __future__ import annotations

from collections.abc import Iterable


class WordCache(dict):
    """Results by word. It forgets everything once it holds more than `limit` words or bytes."""

    def __init__(self, limit: int = 600_000, limit_bytes: int = 64 << 20):
        super().__init__()
        self.limit, self.limit_bytes, self.held = limit, limit_bytes, 0

    def make_room(self) -> None:
        """Call it between batches, when no result is in use."""
        if len(self) > self.limit or self.held > self.limit_bytes:
            self.clear()
            self.held = 0

    def add(self, words: list, results: Iterable) -> None:
        self.update(zip(words, results))
        self.held += sum(map(len, words))
