"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of ``compute`` by argument; starts afresh when ``limit`` entries are held."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
