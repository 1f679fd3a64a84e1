"""A bounded memory of computed values that keeps those in frequent use."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Maps keys to ``compute(key)`` and remembers up to twice ``size`` of the values.

    Values live in two generations. When the young one is full it becomes the
    old one, which is dropped; a value that is used again in the meantime moves
    back to the young one. So rare keys go and frequent ones stay, and a key at
    hand costs one look-up.
    """

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
