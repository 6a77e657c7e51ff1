"""A bounded memo for values that a few keys ask for again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """``memo[key]`` is ``make(key)``, computed anew only if it wasn't asked for lately.

    Holds up to ``most`` values and as many from before; a value that is still
    in use moves over, so frequent keys survive a flood of rare ones.
    """

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self._make, self._most, self._before = make, most, {}

    def __missing__(self, key: Hashable):
        value = self._before.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._most:
            self._before = dict(self)
            self.clear()
        self[key] = value
        return value
