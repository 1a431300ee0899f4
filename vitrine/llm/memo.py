"""A bounded memory of results by key, for texts whose words recur."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice


class Memo(dict):
    """``memo[key]`` computes a key's result once while it is remembered.

    ``trim`` forgets the older half beyond ``limit`` entries; call it between texts.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 19):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: object) -> object:
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            for key in list(islice(self, len(self) // 2)):
                del self[key]
