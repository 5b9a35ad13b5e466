"""Tokens of recurring pieces of text, looked up instead of computed again."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import chain, repeat

import numpy as np


class TokenCache:
    """Remembers the tokens of up to ``limit`` pieces (plus those of one call) by their keys.

    When there are more, the quarter of ``limit`` that was used most stays.
    """

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.place: dict[Hashable, int] = {}
        self.ids, self.head = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.limit // 4])
        keys = list(self.place)
        self.place = {keys[i]: k for k, i in enumerate(kept.tolist())}
        self.ids, self.head = self.expand(kept), np.concatenate([[0], np.cumsum(np.diff(self.head)[kept])])
        self.uses = self.uses[kept] // 2  # so that pieces of earlier texts give way

    def places(self, keys: Sequence[Hashable], tokenise: Callable[[list[int]], list[Sequence[int]]]) -> np.ndarray:
        """Place of each key's tokens. ``tokenise`` gets the indexes of keys not seen before."""
        if len(self.place) > self.limit:
            self._forget()
        places = np.fromiter(map(self.place.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(places < 0).tolist()
        new = []
        for i in missing:
            if keys[i] not in self.place:
                self.place[keys[i]] = len(self.place)
                new.append(i)
        found = tokenise(new) if new else []
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))])
        self.head = np.concatenate([self.head, self.head[-1] + np.cumsum(size)])
        places[missing] = [self.place[keys[i]] for i in missing]
        uses = np.bincount(places, minlength=len(self.place))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return places

    def expand(self, places: np.ndarray) -> np.ndarray:
        """The tokens of the pieces at ``places``, one piece after the other."""
        size = self.head[places + 1] - self.head[places]
        before = np.cumsum(size) - size
        return self.ids[np.repeat(self.head[places] - before, size) + np.arange(int(size.sum()))]
