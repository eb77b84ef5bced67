"""A memory of encoded text units, for tokenizers that treat words apart from each other."""

from __future__ import annotations

from collections.abc import Callable


class Units(dict):
    """Maps a text unit to its encoding; a new unit is encoded when it is asked for.

    Only the time depends on what is remembered, never the result. Of up to ``most`` units, those not asked for
    since half as many came are forgotten. Long units seldom recur and aren't kept.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 400_000, longest: int = 16):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest
        self.before: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        out = self.before.get(unit)
        if out is None:
            out = self.encode(unit)
        if len(unit) <= self.longest:
            if len(self) >= self.most // 2:
                self.before = dict(self)
                self.clear()
            self[unit] = out
        return out
