"""A compressed set of the places where a text may be cut, with selection by rank.

The set holds the last character of each token. As in a Roaring bitmap, every
65,536 characters have a container of their own, in the smallest of three
forms: a sorted array, a bitmap, or runs of neighbouring members. Cumulative
cardinalities lead to the container of the n-th member.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

#: Characters in a container.
SPAN = 1 << 16


class ArrayContainer:
    """Few members: their sorted positions."""

    def __init__(self, member: np.ndarray) -> None:
        self._positions = np.flatnonzero(member).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._positions[rank])


class BitmapContainer:
    """Many scattered members: one bit a character, with the number of members up to each 64 of them."""

    def __init__(self, member: np.ndarray) -> None:
        self._words = np.packbits(np.pad(member, (0, -len(member) % 64)), bitorder="little").view("<u8")
        self._counts = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self._counts, rank, side="right"))
        before = int(self._counts[word - 1]) if word else 0
        bits = np.unpackbits(self._words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - before])


class RunContainer:
    """Members side by side: the start of each run and the number of members up to its end."""

    def __init__(self, member: np.ndarray) -> None:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).astype(np.int8)))
        self._starts = edges[::2]
        self._counts = np.cumsum(edges[1::2] - self._starts)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._counts, rank, side="right"))
        before = int(self._counts[run - 1]) if run else 0
        return int(self._starts[run]) + rank - before


def container(member: np.ndarray, size: int) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the ``size`` members that ``member`` marks."""
    runs = size - np.count_nonzero(member[1:] & member[:-1])
    sizes = {ArrayContainer: 2 * size, RunContainer: 4 * runs, BitmapContainer: SPAN // 8}
    return min(sizes, key=sizes.get)(member)


class BoundarySet:
    """Where the tokens of a text end. A token is a run of the letters A-Z and a-z, or any other single character."""

    def __init__(self, text: str) -> None:
        self._containers = []
        #: Number of tokens up to the end of each container.
        self._counts: list[int] = []
        total = 0
        for at in range(0, len(text), SPAN):
            # One character more tells whether a run of letters goes on.
            codes = np.frombuffer(text[at:at + SPAN + 1].encode("utf-32-le", "surrogatepass"), "<u4")
            letter = ((codes | 32) - 97) < 26
            here = min(SPAN, len(text) - at)
            member = np.ones(here, bool)
            joined = letter[:-1] & letter[1:]
            member[:len(joined)] = ~joined
            size = int(np.count_nonzero(member))
            total += size
            self._containers.append(container(member, size))
            self._counts.append(total)

    def __len__(self) -> int:
        return self._counts[-1] if self._counts else 0

    def end_of(self, tokens: int) -> int:
        """The number of characters that the first ``tokens`` tokens take."""
        if not tokens:
            return 0
        k = bisect_right(self._counts, tokens - 1)
        before = self._counts[k - 1] if k else 0
        return SPAN * k + self._containers[k].select(tokens - 1 - before) + 1
