"""Words of whole Arrow columns as 64-bit hashes, without a Python object per word.

A word is a run of characters other than space and the control characters 9
to 13; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; bounds the memory of a task.
CHUNK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = _mixed(np.arange(1, 257, dtype=np.uint64))
    codes[65:91] = codes[97:123]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, up to ``CHUNK_BYTES``."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        row = np.full(CHUNK_BYTES, base, dtype=np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def _word_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``, block by block; a word may go on in the next block."""
    power, inverse = _powers()
    sums, shifts = np.zeros(len(starts), np.uint64), np.ones(len(starts), np.uint64)
    for at in range(0, len(raw), CHUNK_BYTES):
        codes = _CODES[raw[at:at + CHUNK_BYTES]]
        going_on = max(0, int(np.searchsorted(starts, at, side="right")) - 1)
        here, end = np.searchsorted(starts, [at, at + len(codes)])
        if going_on < end:
            lead = np.uint64(pow(_STEP, at, 1 << 64))
            sums[going_on:end] += np.add.reduceat(codes * power[:len(codes)], np.maximum(starts[going_on:end] - at, 0)) * lead
            shifts[here:end] = inverse[starts[here:end] - at] * np.uint64(pow(_STEP, -at, 1 << 64))
    return _mixed(sums * shifts)


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into chunks of whole texts: first row, bytes, text bounds within them.

    Null counts as empty. Only a text longer than ``CHUNK_BYTES`` makes a longer chunk.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, raw[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def hashed_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and start bytes of all words of a chunk, and where each text's words begin and end."""
    space = _SPACE[raw]
    first = ~space
    first[1:] &= space[:-1]
    starts_of_texts = bounds[:-1][bounds[:-1] < len(raw)]
    first[starts_of_texts] = ~space[starts_of_texts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    return _word_hashes(raw, starts), starts, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has its whole sequence as the only run; one
    without words has an empty set.
    """
    factors = _mixed(np.arange(1, words + 1, dtype=np.uint64) * np.uint64(7919)) | np.uint64(1)
    for _, raw, bounds in byte_chunks(texts):
        hashes, _, at = hashed_words(raw, bounds)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words if len(runs) else 0):
            runs += hashes[k:k + len(runs)] * factors[k]
        runs = _mixed(runs)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                short = (hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield _mixed(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
