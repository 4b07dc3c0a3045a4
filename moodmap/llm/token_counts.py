"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie. Each node knows how many pieces are final once the
text leaves it without a match (``pops``) and where matching goes on
(``fail``), so a word is read once, never going back, and no piece is built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.llm.word_bpe import Kept, WordSplitter

_OUT = "doc_id long, n_words long, n_tokens long"


class LongestMatchCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    ``continuing`` is the prefix of pieces that only go on a word (such as
    ``##``); ``word_end`` is the suffix of pieces that only end one. Either may
    be empty. A word that the pieces can't spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[str], continuing: str = "", word_end: str = "") -> None:
        self._go: list[dict[str, int]] = [{}]
        self._end = "\0" if word_end else ""
        self._rest = self._node() if continuing else 0
        whole = set()
        for piece in pieces:
            inside = bool(continuing) and piece.startswith(continuing)
            piece = piece[len(continuing):] if inside else piece
            if word_end and piece.endswith(word_end):
                piece = piece[:-len(word_end)] + self._end
            if piece:
                whole.add(self._insert(self._rest if inside else 0, piece))
        self._link(whole)

    def _node(self) -> int:
        self._go.append({})
        return len(self._go) - 1

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self._go[node]:
                self._go[node][char] = self._node()
            node = self._go[node][char]
        return node

    def _link(self, whole: set[int]) -> None:
        """Set ``fail`` and ``pops`` from the roots outwards; -1: no match can go on."""
        go, rest = self._go, self._rest
        self._fail, self._pops = [-1] * len(go), [0] * len(go)
        queue = deque({0, rest})
        while queue:
            parent = queue.popleft()
            for char, node in go[parent].items():
                queue.append(node)
                if node in whole:
                    self._fail[node], self._pops[node] = rest, 1
                    continue
                at, pops = self._fail[parent], self._pops[parent]
                while at >= 0 and char not in go[at]:
                    pops += self._pops[at]
                    at = self._fail[at]
                if at >= 0:
                    self._fail[node], self._pops[node] = go[at][char], pops

    def __call__(self, word: str) -> int:
        go, fail, pops = self._go, self._fail, self._pops
        node = count = 0
        for char in word + self._end:
            while char not in go[node]:
                count += pops[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = go[node][char]
        while node not in (0, self._rest):
            count += pops[node]
            node = fail[node]
            if node < 0:
                return 1
        return count


class _TextCounter:
    """Words and tokens of texts, keeping the counts of recent words."""

    def __init__(self, spec: str) -> None:
        self._split = WordSplitter(spec)
        specials = set(self._split.specials)
        pieces = [p for p in json.loads(spec)["model"]["vocab"] if p not in specials]
        self._count = LongestMatchCounter(pieces, word_end=self._split.word_end)
        self._kept = Kept()

    def _chunk(self, chunk: str) -> tuple[int, int]:
        words = self._split(chunk)
        return len(words), sum(map(self._count, words))

    def __call__(self, text: str) -> tuple[int, int]:
        chunks = text.replace("\n", " ").split(" ")
        new = self._kept.lacks(chunks)
        self._kept.add(new, map(self._chunk, new))
        words, tokens = zip(*self._kept.of(chunks), strict=True)
        return sum(words), sum(tokens)


@lru_cache(maxsize=1)
def _text_counter(spec: str) -> _TextCounter:
    return _TextCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document.

    ``tokenizer`` is the content of a tokenizer file (see ``word_bpe``).
    Returns one row per row of ``docs``: doc_id, n_words, n_tokens. A null or
    empty text has 0 of both; repeated rows and null ids stay as they are;
    other columns are ignored. One pass over the text, without a shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _text_counter(tokenizer)
        for batch in batches:
            counts = [counter(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([c[0] for c in counts], pa.int64()),
                                   pa.array([c[1] for c in counts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, _OUT)
