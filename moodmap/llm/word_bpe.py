"""Fast use of a tokenizer file that lower-cases, drops white space and splits words by one pattern.

White space never joins a token, so a text's ids are those of its words in
order. Words repeat, so each worker keeps the results of recent ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Recent words that a worker keeps, twice at most, and the longest of them in characters; both bound its memory.
KEPT_WORDS, KEPT_LENGTH = 200_000, 100
#: What Python and the tokenizers library split and lower-case alike: printable Latin text.
_PLAIN = regex.compile(r"[ -~¡-\u012F\u0131-\u024F]*").fullmatch


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordSplitter:
    """Splits text into the tokenizer's words, written in its byte alphabet."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.word_end = parts["model"]["end_of_word_suffix"] or ""
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._find = regex.compile(split).findall
        self._normal = self.tokenizer.normalizer.normalize_str
        self._bytes = str.maketrans({chr(b): c for b, c in enumerate(self._alphabet())})
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = "It's 10 Ünits,\tok?"
        if [m[0] for m in self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(probe))] != self(probe):
            raise ValueError("this tokenizer file doesn't split text by a pattern into byte-level words")

    @staticmethod
    def _alphabet() -> list[str]:
        """The character that byte-level vocabularies write for each byte: itself if visible, else the next free one from 256."""
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        return [chr(b if b in shown else next(hidden)) for b in range(256)]

    def __call__(self, text: str) -> list[str]:
        if not _PLAIN(text):
            return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(text))]
        text = text.lower()
        words = [text] if text.isalpha() else self._find(text)
        return words if text.isascii() else [w.encode().decode("latin-1").translate(self._bytes) for w in words]


class Kept:
    """Results by word. When full, only those used since it was last full stay."""

    def __init__(self) -> None:
        self._now: dict = {}
        self._before: dict = {}

    def lacks(self, words: Iterable[str]) -> list[str]:
        """The distinct words without a result. Call it before reading results, which it keeps."""
        if len(self._now) >= KEPT_WORDS:
            self._now, self._before = {}, {w: r for w, r in self._now.items() if len(w) <= KEPT_LENGTH}
        # ``difference`` looks the words up; ``difference_update`` would walk through all that is kept.
        found = set(words).difference(self._now)
        old = found & self._before.keys()
        self._now.update((w, self._before[w]) for w in old)
        return list(found - old)

    def add(self, words: Iterable[str], results: Iterable) -> None:
        self._now.update(zip(words, results, strict=True))

    def of(self, words: Iterable[str]) -> Iterator:
        return map(self._now.__getitem__, words)


class WordEncoder:
    """Encodes whole texts to token ids, packed as 4-byte unsigned little-endian numbers."""

    def __init__(self, spec: str) -> None:
        self.split = WordSplitter(spec)
        # Words are split and normal already; joined by spaces, thousands are encoded in one call.
        self._joined = Tokenizer.from_str(spec)
        self._joined.normalizer = normalizers.Sequence([])
        self._joined.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._joined.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for t, i in vocabulary.items() if t.endswith(self.split.word_end)]] = True
        self._kept = Kept()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for k in range(0, len(words), 4000):
            joined = self._joined.encode_batch_fast([" ".join(words[k:k + 4000])], add_special_tokens=False)[0]
            ids = np.array(joined.ids, "<u4")
            ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            packed = ids.tobytes()
            at = 0
            for end in ends.tolist():
                yield packed[at:end]
                at = end

    def __call__(self, texts: list[str]) -> list[bytes]:
        special = [any(s in t for s in self.split.specials) for t in texts]
        chunks = [[] if s else t.replace("\n", " ").split(" ") for t, s in zip(texts, special, strict=True)]
        if new := self._kept.lacks(chain.from_iterable(chunks)):
            split = [self.split(c) for c in new]
            words = list(set(chain.from_iterable(split)))
            ids = dict(zip(words, self._encode_words(words), strict=True))
            self._kept.add(new, (b"".join(map(ids.__getitem__, s)) for s in split))
        return [np.array(self.split.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() if s
                else b"".join(self._kept.of(c)) for t, s, c in zip(texts, special, chunks, strict=True)]


@lru_cache(maxsize=1)
def encoder(spec: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(spec)
