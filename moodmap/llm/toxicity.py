"""Toxic passages, tagged word by word with a linear-chain conditional random field.

Only documents are labelled. Words and word beginnings that come with toxic
documents too often for chance mark the toxic words in them, and the field
learns from words labelled so. It then gives each word of a text the
probability of being toxic, given all others. Their sum is the expected number
of toxic words, and a document's score weighs it against the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import stored
from moodmap.llm.words import byte_chunks, hashed_words

#: Each byte's letter in lower case; a space for other ASCII characters.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Lengths in bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Words whose features are computed, and whose probabilities are passed on, at once; bounds a task's memory.
WORDS = 1 << 18
#: Words below this probability don't count in a document's score, so that length alone doesn't raise it.
FLOOR = 0.05


def letters_only(raw: np.ndarray) -> np.ndarray:
    """UTF-8 text with spaces for everything but letters; letters stay where they are, in lower case where it has the same length."""
    text = _LETTERS[raw]
    accented = np.flatnonzero(raw[:-1] == 0xC3) + 1  # À to ÿ
    capital = accented[(raw[accented] <= 0x9E) & (raw[accented] != 0x97)]
    text[capital] += 0x20
    # Latin-1 signs such as « and the no-break space, and general punctuation such as dashes and quotes.
    signs = np.flatnonzero(raw == 0xC2)
    signs = np.concatenate([signs, signs + 1])
    quotes = np.flatnonzero((raw[:-2] == 0xE2) & ((raw[1:-1] == 0x80) | (raw[1:-1] == 0x81)))
    signs = np.concatenate([signs, quotes, quotes + 1, quotes + 2])
    text[signs[signs < len(text)]] = 32
    return text


def word_features(text: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per kind of feature, one column per word. Beginnings longer than the word equal the word with its end."""
    rows = [hashes]
    value = np.zeros(len(starts), np.uint64)
    inside = np.ones(len(starts), bool)
    for k in range(max(BEGINNINGS)):
        at = starts + k
        letter = text[np.minimum(at, len(text) - 1)]
        inside &= (letter != 32) & (at < len(text))
        value = value * _STEP + np.where(inside, letter, 1)
        if k + 1 in BEGINNINGS:
            mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            rows.append(mixed ^ (mixed >> np.uint64(32)))
    return np.stack(rows)


def _ratios(m00: np.ndarray, m01: np.ndarray, m10: np.ndarray, m11: np.ndarray, before: float) -> np.ndarray:
    """Message of state 1 over that of state 0 after each step of a chain, from the ratio ``before`` the first one.

    The chain is cut into blocks. A first pass multiplies the steps of all
    blocks side by side, so that the message into each block is known; a
    second one passes messages through all blocks side by side.
    """
    n = len(m00)
    blocks = max(1, int(4 * np.sqrt(n)))
    width = -(-n // blocks)
    steps = [np.pad(m, (0, blocks * width - n), constant_values=1.0).reshape(blocks, width).T.copy() for m in (m00, m01, m10, m11)]
    p00, p01, p10, p11 = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for a, b, c, d in zip(*steps, strict=True):
        p00, p01, p10, p11 = p00 * a + p01 * c, p00 * b + p01 * d, p10 * a + p11 * c, p10 * b + p11 * d
        scale = 1 / (p00 + p01 + p10 + p11)
        p00, p01, p10, p11 = p00 * scale, p01 * scale, p10 * scale, p11 * scale
    into = []
    for a, b, c, d in zip(p00.tolist(), p01.tolist(), p10.tolist(), p11.tolist(), strict=True):
        into.append(before)
        before = (b + before * d) / (a + before * c)
    ratio, out = np.array(into), np.empty((width, blocks))
    for k, (a, b, c, d) in enumerate(zip(*steps, strict=True)):
        ratio = out[k] = (b + ratio * d) / (a + ratio * c)
    return out.T.ravel()[:n]


@dataclass(frozen=True)
class Chain:
    """Log weights of the field: entering, leaving and staying in a toxic passage, starting in one, and of each feature."""

    enter: float
    leave: float
    stay: float
    start: float
    features: np.ndarray  # sorted hashes
    weights: np.ndarray

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that have features with a weight, and the places of these features; a word can occur several times."""
        sieve = np.zeros(1 << 20, bool)
        sieve[self.features >> np.uint64(44)] = True
        kind, word = np.nonzero(sieve[features >> np.uint64(44)])
        wanted = features[kind, word]
        at = np.minimum(np.searchsorted(self.features, wanted), max(0, len(self.features) - 1))
        same = self.features[at] == wanted if len(self.features) else np.zeros(0, bool)
        return word[same], at[same]

    def steps(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The potential of each word after each state of the word before it; ``first`` marks words that begin a text."""
        toxic = np.exp(np.clip(scores, -30, 30))
        return (np.ones(len(scores)), np.where(first, np.exp(self.start), np.exp(self.enter)) * toxic,
                np.where(first, 1.0, np.exp(self.leave)), np.where(first, np.exp(self.start), np.exp(self.stay)) * toxic)

    def messages(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages of every word: the weight of state 1 over that of state 0."""
        forward, backward = np.empty(len(scores)), np.empty(len(scores))
        ratio = 1.0
        for at in range(0, len(scores), WORDS):
            part = slice(at, at + WORDS)
            forward[part] = _ratios(*self.steps(scores[part], first[part]), ratio)
            ratio = forward[part][-1]
        # Backwards, a word's message comes from the step to the word after it.
        ratio = 1.0
        for at in range((len(scores) - 1) // WORDS * WORDS, -1, -WORDS):
            part = slice(at, at + WORDS)
            m00, m01, m10, m11 = (m[::-1] for m in self.steps(scores[part], first[part]))
            found = _ratios(m00, m10, m01, m11, ratio)[::-1]
            backward[part] = np.append(found[1:], ratio)
            ratio = found[0]
        return forward, backward

    def probabilities(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How likely each word is toxic."""
        if not len(scores):
            return np.zeros(0)
        forward, backward = self.messages(scores, first)
        both = forward * backward
        return both / (1 + both)


def typical_features(features: np.ndarray, document: np.ndarray, toxic: np.ndarray, first: np.ndarray, chance: float = 0.01) -> np.ndarray:
    """Features that come with toxic documents too often for chance, sorted.

    A feature counts once for each document and once for each word before it;
    the smaller number is taken. So neither one document that repeats a word
    nor copies of a passage prove anything.
    """
    previous = np.where(first, np.uint64(0), np.concatenate([[np.uint64(0)], features[0, :-1]]))
    found = []
    for kind in features:
        counts = []
        for other in (previous, document.astype(np.uint64)):
            pair, at = np.unique((kind * _STEP) ^ (other * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)
            names, group = np.unique(kind[at], return_inverse=True)
            counts.append((np.bincount(group, toxic[document[at]], len(names)), np.bincount(group, ~toxic[document[at]], len(names))))
        bad, good = np.minimum(counts[0][0], counts[1][0]), np.minimum(counts[0][1], counts[1][1])
        share = np.clip(bad.sum() / max(1.0, (bad + good).sum()), 1e-9, 1 - 1e-9)
        own = bad / np.maximum(1, bad + good)
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = np.where(own > 0, own * np.log(own / share), 0) + np.where(own < 1, (1 - own) * np.log((1 - own) / (1 - share)), 0)
        found.append(names[(own >= 0.5) & ((bad + good) * apart > np.log(features.shape[0] * len(names) / chance))])
    return np.unique(np.concatenate(found))


def fit_chain(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 30, penalty: float = 0.01) -> Chain:
    """Maximise the likelihood of the words' labels, less ``penalty`` times half the squared weights, by adaptive gradient steps."""
    names = np.unique(features[:, labels])
    share, going_on = labels.mean(), (labels[1:] & labels[:-1] & ~first[1:]).sum() / max(1, labels.sum())
    general = np.log([share, 0.5, max(going_on, share), share])
    general[1] = 0.0
    weights = np.zeros(len(names))
    squares = np.zeros(len(names) + 4)
    inner = ~first[1:]
    word, at = Chain(*general, names, weights).known(features)
    for _ in range(rounds):
        chain = Chain(*general, names, weights)
        scores = np.bincount(word, weights[at], features.shape[1])
        forward, backward = chain.messages(scores, first)
        toxic = forward * backward / (1 + forward * backward)
        m00, m01, m10, m11 = (m[1:] for m in chain.steps(scores, first))
        pairs = np.stack([m01 * backward[1:], m10 * forward[:-1], m11 * forward[:-1] * backward[1:]])
        pairs = (pairs / (m00 + pairs.sum(axis=0)))[:, inner].sum(axis=1)
        seen = np.array([(~labels[:-1] & labels[1:])[inner].sum(), (labels[:-1] & ~labels[1:])[inner].sum(), (labels[:-1] & labels[1:])[inner].sum()])
        slope = np.concatenate([seen - pairs, [(labels[first] - toxic[first]).sum()],
                                np.bincount(at, labels[word] - toxic[word], len(names)) - penalty * weights])
        squares += slope ** 2
        step = slope / np.sqrt(squares + 1e-12)
        general, weights = general + 0.5 * step[:4], weights + step[4:]
    return Chain(*general, names, weights)


@dataclass(frozen=True)
class ToxicityModel:
    """The field over words, and the weights with which documents are scored: constant, log of toxic words, log of length."""

    chain: Chain
    weights: np.ndarray

    def scores(self, toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
        """From the expected number of toxic words and the number of all words; 0 for a text without toxic words."""
        return np.where(toxic_words > 0, 1 / (1 + np.exp(-np.clip(_measures(toxic_words, words) @ self.weights, -500, 500))), 0.0)


def _measures(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), np.log(toxic_words + 0.1), np.log1p(words)], axis=1)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, less ``penalty`` times half their squares."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - penalty * weights
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights)), slope)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, max_chars: int = 50_000) -> ToxicityModel | None:
    """Learn toxic words from labelled documents.

    ``labels`` holds doc_id and toxic (1 or 0); rows with another value are
    ignored. At most ``max_labelled`` labels are used, those whose ids have the
    smallest hashes, and of their documents those up to ``max_chars`` long.
    Only the text is looked at. None if no word is typical of toxic documents:
    then nothing speaks against any text.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long"), (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.length("text") <= max_chars)
    rows = texts.join(stored(chosen, "toxicity-labels"), "doc_id").select("doc_id", "toxic", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, raw, bounds in byte_chunks(batch.column(2)):
                text = letters_only(raw)
                hashes, starts, words = hashed_words(text, bounds)
                found = word_features(text, hashes, starts)
                own = [found[:, a:b].tobytes() for a, b in zip(words[:-1], words[1:], strict=True)]
                part = batch.slice(at, len(own))
                yield pa.record_batch([part.column(0), part.column(1), pa.array(own, pa.binary())], ["doc_id", "toxic", "found"])

    found = rows.mapInArrow(measure, "doc_id long, toxic boolean, found binary").toPandas().sort_values(["doc_id", "toxic"])
    documents = [np.frombuffer(f, np.uint64).reshape(1 + len(BEGINNINGS), -1) for f in found["found"] if len(f)]
    toxic = found["toxic"].to_numpy(bool)[[len(f) > 0 for f in found["found"]]]
    if not toxic.any():
        return None
    features = np.concatenate(documents, axis=1)
    sizes = [d.shape[1] for d in documents]
    document = np.repeat(np.arange(len(documents)), sizes)
    first = np.zeros(features.shape[1], bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    typical = typical_features(features, document, toxic, first)
    word, _ = Chain(0, 0, 0, 0, typical, np.zeros(len(typical))).known(features)
    labelled = np.zeros(features.shape[1], bool)
    labelled[word] = True
    labelled &= toxic[document]
    if not labelled.any():
        return None
    # Texts without any feature of a toxic word all look alike to the field, so it learns from the others.
    names = np.unique(features[:, labelled])
    telling = np.zeros(len(documents), bool)
    telling[document[Chain(0, 0, 0, 0, names, np.zeros(len(names))).known(features)[0]]] = True
    telling = telling[document]
    chain = fit_chain(features[:, telling], first[telling], labelled[telling])
    word, at = chain.known(features)
    likely = chain.probabilities(np.bincount(word, chain.weights[at], features.shape[1]), first)
    toxic_words = np.bincount(document, np.where(likely >= FLOOR, likely, 0.0), len(documents))
    return ToxicityModel(chain, fit_logistic(_measures(toxic_words, np.array(sizes)), toxic))


def _spans(raw: np.ndarray, text: np.ndarray, starts: np.ndarray) -> list[dict]:
    """Where the words at ``starts`` stand, in characters; words with only spaces between them make one span."""
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    gaps = np.append(np.flatnonzero(text == 32), len(text))
    spans: list[dict] = []
    for start, end in zip(starts.tolist(), gaps[np.searchsorted(gaps, starts)].tolist(), strict=True):
        if spans and (raw[spans[-1]["end"]:start] == 32).all():
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
    return [{k: int(letters[v]) for k, v in s.items()} for s in spans]


def find_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """Score every text and find its toxic passages.

    Returns one row per row of ``docs``: doc_id, score (from 0 to 1; higher:
    toxic is likelier), spans (start and end, exclusive, in characters, of
    words whose probability is at least ``threshold``). Null and empty
    texts, and all texts without a model, score 0. Repeated rows and null ids
    are scored like others; other columns are ignored. One pass, without a
    shuffle.
    """
    chain = model.chain if model else None
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, raw, bounds in byte_chunks(batch.column(1)):
                found, spans = np.zeros(len(bounds) - 1), [[] for _ in bounds[1:]]
                text = letters_only(raw) if chain else raw[:0]
                hashes, starts, words = hashed_words(text, bounds if chain else bounds * 0)
                if len(starts):
                    scores, first = np.zeros(len(starts)), np.zeros(len(starts), bool)
                    for k in range(0, len(starts), WORDS):
                        word, place = chain.known(word_features(text, hashes[k:k + WORDS], starts[k:k + WORDS]))
                        np.add.at(scores, k + word, chain.weights[place])
                    first[words[:-1][words[:-1] < len(starts)]] = True
                    toxic = chain.probabilities(scores, first)
                    counted = np.concatenate([[0.0], np.cumsum(np.where(toxic >= FLOOR, toxic, 0.0))])
                    found = model.scores(counted[words[1:]] - counted[words[:-1]], np.diff(words))
                    sure = np.flatnonzero(toxic >= threshold)
                    for k in np.unique(np.searchsorted(words, sure, side="right") - 1):
                        a, b = bounds[k], bounds[k + 1]
                        own = sure[np.searchsorted(sure, words[k]):np.searchsorted(sure, words[k + 1])]
                        spans[k] = _spans(raw[a:b], text[a:b], starts[own] - a)
                yield pa.record_batch([batch.column(0).slice(at, len(found)), pa.array(found), pa.array(spans, kind)],
                                      ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, spans array<struct<start: long, end: long>>")
