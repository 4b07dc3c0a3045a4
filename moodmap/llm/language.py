"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from a hash of its code
point, so letters of any script have their own. A run of three letters is the
product of its letters' vectors, each rotated by its place; a text is the sum
of its runs, and a language the sum of its texts. A text's language is the one
whose vector has the greatest cosine with the text's.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.llm.common import stored

UNKNOWN = "und"
#: Texts and characters handled at once, and runs turned into vectors at once; they bound a task's memory.
TEXTS, CHARS, RUNS = 128, 1 << 20, 1 << 12


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(codes: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """A row of +1 and -1 per code point, the bits of a 64-bit mixing hash (splitmix64)."""
    words = -(-dimensions // 64)
    z = codes.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(words, dtype=np.uint64) + (np.uint64(seed) << np.uint64(32))
    z = (z + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return 2 * np.unpackbits(z.view(np.uint8), axis=1)[:, :dimensions].astype(np.int8) - 1


@dataclass(frozen=True)
class TextVectors:
    """Turns texts into vectors; the seed fixes the letters' vectors."""

    dimensions: int = 512
    seed: int = 7

    def _part(self, texts: list[str]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters()[codes], codes, 0)  # 0 is a word's border
        seen = np.flatnonzero(np.bincount(codes))
        number = np.zeros(seen[-1] + 1, np.int64)
        number[seen] = np.arange(len(seen))
        letter, n = number[codes], len(seen)
        owner = np.repeat(np.arange(len(texts)), lengths + 1)[:len(codes) - 2]
        inside = codes[1:-1] > 0
        runs = ((letter[:-2] * n + letter[1:-1]) * n + letter[2:])[inside]
        pairs, counts = np.unique(runs * len(texts) + owner[inside], return_counts=True)
        runs, owner = np.divmod(pairs, len(texts))
        last = letter_vectors(seen, self.dimensions, self.seed)
        middle, first = np.roll(last, 1, axis=1), np.roll(last, 2, axis=1)
        total = np.zeros((len(texts), self.dimensions), np.float32)
        place = np.cumsum(np.diff(runs, prepend=-1) > 0) - 1  # of a run among the different ones
        for low in range(0, place[-1] + 1 if len(place) else 0, RUNS):
            part = slice(*np.searchsorted(place, [low, low + RUNS]))
            found = np.unique(runs[part])
            times = np.zeros((len(texts), len(found)), np.float32)
            times[owner[part], place[part] - low] = counts[part]
            total += times @ (first[found // n ** 2] * middle[found // n % n] * last[found % n]).astype(np.float32)
        return total

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, of length 1, or 0 for a text without letters."""
        parts, waiting, size = [np.zeros((0, self.dimensions), np.float32)], [], 0
        for text in texts:
            waiting.append((text or "").lower())
            size += len(waiting[-1])
            if len(waiting) == TEXTS or size >= CHARS:
                parts.append(self._part(waiting))
                waiting, size = [], 0
        if waiting:
            parts.append(self._part(waiting))
        rows = np.concatenate(parts)
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """The languages and their vectors of length 1."""

    vectors: TextVectors
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        rows = self.vectors(texts)
        if not self.languages:
            return [UNKNOWN] * len(rows), np.zeros(len(rows))
        cosines = rows @ self.prototypes.T
        best = cosines.argmax(axis=1)
        empty = ~rows.any(axis=1)
        names = [UNKNOWN if e else self.languages[b] for b, e in zip(best, empty, strict=True)]
        return names, np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)


def smallest_hashes(keys: DataFrame, per_language: int) -> DataFrame:
    """For each lang of ``keys`` (doc_id, lang), the ``per_language`` rows whose ids have the smallest hashes.

    Counts by the hash's first 12 bits tell how far to look, so that only
    about one in 4,096 rows of a common language, and not all, is sorted in a task.
    """
    keys = keys.withColumn("hash", F.xxhash64("doc_id")).withColumn("first_bits", F.shiftright("hash", 52))
    upwards = Window.partitionBy("lang").orderBy("first_bits")
    counts = keys.groupBy("lang", "first_bits").count()
    last = stored(counts.withColumn("before", F.sum("count").over(upwards) - F.col("count"))
                  .where(F.col("before") < per_language).groupBy("lang").agg(F.max("first_bits").alias("last")), "language-cuts")
    rank = Window.partitionBy("lang").orderBy("hash", "doc_id")
    return (keys.join(last, "lang").where("first_bits <= last").withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= per_language).select("doc_id", "lang").distinct())


def fit_languages(docs: DataFrame, per_language: int = 1500, dimensions: int = 512) -> LanguageModel:
    """Learn the languages of ``docs`` from text and lang; rows without lang are ignored.

    Each language is learned from at most ``per_language`` documents, those
    whose ids have the smallest hashes.
    """
    keys = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string")).dropna()
    chosen = stored(smallest_hashes(keys, per_language), "language-sample")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    sample = stored(texts.join(chosen, ["doc_id", "lang"]).select("lang", "text"), "language-texts")

    vectors = TextVectors(dimensions)

    def bundle(rows: pd.DataFrame) -> pd.DataFrame:
        total = vectors(rows["text"].tolist()).sum(axis=0, dtype=np.float64)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "total": [total]})

    learned = sample.groupBy("lang").applyInPandas(bundle, "lang string, total array<double>").orderBy("lang").collect()
    learned = [r for r in learned if any(r.total)]
    totals = np.array([r.total for r in learned]).reshape(-1, dimensions)
    return LanguageModel(vectors, [r.lang for r in learned],
                         (totals / np.linalg.norm(totals, axis=1, keepdims=True)).astype(np.float32))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the learned language that a text is nearest to, and its cosine (0 to 1).

    ``und`` and 0 for a null text or one without letters.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text.cast("string"))
