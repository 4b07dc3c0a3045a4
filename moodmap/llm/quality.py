"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal density over transformed statistics of the text. Its
covariance is shrunk towards the pooled one, and its Cholesky factor is kept,
so scoring a document takes one product per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import fresh, stored
from moodmap.llm.words import byte_chunks, hashed_words

_UPPER, _LOWER, _DIGIT, _STOP, _OTHER, _LINE, _BLANK = range(7)


def _kinds() -> np.ndarray:
    kinds = np.where(np.arange(256) > 32, _OTHER, _BLANK).astype(np.uint8)
    kinds[[*range(97, 123), *range(128, 256)]] = _LOWER
    kinds[65:91], kinds[48:58], kinds[10] = _UPPER, _DIGIT, _LINE
    kinds[[ord(c) for c in ".,;:?'-\""]] = _STOP
    return kinds


_KINDS = _kinds()
#: What is measured of a text, in this order.
STATISTICS = ("log words", "letters a word", "upper case", "digits", "stops", "symbols", "lines", "repeats of the last word",
              "repeated words", "spread of word lengths")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with ``STATISTICS``; shares are square roots, which evens out their spread."""
    rows = []
    for _, raw, bounds in byte_chunks(texts):
        hashes, starts, at = hashed_words(raw, bounds)
        kinds = _KINDS[raw]
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))])[:len(hashes) + 1]
        per_word = np.add.reduceat(kinds <= _LOWER, starts, dtype=np.int64) if len(starts) else starts
        for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            own = kinds[bounds[k]:bounds[k + 1]]
            upper, lower, digits, stops, symbols, lines = (np.count_nonzero(own == kind) for kind in range(_BLANK))
            letters = upper + lower
            n, size = max(1, b - a), max(1, letters + digits + stops + symbols)
            shares = (upper / max(1, letters), digits / size, stops / size, symbols / size, lines / n,
                      (again[b] - again[min(a + 1, b)]) / n, 1 - len(np.unique(hashes[a:b])) / n if b > a else 0.0)
            rows.append((np.log1p(b - a), letters / n, *np.sqrt(shares), np.log1p(per_word[a:b].std()) if b > a else 0.0))
    return np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class Density:
    """Normal density of one class: mean, inverse Cholesky factor of the covariance, log of the scale."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    def log(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Densities of bad and good documents."""

    bad: Density
    good: Density

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher: good is likelier."""
        return 1 / (1 + np.exp(np.clip(self.bad.log(statistics) - self.good.log(statistics), -500, 500)))


def fit_densities(statistics: np.ndarray, good: np.ndarray, shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes; ``shrinkage`` is the pooled covariance's weight in each class's own."""
    classes = [statistics[~good], statistics[good]]
    if min(map(len, classes)) < 2:
        raise ValueError("at least two labelled documents of each class are needed")
    centred = np.concatenate([c - c.mean(axis=0) for c in classes])
    pooled = centred.T @ centred / len(centred)
    pooled += np.diag(np.diag(pooled) * 1e-3 + 1e-6)
    densities = []
    for rows in classes:
        own = np.cov(rows, rowvar=False, bias=True)
        factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)
        share = len(rows) / len(statistics)
        densities.append(Density(rows.mean(axis=0), np.linalg.inv(factor), np.log(share) - np.log(np.diag(factor)).sum()))
    return QualityModel(*densities)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                shrinkage: float = 0.1) -> QualityModel | None:
    """Learn quality from labelled documents.

    ``labels`` holds doc_id and quality (1 good, 0 bad); rows with another
    quality are ignored. At most ``max_labelled`` labels are used, those whose
    ids have the smallest hashes. Only the text is looked at. None if either
    class has fewer than two documents: then nothing speaks against any text.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_labelled))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(stored(chosen, "quality-labels"), "doc_id").select("doc_id", "good", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(text_statistics(batch.column(2)).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), batch.column(1), found], ["doc_id", "good", "found"])

    found = rows.mapInArrow(measure, "doc_id long, good boolean, found array<double>").toPandas()
    found = found.sort_values(["doc_id", "good"])
    good = found["good"].to_numpy(bool)
    if min(good.sum(), (~good).sum()) < 2:
        return None
    return fit_densities(np.stack(found["found"].to_list()), good, shrinkage)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """How likely a text is good, from 0 to 1; null counts as empty. Without a model, 1."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_statistics(texts)))

    return score(text.cast("string"))


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    score = fresh(docs, "score")
    return docs.withColumn(score, quality_score(F.col("text"), model)).where(F.col(score) >= threshold).drop(score)
