"""Mixing of sources to target weights by Poisson replication, in DataFrame operations only.

Every document is repeated a random number of times whose mean is its source's
rate: the source's target share over its actual share. The number follows from
a hash of the document by inverting the Poisson distribution, so every run and
retry repeats it alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import fresh, stored

#: Greatest mean of one inverted distribution; a greater one is split into equal parts of at most this.
LARGEST_MEAN = 16.0


def _inverted(mean: Column, uniform: Column) -> Column:
    """The least n for which a Poisson distribution's cumulative probability exceeds ``uniform`` (0 to 1)."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("total"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.when(uniform >= state["total"], F.struct(p.alias("p"), (state["total"] + p).alias("total"),
                                                          (state["n"] + 1).alias("n"))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(80)), start, step)["n"]


def poisson(mean: Column, seed: Column) -> Column:
    """A Poisson distributed number that follows from ``seed``, a hash.

    Poisson numbers add up to a Poisson number, so a great mean is the sum of
    several small ones, each with a hash of its own.
    """
    parts = F.greatest(F.lit(1), F.ceil(mean / LARGEST_MEAN).cast("int"))

    def add(total: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, part), 11).cast("double") / float(1 << 53)
        return total + _inverted(mean / parts, uniform)

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), add)


def source_rates(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None,
                 smoothing: float = 0.5) -> DataFrame:
    """Mean repetitions (source, rate) that bring the sources to their target weights.

    Sizes are characters of text. ``weights`` are target shares by source, up
    to a factor; a source that isn't named gets none of the mixture. Without
    weights, a source's share is its size to the power of ``smoothing``, which
    favours small ones. The mixture is as large as the input on average. A null
    source counts as one source, which ``weights`` can't name. A source without
    text has rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(smoothing))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights can't be negative")
        named = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        target = F.coalesce(F.create_map(*named)[F.col("source")] if named else F.lit(0.0), F.lit(0.0))
    sizes = stored(sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0)), "source-sizes")
    both = sizes.agg(F.sum("size").alias("size"), F.sum("target").alias("target")).first()
    factor = (both.size or 0.0) / both.target if both.target else 0.0
    return stored(sizes.select("source", F.when(F.col("size") > 0, F.col("target") * factor / F.col("size"))
                               .otherwise(0.0).alias("rate")), "source-rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, smoothing: float = 0.5) -> DataFrame:
    """``docs`` with every row repeated by its source's rate (see ``source_rates``), in random order.

    All columns stay; one more, ``copy`` (with underscores before it if that
    name is taken), numbers a row's copies from 1. Repeated rows are repeated
    alike. Copies are dealt to partitions and sorted within them by hash, so
    neither a source nor a document's copies stay together.
    """
    source, rate, key, copy = (fresh(docs, n) for n in ("_source", "_rate", "_key", "copy"))
    rates = source_rates(docs, "source", weights, smoothing).select(F.col("source").alias(source), F.col("rate").alias(rate))
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.col("text"))
    found = docs.join(rates, docs["source"].eqNullSafe(F.col(source)))
    copies = (found.withColumn(copy, poisson(F.col(rate), hashed)).where(F.col(copy) > 0)
              .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
              .withColumn(key, F.xxhash64(F.lit(seed + 1), F.col("doc_id").cast("string"), F.col(copy), F.length("text"))))
    return copies.repartition(F.col(key)).sortWithinPartitions(key).select(*docs.columns, copy)
