"""Evaluating sentiment methods against gold labels.

Per-label counts (gold, predicted, both) come from one aggregation pass over
the evaluated rows; ratios are then taken on those few numbers.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.functions.ranking import ordered_index

THREE_LABELS = ["positive", "negative", "neutral"]


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns, stable across runs and retries."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def split_train_test(rows: DataFrame, key: list[str], fraction: float = 0.9, seed: int = 42) -> DataFrame:
    """Adds ``part``: exactly ``int(fraction * N)`` rows are ``train``.

    Rows are ranked by a seeded hash of their key (the key breaks ties), so the
    split does not depend on row order or partitioning.
    """
    n = rows.count()
    n_train = int(fraction * n)
    ranked = ordered_index(rows.withColumn("_h", seeded_hash(seed, *key)),
                           [F.col("_h")] + [F.col(k) for k in key], "_r")
    return ranked.withColumn("part", F.when(F.col("_r") <= n_train, "train").otherwise("test")).drop("_h", "_r")


def accuracy(df: DataFrame, gold: str = "gold", pred: str = "pred") -> DataFrame:
    """``(n, correct, accuracy)``; accuracy is NULL when there are no rows."""
    ok = F.coalesce(F.col(gold) == F.col(pred), F.lit(False))
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"), F.count_if(ok).cast("long").alias("correct")) \
        .select("n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))


def _interval(rng: np.random.Generator, counts: list[int], draws: int) -> tuple[float, float] | tuple[None, None]:
    """95% interval of (first - second count) / n when the n counted rows are drawn anew with replacement.

    The difference depends on the drawn rows only by their counts, and those
    follow a multinomial distribution, so no row is drawn one by one.
    """
    n = sum(counts)
    if not n:
        return None, None
    drawn = rng.multinomial(n, np.array(counts) / n, draws)
    low, high = np.quantile((drawn[:, 0] - drawn[:, 1]) / n, [0.025, 0.975])
    return float(low), float(high)


def method_duels(rows: DataFrame, methods: list[str], gold: str = "gold", seed: int = 42,
                 draws: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Compare the labels that several methods give to the same rows.

    ``rows`` has a column of labels per method; a missing label is wrong. The
    first table has a row per pair of methods: how many rows only one of them
    gets right, the difference in accuracy with its 95% interval, and which
    method is ``better`` where the interval excludes 0. The second has each
    method's accuracy with its interval. One aggregation by which methods are
    right serves both; the driver sees at most 2 to the number of methods rows.
    """
    spark = rows.sparkSession
    methods = sorted(methods)
    right = [F.coalesce(F.col(m) == F.col(gold), F.lit(False)).alias(f"right{i}") for i, m in enumerate(methods)]
    patterns = [(r[:-1], r[-1]) for r in rows.select(*right).groupBy(*[f"right{i}" for i in range(len(methods))]).count().collect()]
    n = sum(count for _, count in patterns)
    rng = np.random.default_rng(seed)
    duels = []
    for (i, a), (j, b) in combinations(enumerate(methods), 2):
        only_a, only_b = (sum(c for p, c in patterns if p[x] and not p[y]) for x, y in ((i, j), (j, i)))
        low, high = _interval(rng, [only_a, only_b, n - only_a - only_b], draws)
        better = None if low is None or low <= 0 <= high else a if low > 0 else b
        duels.append((a, b, n, only_a, only_b, (only_a - only_b) / n if n else None, low, high, better))
    own = []
    for i, method in enumerate(methods):
        correct = sum(c for p, c in patterns if p[i])
        own.append((method, n, correct, correct / n if n else None, *_interval(rng, [correct, 0, n - correct], draws)))
    return (spark.createDataFrame(duels, "method_a string, method_b string, n long, only_a long, only_b long, difference double, "
                                         "low double, high double, better string"),
            spark.createDataFrame(own, "method string, n long, correct long, accuracy double, low double, high double"))


def _label_counts(df: DataFrame, labels: list[str], gold: str, pred: str) -> DataFrame:
    """One pass: per label, rows with that gold label, that prediction, and both; plus ``n``."""
    g, p = F.col(gold), F.col(pred)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, l in enumerate(labels):
        aggs += [F.count_if(g == l).alias(f"s{i}"), F.count_if(p == l).alias(f"p{i}"),
                 F.count_if((g == l) & (p == l)).alias(f"c{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(l).alias("sentiment"), F.col(f"s{i}").alias("support"),
                              F.col(f"p{i}").alias("predicted"), F.col(f"c{i}").alias("correct"))
                     for i, l in enumerate(labels)])
    return wide.select("n", F.explode(rows).alias("x")).select("n", "x.*")


def class_metrics(df: DataFrame, labels: list[str], gold: str = "gold", pred: str = "pred") -> DataFrame:
    """Per label: support, predicted, correct, precision, recall and F1 (NULL when undefined)."""
    out = _label_counts(df, labels, gold, pred).select(
        "sentiment", *[F.col(c).cast("long").alias(c) for c in ("support", "predicted", "correct")])
    precision = F.try_divide(F.col("correct").cast("double"), F.nullif(F.col("predicted"), F.lit(0)))
    recall = F.try_divide(F.col("correct").cast("double"), F.nullif(F.col("support"), F.lit(0)))
    out = out.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"),
                      F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0)))
    return out.withColumn("f1", f1)


def gold_vs_predicted(df: DataFrame, labels: list[str], gold: str = "gold", pred: str = "pred") -> DataFrame:
    """Gold and predicted counts and shares side by side."""
    c = _label_counts(df, labels, gold, pred)
    n = F.nullif(F.col("n"), F.lit(0))
    return c.select("sentiment", F.col("support").cast("long").alias("gold_n"),
                    F.try_divide(F.col("support").cast("double"), n).alias("gold_share"),
                    F.col("predicted").cast("long").alias("pred_n"),
                    F.try_divide(F.col("predicted").cast("double"), n).alias("pred_share"))


def constant_baseline(df: DataFrame, label: str = "neutral", gold: str = "gold") -> DataFrame:
    """Accuracy of always answering ``label``."""
    return (df.agg(F.count(F.lit(1)).cast("long").alias("n"),
                   F.count_if(F.col(gold) == label).cast("long").alias("neutral"))
            .select("n", "neutral", F.try_divide(F.col("neutral").cast("double"),
                                                 F.nullif(F.col("n"), F.lit(0))).alias("accuracy")))


def threshold_sweep(df: DataFrame, grid: list[float], score: str = "compound", gold: str = "gold") -> DataFrame:
    """Accuracy of the symmetric neutral band for each threshold; the best (smallest on ties) is flagged."""
    from moodmap.operators.lexicon import label_by_threshold
    exploded = df.select(score, gold, F.explode(F.array(*[F.lit(float(t)) for t in grid])).alias("t"))
    ok = F.coalesce(label_by_threshold(F.col(score), F.col("t")) == F.col(gold), F.lit(False))
    counts = exploded.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).cast("long").alias("correct"))
    spark = df.sparkSession
    all_t = spark.createDataFrame([(float(t),) for t in grid], "t double")
    out = all_t.join(counts, "t", "left").select("t", "n", F.coalesce("correct", F.lit(0)).cast("long").alias("correct"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("correct").desc(), F.col("t").asc()))
    return out.select("t", "correct",
                      F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
                      (rank == 1).alias("best"))


def magnitude_sweep(scored: DataFrame, gold: str = "sentiment") -> DataFrame:
    """Accuracy of calling scores below a magnitude neutral, for every magnitude that occurs.

    Rows count once per magnitude first; the running sums then go over the
    distinct magnitudes, which the scoring service rounds to one decimal. Rows
    without a score or magnitude are left out.
    """
    from moodmap.operators.lexicon import label_by_sign
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("score", "magnitude")]
    per = scored.filter(known[0] & known[1]).groupBy(F.col("magnitude").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(gold) == "neutral").alias("neutral"),
        F.count_if(F.col(gold) == label_by_sign(F.col("score"))).alias("signed"))
    whole = Window.partitionBy(F.lit(0))
    below = whole.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    correct = (F.coalesce(F.sum("neutral").over(below), F.lit(0)) + F.sum("signed").over(whole)
               - F.coalesce(F.sum("signed").over(below), F.lit(0)))
    out = per.select("t", correct.cast("long").alias("correct"), F.sum("n").over(whole).alias("n"))
    rank = F.row_number().over(whole.orderBy(F.col("correct").desc(), F.col("t").asc()))
    return out.select("t", "correct", (F.col("correct").cast("double") / F.col("n")).alias("accuracy"),
                      (rank == 1).alias("best"))


def score_profile(scored: DataFrame) -> DataFrame:
    """Per gold label: count and min, mean, max of score and magnitude."""
    ok = scored.filter(F.col("score").isNotNull() & F.col("magnitude").isNotNull())
    return ok.groupBy("sentiment").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("score").alias("min_score"), F.avg("score").alias("avg_score"), F.max("score").alias("max_score"),
        F.min("magnitude").alias("min_magnitude"), F.avg("magnitude").alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"))


def score_distribution(rows: DataFrame, measures: list[str], label: str = "sentiment",
                       quantiles: tuple = (0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """``(measure, sentiment, q, n, value)``: quantiles of each measure within each gold label.

    NULL and NaN values don't count. A quantile is one of the values; its rank
    is off by a ten-thousandth of the rows at most. Tasks merge summaries of
    bounded size, so one label may hold most rows.
    """
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = (rows.select(F.col(label).alias("sentiment"), F.explode(each).alias("x")).select("sentiment", "x.measure", "x.value")
              .where(F.col("value").isNotNull() & ~F.isnan("value")))
    found = values.groupBy("measure", "sentiment").agg(F.count("value").alias("n"),
                                                       F.percentile_approx("value", list(quantiles), 10_000).alias("values"))
    q = F.array(*[F.lit(x) for x in quantiles])
    return (found.select("measure", "sentiment", "n", F.explode(F.arrays_zip(q.alias("q"), "values")).alias("x"))
            .select("measure", "sentiment", "x.q", "n", F.col("x.values").alias("value")))


def sample_rows(rows: DataFrame, key: list[str], n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` rows chosen by a seeded hash of their key."""
    h = seeded_hash(seed, *key)
    return rows.orderBy(h, *[F.col(k) for k in key]).limit(n)


def sample_fraction(posts: DataFrame, fraction: float, seed: int = 42, key: str = "id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    The hash is mapped to [0, 1); smaller fractions keep subsets of larger ones.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return posts.filter(u < F.lit(float(fraction)))
