"""Naive Bayes sentiment classifiers over boolean presence features.

Training reduces to counts per ``(label, term)`` with partial aggregation.
The per-label totals are a handful of rows, so they travel as literals; the
model itself stays a table (labels x vocabulary) and scoring joins it to the
exploded features, letting adaptive execution broadcast it when it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.session import collect_bounded

MAX_LABELS = 1000


def _label_counts(train: DataFrame, label: str) -> list:
    rows = collect_bounded(train.groupBy(label).count(), MAX_LABELS, "label set")
    return sorted(((r[label], r["count"]) for r in rows if r[label] is not None), key=lambda x: x[0])


def _label_term_counts(train: DataFrame, label: str, features: str) -> DataFrame:
    return (train.select(F.col(label).alias("sentiment"), F.explode(F.array_distinct(features)).alias("term_id"))
            .groupBy("sentiment", "term_id").agg(F.count(F.lit(1)).alias("d")))


def _dense(vocab_ids: DataFrame, labels: list[str], id_col: str) -> DataFrame:
    """Every (label, term) pair: the model covers terms unseen in training too."""
    return vocab_ids.select(F.explode(F.array(*[F.lit(l) for l in labels])).alias("sentiment"), id_col)


def fit_multinomial_nb(train: DataFrame, vocab: DataFrame, label: str = "sentiment",
                       features: str = "term_ids", id_col: str = "term_id") -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing over boolean features.

    ``log_prior = ln(n_c / N)`` (unsmoothed) and
    ``log_theta = ln((d_cw + 1) / (sum_w d_cw + |V|))``.
    """
    # Per label: rows, and the sum over terms of d_cw, which is the number of
    # (row, distinct feature) pairs of that label; one small aggregate.
    stats = collect_bounded(train.groupBy(F.col(label).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size(F.array_distinct(features))).alias("total")),
        MAX_LABELS, "label set")
    counts = sorted((r.sentiment, r.n) for r in stats if r.sentiment is not None)
    totals = {r.sentiment: r.total for r in stats}
    n_total = sum(c for _, c in counts)
    labels = [l for l, _ in counts]
    d = _label_term_counts(train, label, features).withColumnRenamed("term_id", id_col)
    v_size = vocab.count()
    prior = F.create_map(*[x for l, c in counts for x in (F.lit(l), F.lit(math.log(c / n_total)))])
    denom = F.create_map(*[x for l in labels for x in (F.lit(l), F.lit(float((totals.get(l) or 0) + v_size)))])
    dense = _dense(vocab.select(id_col), labels, id_col)
    return (dense.join(d, ["sentiment", id_col], "left")
            .select("sentiment", id_col,
                    prior[F.col("sentiment")].alias("log_prior"),
                    F.log((F.coalesce(F.col("d"), F.lit(0)) + 1.0) / denom[F.col("sentiment")]).alias("log_theta")))


def fit_bernoulli_nb(train: DataFrame, vocab: DataFrame, label: str = "sentiment",
                     features: str = "term_ids", id_col: str = "term_id") -> DataFrame:
    """Bernoulli naive Bayes: absent terms are evidence too.

    ``log_prior = ln((n_c + 0.5) / (N + 0.5 L))``, ``p_cw = (d_cw + 0.5) / (n_c + 1)``.
    """
    counts = _label_counts(train, label)
    n_total = sum(c for _, c in counts)
    n_labels = len(counts)
    labels = [l for l, _ in counts]
    d = _label_term_counts(train, label, features).withColumnRenamed("term_id", id_col)
    prior = F.create_map(*[x for l, c in counts for x in
                           (F.lit(l), F.lit(math.log((c + 0.5) / (n_total + 0.5 * n_labels))))])
    n_c = F.create_map(*[x for l, c in counts for x in (F.lit(l), F.lit(float(c)))])
    dense = _dense(vocab.select(id_col), labels, id_col)
    p = (F.coalesce(F.col("d"), F.lit(0)) + 0.5) / (n_c[F.col("sentiment")] + 1.0)
    return (dense.join(d, ["sentiment", id_col], "left")
            .select("sentiment", id_col, prior[F.col("sentiment")].alias("log_prior"),
                    F.log(p).alias("log_p"), F.log(1.0 - p).alias("log_absent")))


def best_label(scores: dict[str, Column]) -> Column:
    """Label of the highest score after rounding to 9 places; ties alphabetical."""
    rounded = {l: F.round(s, 9) for l, s in scores.items()}
    best = F.greatest(*rounded.values()) if len(rounded) > 1 else list(rounded.values())[0]
    expr = None
    for l in sorted(rounded):
        cond = rounded[l] == best
        expr = F.when(cond, F.lit(l)) if expr is None else expr.when(cond, F.lit(l))
    return expr


def _wide(model: DataFrame, id_col: str, value: str, labels: list[str]) -> DataFrame:
    """One row per term with one column per label."""
    return (model.groupBy(id_col).pivot("sentiment", labels).agg(F.first(value)))


def model_labels(model: DataFrame) -> list[tuple[str, float]]:
    rows = collect_bounded(model.groupBy("sentiment").agg(F.first("log_prior").alias("p")),
                           MAX_LABELS, "model labels")
    return sorted((r.sentiment, r.p) for r in rows)


def scoring_table(model: DataFrame, id_col: str = "term_id") -> tuple[DataFrame, list]:
    """The multinomial model as one row per term with a ``log_theta`` column per label, and the priors."""
    labels = model_labels(model)
    return _wide(model, id_col, "log_theta", [l for l, _ in labels]), labels


def predict_multinomial(docs: DataFrame, model: DataFrame, features: str = "term_ids",
                        id_col: str = "term_id", key: str = "id",
                        scoring: tuple[DataFrame, list] | None = None) -> DataFrame:
    """``(key, sentiment)``: argmax of ``log_prior + sum log_theta`` over present terms.

    A post without known terms scores its prior only, so it gets the majority
    label (ties alphabetical). ``scoring`` may pass a precomputed ``scoring_table``.
    """
    wide, labels = scoring if scoring is not None else scoring_table(model, id_col)
    names = [l for l, _ in labels]
    exploded = docs.select(key, F.explode_outer(F.array_distinct(features)).alias(id_col))
    joined = exploded.join(wide, id_col, "left")
    sums = joined.groupBy(key).agg(*[F.sum(F.col(f"`{l}`")).alias(f"s_{i}") for i, l in enumerate(names)])
    scores = {l: F.lit(p) + F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) for i, (l, p) in enumerate(labels)}
    return sums.select(key, best_label(scores).alias("sentiment"))


def predict_bernoulli(docs: DataFrame, model: DataFrame, features: str = "term_ids",
                      id_col: str = "term_id", key: str = "id") -> DataFrame:
    """``(key, sentiment)`` under a Bernoulli model: prior, all absences, then present terms."""
    labels = model_labels(model)
    names = [l for l, _ in labels]
    absent = {r.sentiment: r.a for r in collect_bounded(
        model.groupBy("sentiment").agg(F.sum("log_absent").alias("a")), MAX_LABELS, "model labels")}
    delta = model.withColumn("delta", F.col("log_p") - F.col("log_absent"))
    wide = _wide(delta, id_col, "delta", names)
    exploded = docs.select(key, F.explode_outer(F.array_distinct(features)).alias(id_col))
    joined = exploded.join(wide, id_col, "left")
    sums = joined.groupBy(key).agg(*[F.sum(F.col(f"`{l}`")).alias(f"s_{i}") for i, l in enumerate(names)])
    scores = {l: F.lit(p + absent[l]) + F.coalesce(F.col(f"s_{i}"), F.lit(0.0))
              for i, (l, p) in enumerate(labels)}
    return sums.select(key, best_label(scores).alias("sentiment"))


def predict_across_groups(rows: DataFrame, labels: list[str], vocab_size: int, group: str,
                          label: str = "sentiment", features: str = "term_ids", doc: str = "id") -> DataFrame:
    """``(held, doc, predicted)``: each row's label under the multinomial model of all other groups.

    ``held`` is a struct of the group, so that rows without one form a group
    too. The model of a group is fitted on every row but those whose document
    occurs in the group. No model is built per group: the counts of the left-out
    rows are taken off the counts of all rows, for just the terms that the
    group's documents hold. ``predicted`` is NULL where no row is left to learn from.
    """
    base = rows.select(F.struct(F.col(group)).alias("held"), doc, F.col(label).alias("label"),
                       F.array_distinct(features).alias("f"))

    def stats(prefix: str) -> list[Column]:
        return [c for i, l in enumerate(labels) for c in (
            F.count_if(F.col("label") == l).alias(f"{prefix}n{i}"),
            F.sum(F.when(F.col("label") == l, F.size("f")).otherwise(0)).alias(f"{prefix}t{i}"))]

    def term_stats(prefix: str) -> list[Column]:
        return [F.count_if(F.col("label") == l).alias(f"{prefix}{i}") for i, l in enumerate(labels)]

    total = base.agg(*stats("")).first()
    members = base.select("held", doc, "f").dropDuplicates(["held", doc])
    left_out = members.select("held", doc).join(base.select(doc, "label", "f"), doc)
    by_term = base.select("label", F.explode("f").alias("w")).groupBy("w").agg(*term_stats("d"))
    out_term = (left_out.select("held", "label", F.explode("f").alias("w"))
                .groupBy("held", "w").agg(*term_stats("e")))
    terms = (members.select("held", doc, F.explode_outer("f").alias("w"))
             .join(by_term, "w", "left").join(out_term, ["held", "w"], "left"))
    sums = terms.groupBy("held", doc).agg(
        F.count("w").alias("m"),
        *[F.sum(F.log(F.col(f"d{i}") - F.col(f"e{i}") + 1.0)).alias(f"s{i}") for i in range(len(labels))])
    scored = sums.join(left_out.groupBy("held").agg(*stats("x")), "held")
    seen = [F.lit(total[f"n{i}"] or 0) - F.col(f"xn{i}") for i in range(len(labels))]
    n = sum(seen[1:], seen[0])
    scores = {}
    for i, l in enumerate(labels):
        size = F.lit(total[f"t{i}"] or 0) - F.col(f"xt{i}") + F.lit(float(vocab_size))
        words = F.when(F.col("m") > 0, F.col(f"s{i}") - F.col("m") * F.log(size)).otherwise(0.0)
        scores[l] = F.when(seen[i] > 0, F.log(seen[i] / n) + words)
    return scored.select("held", doc, best_label(scores).alias("predicted"))
