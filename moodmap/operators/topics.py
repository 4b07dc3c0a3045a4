"""Topic models as tables and the operators that read them.

A topic model is the long table ``(topic_id, term_id, term, weight)`` with
``weight = p(term | topic)``. Topic counts are small (k rows of metadata), but
the term side grows with the vocabulary, so term-level work stays in joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmap.session import collect_bounded

MAX_TOPICS = 10_000


def fixed_topic_model(vocab: DataFrame, k: int = 10, max_terms: int = 1000, boost: float = 200.0) -> DataFrame:
    """A deterministic model for checking the topic dataflow without fitting.

    Terms are the vocabulary ids below ``max_terms``. The raw weight of a term
    in topic ``t`` is ``boost * cf`` when ``term_id mod k = t`` and ``cf``
    otherwise; each topic is normalised to sum 1.
    """
    terms = vocab.filter(F.col("term_id") < max_terms).select("term_id", "term", "cf")
    topics = terms.select("term_id", "term", "cf",
                          F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic_id"))
    raw = topics.withColumn("raw", F.when(F.col("term_id") % k == F.col("topic_id"),
                                          F.col("cf") * boost).otherwise(F.col("cf").cast("double")))
    totals = raw.groupBy("topic_id").agg(F.sum("raw").alias("total"))
    return (raw.join(F.broadcast(totals), "topic_id")
            .select(F.col("topic_id").cast("int").alias("topic_id"), F.col("term_id").cast("int").alias("term_id"),
                    "term", (F.col("raw") / F.col("total")).alias("weight")))


def topic_count(model: DataFrame) -> int:
    rows = collect_bounded(model.select("topic_id").distinct(), MAX_TOPICS, "topics")
    return len(rows)


def term_topic_posterior(model: DataFrame, k: int) -> DataFrame:
    """One row per term: ``q`` = array over topics of ``phi(t, w) / sum_t' phi(t', w)``."""
    wide = (model.groupBy("term")
            .agg(F.map_from_entries(F.collect_list(F.struct("topic_id", "weight"))).alias("m")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda t: F.coalesce(F.col("m")[t], F.lit(0.0)))
    return (wide.select("term", dense.alias("phi"))
            .select("term", F.transform("phi", lambda x: x / F.aggregate("phi", F.lit(0.0), lambda a, b: a + b))
                    .alias("q")))


def infer_topics_fold_in(docs: DataFrame, model: DataFrame, k: int, min_prob: float = 0.01,
                         tokens: str = "topic_tokens", key: str = "id",
                         posterior: DataFrame | None = None) -> DataFrame:
    """``(id, topic_id, weight)`` by averaging ``p(topic | term)`` over the post's known tokens.

    Repeats count; a post without known tokens gets ``1/k`` per topic; weights
    under ``min_prob`` are dropped without renormalising. ``posterior`` may
    pass a precomputed ``term_topic_posterior``.
    """
    post = term_topic_posterior(model, k) if posterior is None else posterior
    exploded = docs.select(key, F.explode_outer(tokens).alias("term"))
    joined = exploded.join(post, "term", "left")
    sums = joined.groupBy(key).agg(
        *[F.sum(F.col("q")[t]).alias(f"s{t}") for t in range(k)],
        F.count("q").alias("n"))
    weights = F.array(*[F.when(F.col("n") > 0, F.col(f"s{t}") / F.col("n")).otherwise(F.lit(1.0 / k))
                        for t in range(k)])
    return (sums.select(key, F.posexplode(weights).alias("topic_id", "weight"))
            .filter(F.col("weight") >= min_prob)
            .select(key, F.col("topic_id").cast("int").alias("topic_id"), "weight"))


def top_terms(model: DataFrame, n: int = 5) -> DataFrame:
    """Per topic the ``n`` highest-weight terms, ties by term, ranked from 1."""
    w = Window.partitionBy("topic_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    return (model.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("topic_id", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def topic_labels(top: DataFrame) -> DataFrame:
    """``(topic_id, terms, label)``: top terms in rank order and joined by ', '."""
    return (top.groupBy("topic_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("r"))
            .select("topic_id", F.transform("r", lambda s: s["term"]).alias("terms"))
            .withColumn("label", F.array_join("terms", ", ")))


def label_topics(doc_topics: DataFrame, top: DataFrame) -> DataFrame:
    """Attach each topic's top terms to post-topic weights."""
    labels = topic_labels(top)
    return (doc_topics.join(F.broadcast(labels), "topic_id")
            .select("id", "topic_id", "weight", "terms", "label"))


def term_relevance(model: DataFrame, vocab: DataFrame, lam: float = 0.5, logs: bool = True) -> DataFrame:
    """``lam * ln phi + (1 - lam) * ln(phi / p(w))``, ranked per topic.

    With ``logs=False`` the same blend is taken without logarithms:
    ``lam * phi + (1 - lam) * phi / p(w)``.
    """
    terms = model.select("term_id").distinct().join(vocab.select("term_id", "cf"), "term_id")
    total = float(terms.agg(F.sum("cf")).first()[0] or 0.0)
    pw = terms.select("term_id", (F.col("cf") / F.lit(total)).alias("pw"))
    phi, lift = F.col("weight"), F.col("weight") / F.col("pw")
    score = (F.lit(lam) * F.log(phi) + F.lit(1 - lam) * F.log(lift)) if logs else \
        (F.lit(lam) * phi + F.lit(1 - lam) * lift)
    rel = model.join(pw, "term_id").select("topic_id", "term", score.alias("relevance"))
    w = Window.partitionBy("topic_id").orderBy(F.col("relevance").desc(), F.col("term").asc())
    return rel.withColumn("rank", F.row_number().over(w).cast("int"))


def topic_distances(model: DataFrame, k: int) -> DataFrame:
    """Jensen-Shannon divergence for every topic pair ``a < b``.

    Terms are exploded into the ``k(k-1)/2`` pairs one term row at a time, so
    the work grows with terms times pairs and no pair table is joined.
    """
    wide = (model.groupBy("term_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("topic_id", "weight"))).alias("m")))
    pairs = [(a, b) for a in range(k) for b in range(a + 1, k)]
    pair_arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    rows = wide.select("m", F.explode(pair_arr).alias("pr"))
    p = F.coalesce(F.col("m")[F.col("pr.a")], F.lit(0.0))
    q = F.coalesce(F.col("m")[F.col("pr.b")], F.lit(0.0))
    mid = (p + q) / 2.0
    term = (F.when(p > 0, p * F.log(p / mid)).otherwise(0.0)
            + F.when(q > 0, q * F.log(q / mid)).otherwise(0.0)) / 2.0
    return (rows.groupBy(F.col("pr.a").alias("topic_a"), F.col("pr.b").alias("topic_b"))
            .agg(F.sum(F.when((p > 0) | (q > 0), term).otherwise(0.0)).alias("jsd"))
            .select(F.col("topic_a").cast("int"), F.col("topic_b").cast("int"), "jsd"))


def principal_coordinates(distances: np.ndarray, axes: int = 2) -> np.ndarray:
    """Points, one per row, whose distances are as close as possible to the given ones.

    On each axis the coordinate largest in absolute value is positive, the
    first on ties. An axis without a positive eigenvalue is 0.
    """
    centring = np.eye(len(distances)) - 1 / len(distances)
    values, vectors = np.linalg.eigh(centring @ (-0.5 * np.square(distances)) @ centring)
    points = vectors[:, ::-1][:, :axes] * np.sqrt(np.maximum(values[::-1][:axes], 0))
    largest = points[np.round(np.abs(points), 12).argmax(axis=0), np.arange(points.shape[1])]
    return points * np.where(largest < 0, -1, 1)


def topic_map(model: DataFrame, vocab: DataFrame, shares: DataFrame, k: int, n: int = 5) -> DataFrame:
    """Each topic's ``n`` most relevant terms, share, distances to all topics and place on a map of them.

    ``shares`` holds ``(topic_id, share)``. Only the k * k distances between
    topics reach the driver.
    """
    spark = model.sparkSession
    distances = np.zeros((k, k))
    for a, b, jsd in collect_bounded(topic_distances(model, k), MAX_TOPICS, "topic pairs"):
        distances[a, b] = distances[b, a] = jsd
    points = np.pad(principal_coordinates(distances), ((0, 0), (0, max(0, 2 - k))))
    places = spark.createDataFrame([(t, distances[t].tolist(), float(points[t, 0]), float(points[t, 1])) for t in range(k)],
                                   "topic_id int, distances array<double>, x double, y double")
    terms = (term_relevance(model, vocab).where(F.col("rank") <= n).groupBy("topic_id")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("terms")))
    return (places.join(terms, "topic_id", "left").join(shares, "topic_id", "left")
            .select("topic_id", "terms", F.coalesce("share", F.lit(0.0)).alias("share"), "distances", "x", "y"))


def topic_term_graph(model: DataFrame, top: DataFrame, scale: float = 100.0) -> tuple[DataFrame, DataFrame]:
    """Edges topic -> top term (weight ``scale * phi``) and the vertex table."""
    edges = top.select("topic_id", "term", (F.col("weight") * scale).alias("weight"))
    vertices = (top.select(F.concat(F.lit("topic:"), F.col("topic_id").cast("string")).alias("vertex"),
                           F.lit("topic").alias("kind"))
                .unionByName(top.select(F.concat(F.lit("term:"), F.col("term")).alias("vertex"),
                                        F.lit("term").alias("kind")))
                .distinct())
    return edges, vertices


def topic_overlap(top: DataFrame, k: int) -> DataFrame:
    """Shared top terms for all topic pairs ``a < b``, zeros included."""
    per_term = top.groupBy("term").agg(F.array_sort(F.collect_set("topic_id")).alias("ts"))
    pairs = per_term.select(F.explode(F.transform("ts", lambda a: F.struct(a.alias("a"), F.col("ts").alias("all"))))
                            .alias("x"))
    shared = (pairs.select(F.col("x.a").alias("topic_a"), F.explode(F.col("x.all")).alias("topic_b"))
              .filter(F.col("topic_a") < F.col("topic_b"))
              .groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("shared")))
    spark = top.sparkSession
    grid = (spark.range(k).select(F.col("id").cast("int").alias("topic_a"))
            .select("topic_a", F.explode(F.sequence(F.col("topic_a") + 1, F.lit(k))).alias("topic_b"))
            .filter(F.col("topic_b") < k))
    return (grid.join(shared, ["topic_a", "topic_b"], "left")
            .select(F.col("topic_a").cast("int"), F.col("topic_b").cast("int"),
                    F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared")))


def top_term_lists(model: DataFrame, k: int, n: int = 5) -> DataFrame:
    """``(topic_id, terms)`` for topics 0 to ``k - 1``, highest weight first; [] for a topic without terms."""
    grid = model.sparkSession.range(k).select(F.col("id").cast("int").alias("topic_id"))
    return (grid.join(topic_labels(top_terms(model, n)), "topic_id", "left")
            .select("topic_id", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


def shared_top_terms(a: DataFrame, b: DataFrame, k: int, n: int = 5) -> DataFrame:
    """For every pair of a topic of model ``a`` and one of model ``b``: both top-term lists and how many they share."""
    left = top_term_lists(a, k, n).select(F.col("topic_id").alias("topic_a"), F.col("terms").alias("terms_a"),
                                          F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic_b"))
    right = top_term_lists(b, k, n).select(F.col("topic_id").alias("topic_b"), F.col("terms").alias("terms_b"))
    return (left.join(right, "topic_b")
            .select("topic_a", "topic_b", "terms_a", "terms_b",
                    F.size(F.array_intersect("terms_a", "terms_b")).cast("long").alias("shared")))


def topic_coherence(docs: DataFrame, lists: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """Adds ``coherence`` to rows with ``terms``: how often a topic's top terms occur in the same posts.

    It is the mean of ``ln((D(a, b) + 1) / D(a))`` over the pairs of terms with
    ``a`` before ``b``, where ``D`` counts the posts holding a term or both.
    Only posts and terms that a list names are paired, within each post; the
    lists' few pairs go to the posts, which aren't shuffled. NULL for lists of
    fewer than two terms.
    """
    ranked = lists.withColumn("_list", F.xxhash64(*[c for c in lists.columns]))
    pairs = (ranked.select("_list", "terms", F.posexplode("terms").alias("i", "a"))
             .select("_list", "a", F.explode(F.slice("terms", F.col("i") + 1, F.size("terms"))).alias("b")))
    wanted = pairs.select("a", "b").distinct()
    words = F.array_distinct(tokens)
    held = docs.select(words.alias("words"), F.explode(words).alias("a"))
    counts = (held.join(F.broadcast(wanted), "a").filter(F.array_contains("words", F.col("b")))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("d")))
    single = counts.filter(F.col("a") == F.col("b")).select("a", F.col("d").alias("da"))
    scored = (pairs.filter(F.col("a") != F.col("b")).join(counts, ["a", "b"], "left").join(single, "a")
              .groupBy("_list").agg(F.avg(F.log((F.coalesce("d", F.lit(0)) + 1.0) / F.col("da"))).alias("coherence")))
    return ranked.join(scored, "_list", "left").drop("_list")
