"""Vocabularies and bag-of-words features.

Per-post token statistics are aggregated on ``(id, term)`` first. The corpus
is already hash-partitioned by ``id`` (from deduplication), so that step needs
no shuffle; only the much smaller per-term totals are exchanged, with partial
aggregation before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.functions.ranking import ordered_index


def post_term_counts(docs: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """``(id, term, count)`` for every distinct token of every post."""
    return (docs.select("id", F.explode(tokens).alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("count")))


def term_statistics(docs: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """``(term, cf, df)``: total occurrences and number of posts holding the term."""
    return (post_term_counts(docs, tokens).groupBy("term")
            .agg(F.sum("count").cast("long").alias("cf"), F.count(F.lit(1)).cast("long").alias("df")))


def _numbered(stats: DataFrame) -> DataFrame:
    indexed = ordered_index(stats, [F.col("cf").desc(), F.col("term").asc()], "_rank")
    return indexed.select((F.col("_rank") - 1).cast("int").alias("term_id"), "term", "cf", "df")


def build_vocabulary(docs: DataFrame, min_count: int = 2, tokens: str = "topic_tokens") -> DataFrame:
    """Terms occurring at least ``min_count`` times, ids dense from 0 by (cf desc, term).

    A term counts even when all its occurrences are in one post.
    """
    stats = term_statistics(docs, tokens).filter(F.col("cf") >= min_count)
    return _numbered(stats)


def bounded_vocabulary(docs: DataFrame, n_docs: int, min_df: int = 2, max_df: float = 0.95,
                       max_terms: int = 1000, tokens: str = "topic_tokens") -> DataFrame:
    """Terms within document-frequency bounds, capped at the ``max_terms`` most frequent."""
    stats = (term_statistics(docs, tokens)
             .filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs))))
    top = stats.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(max_terms)
    return _numbered(top)


def term_counts(docs: DataFrame, vocab: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """Bag of words: ``(id, term_id, count)`` for vocabulary terms with count >= 1."""
    counts = post_term_counts(docs, tokens)
    return (counts.join(vocab.select("term", "term_id"), "term")
            .select("id", "term_id", F.col("count").cast("long").alias("count")))


def presence_features(docs: DataFrame, vocab: DataFrame, tokens: str = "tokens",
                      out: str = "term_ids", key: str = "id") -> DataFrame:
    """``(key, term_ids)``: distinct vocabulary ids of the post's tokens, ascending, [] if none."""
    exploded = docs.select(key, F.explode_outer(F.array_distinct(tokens)).alias("term"))
    matched = exploded.join(vocab.select("term", "term_id"), "term", "left")
    return (matched.groupBy(key)
            .agg(F.array_sort(F.collect_list("term_id")).alias(out)))


def prune_tokens(docs: DataFrame, vocab: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """Keep only vocabulary tokens, in order with repeats; emptied posts keep ``[]``."""
    exploded = docs.select("id", F.posexplode_outer(tokens).alias("pos", "term"))
    known = vocab.select("term", F.lit(True).alias("_known"))
    matched = exploded.join(known, "term", "left")
    kept = F.when(F.col("_known"), F.struct("pos", "term"))
    return (matched.groupBy("id")
            .agg(F.array_sort(F.collect_list(kept)).alias("_kept"))
            .select("id", F.transform("_kept", lambda s: s["term"]).alias("tokens")))


def tfidf(docs: DataFrame, vocab: DataFrame, n_docs: int, tokens: str = "topic_tokens") -> DataFrame:
    """``count * (ln((1+N)/(1+df)) + 1)``, L2-normalised per post."""
    counts = post_term_counts(docs, tokens).join(vocab.select("term", "term_id", "df"), "term")
    raw = counts.select("id", "term_id",
                        (F.col("count") * (F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1.0)) + 1.0))
                        .alias("raw"))
    norms = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, "id").select("id", "term_id", (F.col("raw") / F.col("norm")).alias("weight"))


def token_counts(docs: DataFrame, tokens: str = "topic_tokens") -> DataFrame:
    """True total occurrences of every distinct token."""
    return (docs.select(F.explode(tokens).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("n")))


def raw_word_counts(posts: DataFrame) -> DataFrame:
    """Words split on the space character, stripped of non-alphanumerics, case kept."""
    words = posts.select(F.explode(F.split("text", " ")).alias("piece"))
    cleaned = words.select(F.regexp_replace("piece", r"[^\p{L}\p{N}]", "").alias("word"))
    return (cleaned.filter(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("n")))
