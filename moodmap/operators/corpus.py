"""Corpus preparation: English posts, text cleaning, tokens and the labelled corpus."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions import text as T
from moodmap.session import collect_bounded

#: Upper bound on lexicon-derived word lists shipped inside expressions.
MAX_WORD_LIST = 100_000


def distinct_posts(archived: DataFrame) -> DataFrame:
    """One row per post id; stored copies of a post are identical.

    Because copies are whole-row duplicates, a hash ``distinct`` after
    partitioning by ``id`` removes them without the sort that keeping the first
    row per id would need. The result stays hash-partitioned by ``id``; later
    per-post aggregations reuse that partitioning instead of shuffling again.
    """
    return archived.repartition("id").distinct()


def filter_language(posts: DataFrame, langs: list[str] | None = None,
                    require_text: str = "present") -> DataFrame:
    """Keep rows whose ``lang`` is listed exactly; NULL ``lang`` never matches.

    ``require_text`` is ``any``, ``present`` (text not NULL) or ``nonempty``.
    """
    langs = ["en"] if langs is None else list(langs)
    cond = F.col("lang").isin(langs) if langs else F.lit(False)
    if require_text == "present":
        cond = cond & F.col("text").isNotNull()
    elif require_text == "nonempty":
        cond = cond & F.col("text").isNotNull() & (F.col("text") != "")
    elif require_text != "any":
        raise ValueError(f"unknown require_text {require_text!r}")
    return posts.filter(cond)


CORPUS_COLUMNS = ("id", "text", "user_name")


def english_corpus(archived: DataFrame, columns: tuple | list = CORPUS_COLUMNS) -> DataFrame:
    """English posts with text, one row per id: the corpus every model reads.

    Only ``columns`` are kept; projecting before deduplication lets the scan
    read just those columns (copies agree on every column).
    """
    return distinct_posts(filter_language(archived, ["en"], "present").select(*columns))


def with_clean_text(df: DataFrame, text_col: str = "text", out: str = "clean") -> DataFrame:
    return df.withColumn(out, T.clean_text(F.col(text_col)))


def with_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens",
                min_len: int = 3) -> DataFrame:
    """Tokens of the cleaned text: lowercase word runs of at least ``min_len``."""
    return df.withColumn(out, T.tokenize(T.clean_text(F.col(text_col)), min_len))


def lexicon_terms(lexicon: DataFrame, kind: str) -> list[str]:
    """Terms of one lexicon kind; the lexicon is a fixed, small word list."""
    rows = collect_bounded(lexicon.filter(F.col("kind") == kind).select("term"),
                           MAX_WORD_LIST, f"lexicon kind {kind}")
    return sorted(r.term for r in rows)


def remove_stopwords(df: DataFrame, stop_words: list[str], col: str = "tokens",
                     out: str = "topic_tokens") -> DataFrame:
    """Drop exact stop-word matches, keeping order and repeats of the rest."""
    remover = StopWordsRemover(inputCol=col, outputCol=out, stopWords=list(stop_words),
                               caseSensitive=True)
    return remover.transform(df)


def with_topic_tokens(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens`` (stop words kept) and ``topic_tokens`` (stop words removed)."""
    return remove_stopwords(with_tokens(df, text_col), lexicon_terms(lexicon, "stop"))


def mark_negation(tokens: Column, negators: list[str], suffix: str = "_NEG") -> Column:
    """Suffix every token after the first negation cue, to the end of the post.

    Cues are the listed negators and any token containing ``n't``; the first
    cue stays unmarked and later cues are marked like other tokens.
    """
    neg = F.array(*[F.lit(w) for w in negators]) if negators else F.array().cast("array<string>")

    def is_cue(t: Column) -> Column:
        return F.array_contains(neg, t) | t.contains("n't")

    cue_positions = F.filter(F.transform(tokens, lambda t, i: F.when(is_cue(t), i)),
                             lambda i: i.isNotNull())
    # Cut at the first cue: inside a transform its position would be sought again for every token.
    unmarked = F.coalesce(F.array_min(cue_positions) + 1, F.size(tokens))
    return F.concat(F.slice(tokens, 1, unmarked),
                    F.transform(F.slice(tokens, unmarked + 1, F.size(tokens)), lambda t: F.concat(t, F.lit(suffix))))


def hydrate_labels(labels: DataFrame, archived: DataFrame) -> DataFrame:
    """Attach stored text to labelled ids, by id, keeping English posts with text.

    Identical label rows collapse; an id labelled twice differently keeps both.
    Posts without a label drop out first, so that only labelled ones are
    deduplicated and joined.
    """
    distinct_labels = labels.select("post_id", "keyword", "sentiment").distinct()
    labelled = archived.join(labels.select(F.col("post_id").alias("id")), "id", "left_semi")
    corpus = english_corpus(labelled, ("id", "text"))
    return (distinct_labels.join(corpus, distinct_labels.post_id == corpus.id)
            .select("keyword", "sentiment", "id", "text"))


def missing_label_ids(labels: DataFrame, archived: DataFrame) -> DataFrame:
    """Distinct labelled ids that have no stored post at all."""
    return (labels.select(F.col("post_id").alias("id")).distinct()
            .join(archived.select("id"), "id", "left_anti"))


def to_corpus(archived: DataFrame) -> DataFrame:
    """Unlabelled English posts in the labelled-corpus layout."""
    return english_corpus(archived, ("id", "text")).select(
        F.lit(None).cast("string").alias("keyword"),
        F.lit(None).cast("string").alias("sentiment"),
        "id", "text")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per post, the score row with the latest ``scored_at`` among successful calls."""
    ok = scores.filter(F.col("score").isNotNull())
    return (ok.groupBy("post_id")
            .agg(F.max_by(F.struct("score", "magnitude"), F.col("scored_at")).alias("s"))
            .select("post_id", "s.score", "s.magnitude"))


def attach_scores(corpus: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join the latest successful outside score; unscored rows stay with NULLs."""
    best = latest_scores(scores)
    return (corpus.join(best, corpus.id == best.post_id, "left")
            .select("text", "sentiment", "id", "score", "magnitude", "keyword"))


def filter_labelled(scored: DataFrame, labels: list[str], require_scores: bool = False) -> DataFrame:
    """Keep rows whose gold label is in ``labels``, optionally only scored ones."""
    cond = F.col("sentiment").isin(list(labels))
    if require_scores:
        cond = cond & F.col("score").isNotNull() & F.col("magnitude").isNotNull()
    return scored.filter(cond)
