"""Jobs over the English corpus: text, tokens, vocabularies and features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions import text as T
from moodmap.operators import corpus as C
from moodmap.operators import evaluation as E
from moodmap.operators import reports as R
from moodmap.operators import vocabulary as V
from moodmap.plans.common import corpus_docs, models, tables
from moodmap.session import output_dir
from moodmap.sources import files


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text of every English post, as the live analysis sees it."""
    posts = C.english_corpus(tables(spark, base_dir).archived_posts, ("id", "text"))
    return posts.select("id", T.clean_text(F.col("text")).alias("clean"))


def tokenize_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowercase word tokens (three or more characters) of every English post."""
    return corpus_docs(spark, base_dir).select("id", "tokens")


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic tokens: the tokens without lexicon stop words, order and repeats kept."""
    return corpus_docs(spark, base_dir).select("id", F.col("topic_tokens").alias("tokens"))


def mark_negation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with ``_NEG`` marks after the first negation cue."""
    t = tables(spark, base_dir)
    negators = C.lexicon_terms(t.lexicon, "negator")
    docs = corpus_docs(spark, base_dir)
    return docs.select("id", C.mark_negation(F.col("tokens"), negators).alias("tokens"))


def build_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared vocabulary (saved with the model bundle that uses it)."""
    from moodmap.sources import bundle
    m = models(spark, base_dir)
    bundle.save_vocabulary(m.vocab, os.path.join(output_dir(spark, "vocabulary"), "vocabulary"))
    return m.vocab


def bounded_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary for factorisation: document-frequency bounds, 1,000 most frequent terms."""
    docs = corpus_docs(spark, base_dir)
    return V.bounded_vocabulary(docs, docs.count())


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag-of-words counts over the shared vocabulary."""
    return V.term_counts(corpus_docs(spark, base_dir), models(spark, base_dir).vocab)


def presence_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vocabulary ids per post: the classifier features."""
    return V.presence_features(corpus_docs(spark, base_dir), models(spark, base_dir).vocab)


def tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights over the bounded vocabulary, L2-normalised per post."""
    docs = corpus_docs(spark, base_dir)
    n = docs.count()
    return V.tfidf(docs, V.bounded_vocabulary(docs, n), n)


def prune_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic tokens restricted to the vocabulary; emptied posts keep ``[]``."""
    return V.prune_tokens(corpus_docs(spark, base_dir), models(spark, base_dir).vocab)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total occurrences of every topic token."""
    return V.token_counts(corpus_docs(spark, base_dir))


def raw_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw words over all stored texts, every language, case kept."""
    stored = tables(spark, base_dir).archived_posts.filter(F.col("text").isNotNull())
    return V.raw_word_counts(C.distinct_posts(stored.select("id", "text")))


def corpus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, empties, tokens, distinct terms, vocabulary sizes and non-zero cells."""
    docs = corpus_docs(spark, base_dir)
    vocab = models(spark, base_dir).vocab
    n_docs = docs.count()
    counts = V.term_counts(docs, vocab)
    stats = docs.agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("topic_tokens")).alias("tokens")).first()
    nonzero_docs = counts.select("id").distinct().count()
    row = dict(docs=n_docs, empty_docs=n_docs - nonzero_docs, tokens=int(stats["tokens"] or 0),
               distinct_terms=V.token_counts(docs).count(), vocabulary=vocab.count(),
               bounded_vocabulary=V.bounded_vocabulary(docs, n_docs).count(), nonzeros=counts.count())
    cols = ["docs", "empty_docs", "tokens", "distinct_terms", "vocabulary", "bounded_vocabulary", "nonzeros"]
    return spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def filter_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows in English with text present, copies kept."""
    return C.filter_language(tables(spark, base_dir).archived_posts, ["en"], "present")


def to_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled English posts in the labelled-corpus layout."""
    return C.to_corpus(tables(spark, base_dir).archived_posts)


def hydrate_labelled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled ids joined to their English posts; writes the CSV and the missing ids."""
    t = tables(spark, base_dir)
    rows = labelled_rows(spark, base_dir)
    out = output_dir(spark, "labelled_corpus")
    files.write_corpus_csv(rows, os.path.join(out, "corpus_csv"))
    C.missing_label_ids(t.sentiment_labels, t.archived_posts).write.parquet(os.path.join(out, "missing_ids"))
    return rows


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled corpus, hydrated from the shared English corpus."""
    t = tables(spark, base_dir)
    return C.hydrate_labels(t.sentiment_labels, t.archived_posts)


def attach_hosted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with the latest successful outside score; writes the scored CSV."""
    scored = C.attach_scores(labelled_rows(spark, base_dir), tables(spark, base_dir).hosted_scores)
    files.write_corpus_csv(scored, os.path.join(output_dir(spark, "scored_corpus"), "csv"), header=True)
    return scored


def filter_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-label subset of the scored corpus, scored rows only."""
    scored = C.attach_scores(labelled_rows(spark, base_dir), tables(spark, base_dir).hosted_scores)
    return C.filter_labelled(scored, ["positive", "negative", "neutral"], require_scores=True)


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold label counts and shares in the labelled corpus."""
    return R.label_distribution(labelled_rows(spark, base_dir))


def keyword_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts per search keyword in the label list."""
    return R.keyword_label_distribution(tables(spark, base_dir).sentiment_labels)


def export_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each English post's text as a JSON string literal; writes one line per post."""
    stored = C.filter_language(tables(spark, base_dir).archived_posts, ["en"], "nonempty")
    posts = C.distinct_posts(stored.select("id", "text"))
    lines = files.text_lines(posts)
    files.write_text_lines(lines, os.path.join(output_dir(spark, "text_lines"), "lines"))
    return lines


def _matrix_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = corpus_docs(spark, base_dir)
    vocab = models(spark, base_dir).vocab
    return files.matrix_market_lines(V.term_counts(docs, vocab), docs.select("id"), vocab.count())


def export_term_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag-of-words counts as Matrix Market lines; writes the file in line order."""
    lines = _matrix_lines(spark, base_dir)
    files.write_matrix_market(lines, os.path.join(output_dir(spark, "term_matrix"), "matrix.mm"))
    return lines


def term_matrix_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the term matrix and reads the entries back."""
    path = os.path.join(output_dir(spark, "term_matrix"), "matrix.mm")
    files.write_matrix_market(_matrix_lines(spark, base_dir), path)
    return files.read_matrix_market(spark, path)


def corpus_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled and unlabelled corpus written as quoted CSV and read back."""
    rows = labelled_rows(spark, base_dir).unionByName(to_corpus(spark, base_dir))
    path = os.path.join(output_dir(spark, "corpus_csv"), "csv")
    files.write_corpus_csv(rows, path)
    return files.read_corpus_csv(spark, path)


def sample_posts(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of post ids."""
    posts = C.distinct_posts(tables(spark, base_dir).archived_posts.select("id"))
    return E.sample_fraction(posts, fraction, seed)


def sample_rows(spark: SparkSession, base_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """200 labelled rows chosen by a seeded hash, for inspection."""
    return E.sample_rows(labelled_rows(spark, base_dir), ["id", "keyword", "sentiment"], n, seed)
