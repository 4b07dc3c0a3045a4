"""The combined analysis: fit the shared models and label every post.

``fit_models`` builds the vocabulary from the English archive, the
multinomial classifier from the labelled corpus and the fixed topic model;
``analyze`` turns posts into analysis records (sentiment, topic mixture with
each topic's top terms, text and author).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.operators import bayes, corpus, topics, vocabulary
from moodmap.session import checkpointed, collect_bounded

TOPIC_MAP_TYPE = "map<int,struct<probability:double,terms:array<string>>>"


@dataclass
class Models:
    """Everything the live analysis needs, as tables plus parameters."""
    vocab: DataFrame          # term_id, term, cf, df
    classifier: DataFrame     # sentiment, term_id, log_prior, log_theta
    topic_model: DataFrame    # topic_id, term_id, term, weight
    top: DataFrame            # topic_id, rank, term, weight
    k: int
    stop_words: list
    min_prob: float = 0.01
    window: int = 200
    _derived: dict | None = None

    def derived(self) -> dict:
        """What the models say of each term, derived once: label scores (with the labels'
        priors), topic posterior, and both side by side; and the terms that name each topic."""
        if self._derived is None:
            wide, priors = bayes.scoring_table(self.classifier)
            wide, posterior = checkpointed(wide), checkpointed(topics.term_topic_posterior(self.topic_model, self.k))
            scores = F.array(*[F.col(f"`{label}`") for label, _ in priors])
            terms = (self.vocab.select("term_id", "term").join(wide, "term_id", "left").join(posterior, "term", "left")
                     .select("term", scores.alias("scores"), "q"))
            names = {r.topic_id: r.terms for r in collect_bounded(topics.topic_labels(self.top), topics.MAX_TOPICS, "topics")}
            self._derived = dict(scoring=(wide, priors), posterior=posterior, terms=checkpointed(terms), names=names)
        return self._derived


def prepared_corpus(archived: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, list]:
    """English corpus with ``tokens`` and ``topic_tokens``; also returns the stop list."""
    stops = corpus.lexicon_terms(lexicon, "stop")
    docs = corpus.remove_stopwords(corpus.with_tokens(corpus.english_corpus(archived)), stops)
    return docs, stops


def labelled_features(labels: DataFrame, archived: DataFrame, vocab: DataFrame) -> DataFrame:
    """Hydrated labelled rows with their presence features (``term_ids``); only labelled posts are tokenized."""
    rows = corpus.hydrate_labels(labels, archived)
    texts = corpus.with_tokens(rows.select("id", "text").dropDuplicates(["id"]))
    return rows.join(vocabulary.presence_features(texts, vocab), "id")


def fit_models(archived: DataFrame, labels: DataFrame, lexicon: DataFrame, k: int = 10,
               docs: DataFrame | None = None) -> Models:
    """Vocabulary, classifier and fixed topic model; ``docs`` may pass a prepared corpus."""
    prepared, stops = prepared_corpus(archived, lexicon)
    docs = prepared if docs is None else docs
    vocab = checkpointed(vocabulary.build_vocabulary(docs))
    train = labelled_features(labels, archived, vocab).persist()
    classifier = checkpointed(bayes.fit_multinomial_nb(train, vocab))
    train.unpersist()
    model = checkpointed(topics.fixed_topic_model(vocab, k=k))
    top = checkpointed(topics.top_terms(model, 5))
    return Models(vocab=vocab, classifier=classifier, topic_model=model, top=top, k=k, stop_words=stops)


def tokenized(posts: DataFrame, stop_words: list) -> DataFrame:
    return corpus.remove_stopwords(corpus.with_tokens(posts), stop_words)


def post_sentiment(docs: DataFrame, models: Models, key: str = "id") -> DataFrame:
    feats = vocabulary.presence_features(docs, models.vocab, key=key)
    return bayes.predict_multinomial(feats, models.classifier, key=key, scoring=models.derived()["scoring"])


def post_topics(docs: DataFrame, models: Models, key: str = "id") -> DataFrame:
    return topics.infer_topics_fold_in(docs, models.topic_model, models.k, models.min_prob, key=key,
                                       posterior=models.derived()["posterior"])


def analyze(posts: DataFrame, models: Models, key: str = "id", extra: list[str] | None = None) -> DataFrame:
    """Analysis records: ``key, sentiment, topics, text, user_name`` (plus ``extra`` columns).

    ``posts`` must be unique on ``key`` and carry ``text`` and ``user_name``.
    """
    extra = extra or []
    known = models.derived()
    labels = known["scoring"][1]
    docs = tokenized(posts.select(key, "text", "user_name", *extra), models.stop_words)
    # Repeats count for topics but not for sentiment; sorted, a token's first occurrence differs from the one before it.
    ordered = docs.select(key, F.sort_array("topic_tokens").alias("ordered"))
    tokens = F.transform("ordered", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(F.get("ordered", i - 1))).alias("first")))
    sums = (ordered.select(key, F.explode_outer(tokens).alias("token")).select(key, "token.term", "token.first")
            .join(known["terms"], "term", "left").groupBy(key)
            .agg(F.array(*[F.sum(F.when(F.col("first"), F.col("scores")[i])) for i in range(len(labels))]).alias("scores"),
                 F.array(*[F.sum(F.col("q")[t]) for t in range(models.k)]).alias("shares"), F.count("q").alias("n")))
    sentiment = bayes.best_label({label: F.lit(prior) + F.coalesce(F.col("scores")[i], F.lit(0.0))
                                  for i, (label, prior) in enumerate(labels)})
    names = [F.array(*map(F.lit, known["names"].get(t, []))).cast("array<string>") for t in range(models.k)]
    weights = [F.when(F.col("n") > 0, F.col("shares")[t] / F.col("n")).otherwise(1.0 / models.k) for t in range(models.k)]
    entries = F.array(*[F.struct(F.lit(t).alias("topic_id"), F.struct(w.alias("probability"), name.alias("terms")).alias("topic"))
                        for t, (w, name) in enumerate(zip(weights, names, strict=True))])
    mixture = F.map_from_entries(F.filter(entries, lambda e: e["topic"]["probability"] >= models.min_prob)).cast(TOPIC_MAP_TYPE)
    return (docs.select(key, "text", "user_name", *extra)
            .join(sums.select(key, sentiment.alias("sentiment"), mixture.alias("topics")), key)
            .select(key, *[c for c in extra if c != key], "sentiment", "topics", "text", "user_name"))
