"""Jobs that train, apply and evaluate the sentiment methods."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.operators import analysis, bayes, corpus as C, lexicon as L, reports as R
from moodmap.operators import evaluation as E, vocabulary as V
from moodmap.plans.common import corpus_docs, models, tables
from moodmap.plans.corpus_jobs import labelled_rows
from moodmap.session import LABELS, checkpointed, output_dir, saved
from moodmap.sources import bundle
from moodmap.sources.feed import utc_day

THREE = ["positive", "negative", "neutral"]
TWO = ["positive", "negative"]
SUBSETS = {4: LABELS, 3: THREE, 2: TWO}
ROW_KEY = ["id", "keyword", "sentiment"]


def fit_multinomial_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live classifier, fitted on every labelled row (saved with its vocabulary)."""
    m = models(spark, base_dir)
    out = output_dir(spark, "multinomial_nb")
    m.classifier.write.parquet(os.path.join(out, "classifier"))
    m.vocab.write.parquet(os.path.join(out, "vocabulary"))
    return m.classifier


def _train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tables(spark, base_dir)
    return analysis.labelled_features(t.sentiment_labels, t.archived_posts, models(spark, base_dir).vocab)


def fit_bernoulli_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on the same rows and features."""
    return bayes.fit_bernoulli_nb(_train_rows(spark, base_dir), models(spark, base_dir).vocab)


def _negation_rows(rows: DataFrame, negators: list[str]) -> DataFrame:
    marked = C.with_tokens(rows).withColumn("marked", C.mark_negation(F.col("tokens"), negators))
    return marked


def unigram_vocabulary(rows: DataFrame) -> DataFrame:
    """Marked tokens occurring at least twice over the rows, repeats within a row included."""
    counts = (rows.select(F.explode("marked").alias("term")).groupBy("term")
              .agg(F.count(F.lit(1)).alias("cf")).filter(F.col("cf") >= 2))
    return counts.select("term")


def fit_unigram_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negation-aware Bernoulli classifier whose vocabulary comes from its training rows."""
    t = tables(spark, base_dir)
    negators = C.lexicon_terms(t.lexicon, "negator")
    rows = labelled_rows(spark, base_dir).withColumn("_row", F.struct(*ROW_KEY))
    return _fit_unigram_model(rows, negators)


def _fit_unigram_model(rows: DataFrame, negators: list[str]) -> DataFrame:
    # Saved, since a filter on the tokens would otherwise reach the archive and tokenize all of its posts.
    marked = saved(_negation_rows(rows, negators).select("_row", "sentiment", "marked"), "negation-tokens")
    vocab = unigram_vocabulary(marked)
    in_vocab = (marked.select("_row", "sentiment", F.explode(F.array_distinct("marked")).alias("term"))
                .join(vocab, "term")
                .groupBy("_row", "sentiment").agg(F.collect_list("term").alias("terms")))
    train = marked.select("_row", "sentiment").join(in_vocab.drop("sentiment"), "_row", "left") \
        .select("sentiment", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))
    return bayes.fit_bernoulli_nb(train, vocab, features="terms", id_col="term")


def predict_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most probable label of every English post under the live classifier."""
    m = models(spark, base_dir)
    return analysis.post_sentiment(corpus_docs(spark, base_dir), m)


def valence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon compound score of every English post's raw text."""
    t = tables(spark, base_dir)
    return L.valence_scores(C.english_corpus(t.archived_posts, ("id", "text")), t.lexicon)


def polarity_subjectivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every English post's cleaned text."""
    t = tables(spark, base_dir)
    return L.polarity_subjectivity(C.english_corpus(t.archived_posts, ("id", "text")), t.lexicon)


def label_by_threshold(spark: SparkSession, base_dir: str, t: float = 0.8) -> DataFrame:
    """Compound scores turned into labels with a symmetric neutral band."""
    scores = valence_scores(spark, base_dir)
    return scores.select("id", "compound", L.label_by_threshold(F.col("compound"), t).alias("sentiment"))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.attach_scores(labelled_rows(spark, base_dir), tables(spark, base_dir).hosted_scores)


def label_by_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outside scores labelled by sign, and gated to neutral below magnitude 0.9."""
    s = _scored(spark, base_dir)
    return s.select("id", "keyword", "sentiment", "score", "magnitude",
                    L.label_by_sign(F.col("score")).alias("label_sign"),
                    L.label_gated(F.col("score"), F.col("magnitude")).alias("label_gated"))


def valence_evaluation_rows(spark: SparkSession, base_dir: str, labels: list[str] = THREE) -> DataFrame:
    """Labelled rows with a gold label in ``labels``, their compound score and threshold label."""
    t = tables(spark, base_dir)
    rows = labelled_rows(spark, base_dir).filter(F.col("sentiment").isin(labels))
    posts = rows.select("id", "text").dropDuplicates(["id"])
    scores = L.valence_scores(posts, t.lexicon)
    return (rows.join(scores, "id")
            .select("id", "keyword", F.col("sentiment").alias("gold"), "compound",
                    L.label_by_threshold(F.col("compound")).alias("pred")))


def classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the valence threshold labels on the three-label rows."""
    return E.accuracy(valence_evaluation_rows(spark, base_dir))


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 per label for the valence threshold labels."""
    return E.class_metrics(valence_evaluation_rows(spark, base_dir), THREE)


def gold_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold and predicted label counts and shares for the valence threshold labels."""
    return E.gold_vs_predicted(valence_evaluation_rows(spark, base_dir), THREE)


def constant_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of always answering neutral on the three-label rows."""
    rows = labelled_rows(spark, base_dir).filter(F.col("sentiment").isin(THREE))
    return E.constant_baseline(rows, "neutral", gold="sentiment")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the neutral band for thresholds 0.00, 0.05, ..., 0.95."""
    grid = [round(i * 0.05, 2) for i in range(20)]
    return E.threshold_sweep(valence_evaluation_rows(spark, base_dir), grid)


def magnitude_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the outside scores for every magnitude below which they could count as neutral."""
    return E.magnitude_sweep(C.filter_labelled(_scored(spark, base_dir), THREE))


def cross_keyword_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search keyword: accuracy on its posts of a classifier that learned from all other keywords' posts."""
    rows = _train_rows(spark, base_dir)
    predicted = bayes.predict_across_groups(rows, LABELS, models(spark, base_dir).vocab.count(), "keyword")
    right = F.count_if(F.col("sentiment") == F.col("predicted"))
    counts = (rows.select(F.struct("keyword").alias("held"), "id", "sentiment").join(predicted, ["held", "id"])
              .groupBy("held").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                   F.when(F.count("predicted") > 0, right).cast("long").alias("correct")))
    return counts.select("held.keyword", "n", "correct", (F.col("correct").cast("double") / F.col("n")).alias("accuracy"))


def account_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment per day of the English posts that reply to or mention each followed account."""
    t = tables(spark, base_dir)
    accounts = t.subscriptions.select(F.explode("follow").alias("account_id")).filter("account_id IS NOT NULL").distinct()
    posts = C.english_corpus(t.archived_posts, ("id", "created_at", "user_id", "retweeted_user_id",
                                                "in_reply_to_user_id", "mention_ids"))
    labelled = posts.withColumn("day", utc_day(F.col("created_at"))).join(predict_sentiment(spark, base_dir), "id")
    return R.account_sentiment_trend(labelled, accounts)


def score_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of outside scores and magnitudes per gold label."""
    return E.score_profile(_scored(spark, base_dir))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of five rule-based and hosted scores within each gold label, to see which ones tell labels apart."""
    t = tables(spark, base_dir)
    rows = _scored(spark, base_dir)
    posts = rows.select("id", "text").dropDuplicates(["id"])
    scored = (rows.join(L.valence_scores(posts, t.lexicon).select("id", "compound"), "id", "left")
              .join(L.polarity_subjectivity(posts, t.lexicon).select("id", "polarity", "subjectivity"), "id", "left"))
    return E.score_distribution(scored, ["compound", "polarity", "subjectivity", "score", "magnitude"])


def split_train_test(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 90/10 split of the labelled rows with exact sizes."""
    rows = labelled_rows(spark, base_dir).select(*ROW_KEY)
    return E.split_train_test(rows, ROW_KEY, 0.9, seed).select("id", "keyword", "sentiment", "part")


def _split_features(spark: SparkSession, base_dir: str, labels: list[str], seed: int) -> DataFrame:
    t = tables(spark, base_dir)
    rows = labelled_rows(spark, base_dir).filter(F.col("sentiment").isin(labels))
    split = E.split_train_test(rows, ROW_KEY, 0.9, seed)
    return C.remove_stopwords(C.with_tokens(split), C.lexicon_terms(t.lexicon, "stop"))


def _features(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    feats = V.presence_features(rows.select("_row", "tokens"), vocab, key="_row")
    return rows.join(feats, "_row")


def train_sentiment_classifier(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Fit on the training nine-tenths, evaluate per label on the rest, save with the vocabulary."""
    m = models(spark, base_dir)
    split = _split_features(spark, base_dir, LABELS, seed).withColumn("_row", F.struct(*ROW_KEY))
    data = _features(split, m.vocab)
    model = bayes.fit_multinomial_nb(data.filter(F.col("part") == "train"), m.vocab)
    test = data.filter(F.col("part") == "test")
    pred = bayes.predict_multinomial(test, model, key="_row")
    scored = test.select("_row", F.col("sentiment").alias("gold")).join(pred.withColumnRenamed("sentiment", "pred"), "_row")
    out = output_dir(spark, "sentiment_classifier")
    model.write.parquet(os.path.join(out, "classifier"))
    m.vocab.write.parquet(os.path.join(out, "vocabulary"))
    return E.class_metrics(scored, LABELS)


def distribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold label shares of the labelled corpus against predicted shares of the archive."""
    current = predict_sentiment(spark, base_dir)
    return R.distribution_drift(labelled_rows(spark, base_dir), current)


def keyword_sentiment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted sentiment shares of the English posts mentioning each keyword."""
    from moodmap.operators import subscriptions as S
    t = tables(spark, base_dir)
    posts = corpus_docs(spark, base_dir).select("id", "text")
    phrases = t.sentiment_labels.select(F.col("keyword").alias("phrase")).distinct()
    hits = S.phrase_matches(posts, phrases.withColumn("key", F.col("phrase")), "key")
    pred = predict_sentiment(spark, base_dir)
    labelled = hits.join(pred, "id")
    counts = labelled.groupBy(F.col("key").alias("keyword"), "sentiment").agg(F.count(F.lit(1)).alias("n"))
    per_kw = hits.groupBy(F.col("key").alias("keyword")).agg(F.count(F.lit(1)).alias("kn"))
    kws = phrases.select(F.col("phrase").alias("keyword")).join(per_kw, "keyword", "left")
    grid = kws.select("keyword", "kn", F.explode(F.array(*[F.lit(l) for l in LABELS])).alias("sentiment"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return (grid.join(counts, ["keyword", "sentiment"], "left")
            .select("keyword", "sentiment", n.alias("n"),
                    F.try_divide(n.cast("double"), F.nullif(F.col("kn"), F.lit(0))).alias("share")))


def compare_sentiment_methods(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy by method, label subset and vocabulary.

    Each combination reduces to one ``(n, correct)`` row, computed as soon as
    its model is fitted, so a subset's split is kept only while it is used.
    """
    t = tables(spark, base_dir)
    archive_vocab = models(spark, base_dir).vocab
    negators = C.lexicon_terms(t.lexicon, "negator")
    results = []

    def record(method, n_labels, vocab_name, evaluated):
        row = E.accuracy(evaluated).first()
        results.append((method, n_labels, vocab_name, row.n, row.correct, row.accuracy))

    for n_labels, labels in SUBSETS.items():
        split = _split_features(spark, base_dir, labels, seed).withColumn("_row", F.struct(*ROW_KEY)).persist()
        train, test = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "test")
        gold = test.select("_row", F.col("sentiment").alias("gold"))
        corpus_vocab = V.build_vocabulary(train.select(F.col("_row").alias("id"), "topic_tokens"))
        for vocab_name, vocab in (("corpus", corpus_vocab), ("archive", archive_vocab)):
            data = _features(split, vocab).persist()
            d_train, d_test = data.filter(F.col("part") == "train"), data.filter(F.col("part") == "test")
            for method, fit, predict in (("multinomial", bayes.fit_multinomial_nb, bayes.predict_multinomial),
                                         ("bernoulli", bayes.fit_bernoulli_nb, bayes.predict_bernoulli)):
                pred = predict(d_test, fit(d_train, vocab), key="_row").withColumnRenamed("sentiment", "pred")
                record(method, n_labels, vocab_name, gold.join(pred, "_row", "left"))
            data.unpersist()
        model = _fit_unigram_model(train, negators)
        marked_test = _negation_rows(test, negators).select("_row", F.array_distinct("marked").alias("terms"))
        pred = bayes.predict_bernoulli(marked_test, model, features="terms", id_col="term", key="_row")
        record("unigram_negation", n_labels, "corpus", gold.join(pred.withColumnRenamed("sentiment", "pred"), "_row", "left"))
        split.unpersist()
    for n_labels in (3, 2):
        labels = SUBSETS[n_labels]
        record("valence", n_labels, "none", valence_evaluation_rows(spark, base_dir, labels))
        scored = _scored(spark, base_dir).filter(F.col("sentiment").isin(labels))
        hosted = (L.label_gated(F.col("score"), F.col("magnitude")) if n_labels == 3
                  else L.label_by_sign(F.col("score")))
        record("hosted", n_labels, "none", scored.select(F.col("sentiment").alias("gold"), hosted.alias("pred")))
    return spark.createDataFrame(results, "method string, labels int, vocabulary string, n bigint, "
                                          "correct bigint, accuracy double")


def sentiment_method_duels(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Which sentiment methods are really better than others, on the same three-label test rows.

    Each method's own accuracy is written to the table ``accuracies``.
    """
    t = tables(spark, base_dir)
    negators = C.lexicon_terms(t.lexicon, "negator")
    split = _split_features(spark, base_dir, THREE, seed).withColumn("_row", F.struct(*ROW_KEY)).persist()
    train, test = split.filter(F.col("part") == "train"), split.filter(F.col("part") == "test")
    vocab = checkpointed(V.build_vocabulary(train.select(F.col("_row").alias("id"), "topic_tokens")))
    data = _features(split, vocab).persist()
    d_train, d_test = data.filter(F.col("part") == "train"), data.filter(F.col("part") == "test")
    marked = _negation_rows(test, negators).select("_row", F.array_distinct("marked").alias("terms"))
    compound = L.valence_scores(test.select("id", "text").dropDuplicates(["id"]), t.lexicon)
    hosted = C.attach_scores(test.select("id", "keyword", "sentiment", "text"), t.hosted_scores).withColumn("_row", F.struct(*ROW_KEY))
    labels = {
        "multinomial": bayes.predict_multinomial(d_test, bayes.fit_multinomial_nb(d_train, vocab), key="_row"),
        "bernoulli": bayes.predict_bernoulli(d_test, bayes.fit_bernoulli_nb(d_train, vocab), key="_row"),
        "unigram_negation": bayes.predict_bernoulli(marked, _fit_unigram_model(train, negators), features="terms", id_col="term", key="_row"),
        "valence": test.join(compound, "id").select("_row", L.label_by_threshold(F.col("compound")).alias("sentiment")),
        "hosted": hosted.select("_row", L.label_gated(F.col("score"), F.col("magnitude")).alias("sentiment")),
    }
    rows = test.select("_row", F.col("sentiment").alias("gold"))
    for method, found in labels.items():
        rows = rows.join(found.select("_row", F.col("sentiment").alias(method)), "_row", "left")
    duels, accuracies = E.method_duels(rows, list(labels), seed=seed)
    accuracies.write.parquet(os.path.join(output_dir(spark, "method_duels"), "accuracies"))
    data.unpersist()
    split.unpersist()
    return duels


def save_load_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves the bundle, loads it in a fresh session and returns the loaded classifier."""
    m = models(spark, base_dir)
    path = os.path.join(output_dir(spark, "bundle"), "bundle")
    bundle.save_bundle(m, path)
    loaded = bundle.load_bundle(spark.newSession(), path)
    return loaded.classifier
