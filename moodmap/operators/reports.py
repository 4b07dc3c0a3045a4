"""Corpus-level reports: label and topic shares and sentiment per topic.

Inputs are per-post tables; outputs are one row per label, topic or
``(topic, label)`` cell. Grids of topics and labels are generated from their
(small, fixed) ranges, and every ratio is NULL rather than an error when its
divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmap.session import LABELS, REPORT_LABELS


def label_grid(spark: SparkSession, labels: list[str] | None = None) -> DataFrame:
    return spark.createDataFrame([(l,) for l in (labels or LABELS)], "sentiment string")


def topic_grid(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias("topic_id"))


def label_distribution(df: DataFrame, col: str = "sentiment", labels: list[str] | None = None) -> DataFrame:
    """Count, total and share per label; absent labels show 0."""
    spark = df.sparkSession
    whole = Window.partitionBy(F.lit(0))
    counts = (df.groupBy(F.col(col).alias("sentiment")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("total", F.sum("n").over(whole)))
    grid = label_grid(spark, labels)
    return (grid.join(counts, "sentiment", "left")
            .select("sentiment", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.max("total").over(whole), F.lit(0)).cast("long").alias("total"))
            .withColumn("share", F.try_divide(F.col("n").cast("double"), F.col("total"))))


def keyword_label_distribution(labels: DataFrame) -> DataFrame:
    """Per search keyword and label: rows and share of the keyword's rows."""
    spark = labels.sparkSession
    rows = labels.select("post_id", "keyword", "sentiment").distinct()
    counts = rows.groupBy("keyword", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    per_kw = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("kn"))
    grid = per_kw.select("keyword", "kn", F.explode(F.array(*[F.lit(l) for l in LABELS])).alias("sentiment"))
    return (grid.join(counts, ["keyword", "sentiment"], "left")
            .select("keyword", "sentiment", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("kn")).alias("share")))


def topic_prevalence(doc_topics: DataFrame, k: int) -> DataFrame:
    """Per topic: summed weight and its share of all topic weight."""
    spark = doc_topics.sparkSession
    sums = doc_topics.groupBy("topic_id").agg(F.sum("weight").alias("w"))
    out = topic_grid(spark, k).join(sums, "topic_id", "left").select(
        "topic_id", F.coalesce("w", F.lit(0.0)).alias("weight"))
    whole = Window.partitionBy(F.lit(0))
    return out.withColumn("share", F.try_divide(F.col("weight"), F.sum("weight").over(whole)))


def sentiment_by_topic(analyzed_topics: DataFrame, k: int) -> DataFrame:
    """Weight per ``(topic, label)``: sum of the topic's probability over posts with that label.

    ``analyzed_topics`` has one row per ``(id, sentiment, topic_id, weight)``.
    """
    spark = analyzed_topics.sparkSession
    sums = analyzed_topics.groupBy("topic_id", "sentiment").agg(F.sum("weight").alias("w"))
    grid = topic_grid(spark, k).select("topic_id", F.explode(F.array(*[F.lit(l) for l in REPORT_LABELS]))
                                       .alias("sentiment"))
    return (grid.join(sums, ["topic_id", "sentiment"], "left")
            .select("topic_id", "sentiment", F.coalesce("w", F.lit(0.0)).alias("weight")))


def sentiment_topic_report(by_topic: DataFrame, labels_df: DataFrame, n_posts: int) -> DataFrame:
    """One row per topic: terms, weight and percent per label, total and percent of posts."""
    wide = by_topic.groupBy("topic_id").pivot("sentiment", REPORT_LABELS).agg(F.first("weight"))
    ws = {l: F.coalesce(F.col(l), F.lit(0.0)) for l in REPORT_LABELS}
    total = ws["positive"] + ws["neutral"] + ws["negative"] + ws["irrelevant"]
    out = wide.select("topic_id", *[ws[l].alias(f"w_{l}") for l in REPORT_LABELS], total.alias("total"))
    out = out.select("*", *[F.try_divide(F.col(f"w_{l}") * 100.0, F.col("total")).alias(f"pct_{l}")
                            for l in REPORT_LABELS])
    out = out.withColumn("pct_posts", F.try_divide(F.col("total") * 100.0, F.lit(float(n_posts))))
    out = out.join(F.broadcast(labels_df.select("topic_id", F.col("label").alias("terms"))), "topic_id", "left")
    return out.select(F.col("topic_id").cast("int"), "terms",
                      *[f"w_{l}" for l in REPORT_LABELS], "total",
                      *[f"pct_{l}" for l in REPORT_LABELS], "pct_posts")


def bulk_posters(posts: DataFrame, min_posts: int = 20) -> DataFrame:
    """Accounts that mostly repeat themselves: ``(user_id, posts, repeats)``.

    ``posts`` has one row per post (``user_id, clean``). A post is a repeat when
    the account has another one with the same cleaned text, ignoring case; a
    text that cleaning leaves empty is none. More than half of at least
    ``min_posts`` posts must be repeats. Posts without an account have no poster.
    """
    texts = (posts.filter(F.col("user_id").isNotNull()).groupBy("user_id", F.lower("clean").alias("said"))
             .agg(F.count(F.lit(1)).alias("n")))
    repeated = F.when((F.col("n") > 1) & (F.col("said") != ""), F.col("n")).otherwise(0)
    return (texts.groupBy("user_id").agg(F.sum("n").alias("posts"), F.sum(repeated).alias("repeats"))
            .filter((F.col("posts") >= min_posts) & (2 * F.col("repeats") > F.col("posts"))))


def report_change(whole: DataFrame, kept: DataFrame, n_posts: int, n_kept: int) -> DataFrame:
    """Percentages of two reports by topic side by side; those of the second are named ``kept_``."""
    percents = ["pct_posts", *[f"pct_{label}" for label in REPORT_LABELS]]
    second = kept.select("topic_id", *[F.col(p).alias(f"kept_{p}") for p in percents])
    return whole.join(second, "topic_id").select(
        "topic_id", "terms", F.lit(n_posts).cast("long").alias("posts"), F.lit(n_kept).cast("long").alias("kept_posts"),
        *percents, *[f"kept_{p}" for p in percents])


def topic_opinion(report: DataFrame, n_posts: int) -> DataFrame:
    """Prevalence ``total/N``, polarity ``pos/(pos+neg)``, subjectivity ``(pos+neg)/(pos+neg+neu)``."""
    pos, neg, neu = F.col("w_positive"), F.col("w_negative"), F.col("w_neutral")
    return report.select(
        "topic_id",
        F.try_divide(F.col("total"), F.lit(float(n_posts))).alias("prevalence"),
        F.try_divide(pos, F.nullif(pos + neg, F.lit(0.0))).alias("polarity"),
        F.try_divide(pos + neg, F.nullif(pos + neg + neu, F.lit(0.0))).alias("subjectivity"))


def scale_topic_metrics(opinion: DataFrame) -> DataFrame:
    """Display scales across the k topic rows: size, hue and saturation."""
    whole = Window.partitionBy(F.lit(0))

    def minmax(c: str, lo: float, span: float):
        mn, mx = F.min(c).over(whole), F.max(c).over(whole)
        return F.lit(lo) + F.lit(span) * F.try_divide(F.col(c) - mn, F.nullif(mx - mn, F.lit(0.0)))

    size = F.try_divide(F.col("prevalence"), F.nullif(F.max("prevalence").over(whole), F.lit(0.0))) * 2000.0
    return opinion.select("topic_id", size.alias("size"), minmax("polarity", 0.0, 120.0).alias("hue"),
                          minmax("subjectivity", 0.2, 0.8).alias("saturation"))


def distribution_drift(baseline: DataFrame, current: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Label shares in a baseline and a current table, and their difference."""
    b = label_distribution(baseline, labels=labels).select(
        "sentiment", F.when(F.col("total") > 0, F.col("share")).alias("baseline_share"))
    c = label_distribution(current, labels=labels).select(
        "sentiment", F.when(F.col("total") > 0, F.col("share")).alias("current_share"))
    return (b.join(c, "sentiment", "full")
            .select("sentiment", "baseline_share", "current_share",
                    (F.col("current_share") - F.col("baseline_share")).alias("change")))


def topic_sentiment_trend(dated: DataFrame, per_day: DataFrame, k: int) -> DataFrame:
    """``(day, topic_id, w_<label>..., total, share)``; share = total / posts of that day.

    ``dated`` has ``(id, day, sentiment, topic_id, weight)``; ``per_day`` has ``(day, posts)``.
    Days with posts get every topic, zeros included.
    """
    sums = dated.groupBy("day", "topic_id").pivot("sentiment", REPORT_LABELS).agg(F.sum("weight"))
    grid = per_day.select("day", "posts", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic_id"))
    out = grid.join(sums, ["day", "topic_id"], "left")
    ws = {l: F.coalesce(F.col(l), F.lit(0.0)) for l in REPORT_LABELS}
    total = ws["positive"] + ws["neutral"] + ws["negative"] + ws["irrelevant"]
    return out.select("day", F.col("topic_id").cast("int"), *[ws[l].alias(f"w_{l}") for l in REPORT_LABELS],
                      total.alias("total"),
                      F.try_divide(total, F.col("posts").cast("double")).alias("share"))


def keyword_topic_map(hits: DataFrame, doc_topics: DataFrame) -> DataFrame:
    """``(keyword, topic_id, posts, weight, share)`` over the posts mentioning each keyword.

    ``posts`` counts mentioning posts with a weight for the topic; ``share`` is
    the topic's part of all topic weight of the keyword's posts.
    """
    joined = hits.join(doc_topics, "id")
    per = joined.groupBy("keyword", "topic_id").agg(F.count(F.lit(1)).cast("long").alias("posts"),
                                                    F.sum("weight").alias("weight"))
    kw = Window.partitionBy("keyword")
    return per.select("keyword", F.col("topic_id").cast("int"), "posts", "weight",
                      F.try_divide(F.col("weight"), F.sum("weight").over(kw)).alias("share"))


def topic_drift(baseline: DataFrame, current: DataFrame, k: int) -> DataFrame:
    """Topic shares of two sets of post-topic weights and their difference; NULL shares for a side without posts."""
    b = topic_prevalence(baseline, k).select("topic_id", F.col("share").alias("baseline_share"))
    c = topic_prevalence(current, k).select("topic_id", F.col("share").alias("current_share"))
    return b.join(c, "topic_id").select("topic_id", "baseline_share", "current_share",
                                        (F.col("current_share") - F.col("baseline_share")).alias("change"))


def topic_opinion_map(top: DataFrame, scaled: DataFrame) -> DataFrame:
    """Vertices of the topic map: topics in their display scales, and their top terms, white and of one size."""
    edges = top.groupBy("topic_id").agg(F.count(F.lit(1)).alias("degree"))
    topics = scaled.join(edges, "topic_id", "left").select(
        F.col("topic_id").cast("string").alias("vertex"), F.lit("topic").alias("kind"),
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"), "size", "hue", "saturation")
    terms = top.groupBy(F.col("term").alias("vertex")).agg(F.count(F.lit(1)).cast("long").alias("degree")).select(
        "vertex", F.lit("term").alias("kind"), "degree", F.lit(1000.0).alias("size"),
        F.lit(None).cast("double").alias("hue"), F.lit(0.0).alias("saturation"))
    return topics.unionByName(terms)


def session_topic_report(rows: DataFrame, sessions: DataFrame, archive: DataFrame, k: int) -> DataFrame:
    """Sentiment per session and topic beside the archive's percentages for the topic.

    ``rows`` has ``(stream_id, sentiment, topic_id, weight)`` per post and topic,
    ``sessions`` ``(stream_id, posts)``, and ``archive`` is a ``sentiment_topic_report``.
    """
    sums = rows.groupBy("stream_id", "topic_id").pivot("sentiment", REPORT_LABELS).agg(F.sum("weight"))
    grid = sessions.select("stream_id", "posts", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic_id"))
    ws = [F.coalesce(F.col(l), F.lit(0.0)) for l in REPORT_LABELS]
    out = grid.join(sums, ["stream_id", "topic_id"], "left").select(
        "stream_id", "topic_id", F.col("posts").cast("long").alias("posts"),
        *[w.alias(f"w_{l}") for l, w in zip(REPORT_LABELS, ws)], (ws[0] + ws[1] + ws[2] + ws[3]).alias("total"))
    shares = [f"pct_{l}" for l in REPORT_LABELS] + ["pct_posts"]
    known = archive.select("topic_id", "terms", *[F.col(c).alias(f"archive_{c}") for c in shares])
    return out.join(known, "topic_id").select(
        "stream_id", "topic_id", "terms", "posts", *[f"w_{l}" for l in REPORT_LABELS], "total",
        *[F.try_divide(F.col(f"w_{l}") * 100.0, F.col("total")).alias(f"pct_{l}") for l in REPORT_LABELS],
        (F.col("total") * 100.0 / F.col("posts")).alias("pct_posts"), *[f"archive_{c}" for c in shares])


def account_sentiment_trend(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and day: the posts that address the account, by label, and their polarity.

    A post addresses the accounts it replies to or mentions, each once, but not
    its own author or the author of the post it repeats. ``posts`` has ``day``,
    ``sentiment``, ``user_id``, ``retweeted_user_id``, ``in_reply_to_user_id`` and
    ``mention_ids``; posts without a day are left out.
    """
    mentioned = F.coalesce("mention_ids", F.array().cast("array<bigint>"))
    named = F.array_distinct(F.concat(mentioned, F.array("in_reply_to_user_id")))
    addressed = (posts.filter(F.col("day").isNotNull())
                 .select("day", "sentiment", "user_id", "retweeted_user_id", F.explode(named).alias("account_id"))
                 .join(accounts.select("account_id"), "account_id")
                 .filter(~F.col("account_id").eqNullSafe(F.col("user_id"))
                         & ~F.col("account_id").eqNullSafe(F.col("retweeted_user_id"))))
    order = ["positive", "negative", "neutral", "irrelevant"]
    counts = addressed.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("posts"),
        *[F.count_if(F.col("sentiment") == l).cast("long").alias(l) for l in order])
    both = F.nullif(F.col("positive") + F.col("negative"), F.lit(0))
    return counts.select("*", F.try_divide(F.col("positive") * 100.0, both).alias("polarity"))
