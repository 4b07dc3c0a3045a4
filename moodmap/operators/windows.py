"""Count windows over each session's posts: the last ``N`` posts in arrival order.

Posts carry a dense per-session ``seq``. A window frame partitioned only by
session would put a busy session into one task, so the sequence is cut into
blocks of ``block`` posts; each block also receives a copy of the previous
block's last ``N - 1`` posts as context, and windows are computed per
``(session, block)``. Sums over the frame ``(s - N, s]`` are differences of
running sums, taken on fixed-point integers so they are exact and independent
of partitioning and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmap.session import REPORT_LABELS

FIXED_SCALE = 10 ** 14
LABEL_ORDER = ["positive", "negative", "neutral", "irrelevant"]


def dense_topics(topics: Column, k: int) -> tuple[Column, Column]:
    """From a topic map: weights array (0 when absent) and presence flags, length k."""
    ids = F.sequence(F.lit(0), F.lit(k - 1))
    w = F.transform(ids, lambda t: F.coalesce(topics[t]["probability"], F.lit(0.0)))
    p = F.transform(ids, lambda t: topics[t].isNotNull())
    return w, p


def window_inputs(analyzed: DataFrame, k: int) -> DataFrame:
    """Per post: label indicators and fixed-point topic weights, one column per quantity."""
    w, p = dense_topics(F.col("topics"), k)
    df = analyzed.select("stream_id", "seq", "sentiment", w.alias("_w"), p.alias("_p"))
    cols = [F.col("stream_id"), F.col("seq")]
    for l in LABEL_ORDER:
        cols.append((F.col("sentiment") == l).cast("long").alias(f"c_{l}"))
    for t in range(k):
        fixed = F.round(F.col("_w")[t] * FIXED_SCALE).cast("long")
        cols.append(fixed.alias(f"w_{t}"))
        cols.append(F.col("_p")[t].cast("long").alias(f"p_{t}"))
        for l in LABEL_ORDER:
            cols.append(F.when(F.col("sentiment") == l, fixed).otherwise(F.lit(0)).cast("long").alias(f"w_{t}_{l}"))
    return df.select(*cols)


def rolling_sums(inputs: DataFrame, size: int = 200, block: int = 10_000) -> DataFrame:
    """For every post, sums of every quantity over the window ``(seq - size, seq]`` and ``n``."""
    if block < size:
        raise ValueError("block must hold at least one window")
    value_cols = [c for c in inputs.columns if c not in ("stream_id", "seq")]
    blk = F.floor((F.col("seq") - 1) / block)
    is_tail = F.pmod(F.col("seq") - 1, F.lit(block)) >= block - (size - 1)
    copies = F.when(is_tail, F.array(F.struct(blk.alias("b"), F.lit(False).alias("ctx")),
                                     F.struct((blk + 1).alias("b"), F.lit(True).alias("ctx")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("ctx"))))
    df = inputs.select("*", F.explode(copies).alias("_c")).select("*", "_c.b", "_c.ctx").drop("_c")
    order = Window.partitionBy("stream_id", "b").orderBy("seq")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.select("stream_id", "seq", "b", "ctx", *[F.sum(c).over(running).alias(c) for c in value_cols])
    out = df.select("stream_id", "seq", "ctx",
                    *[(F.col(c) - F.lag(c, size, 0).over(order)).alias(c) for c in value_cols])
    return (out.filter(~F.col("ctx")).drop("ctx")
            .withColumn("n", F.least(F.col("seq"), F.lit(size)).cast("long")))


def _fixed(c: str) -> Column:
    return F.col(c).cast("double") / FIXED_SCALE


def sentiment_share(sums: DataFrame) -> DataFrame:
    return sums.select("stream_id", "seq", "n",
                       *[(F.col(f"c_{l}") * 100.0 / F.col("n")).alias(f"pct_{l}") for l in LABEL_ORDER])


def polarity(sums: DataFrame) -> DataFrame:
    pos, neg = F.col("c_positive"), F.col("c_negative")
    return sums.select("stream_id", "seq",
                       F.when(pos + neg > 0, pos * 100.0 / (pos + neg)).alias("polarity"))


def _per_topic(sums: DataFrame, k: int, fields: dict) -> DataFrame:
    structs = F.array(*[F.struct(F.lit(t).alias("topic_id"), F.col(f"p_{t}").alias("present"),
                                 *[expr(t).alias(name) for name, expr in fields.items()])
                        for t in range(k)])
    return (sums.select("stream_id", "seq", "n", F.explode(structs).alias("x"))
            .filter(F.col("x.present") > 0)
            .select("stream_id", "seq", "n", "x.*").drop("present"))


def topic_share(sums: DataFrame, k: int) -> DataFrame:
    per = _per_topic(sums, k, {"share": lambda t: _fixed(f"w_{t}") * 100.0 / F.col("n")})
    return per.select("stream_id", "seq", F.col("topic_id").cast("int"), "share")


def sentiment_by_topic(sums: DataFrame, k: int) -> DataFrame:
    fields = {l: (lambda l: lambda t: _fixed(f"w_{t}_{l}") * 100.0 / F.col("n"))(l) for l in LABEL_ORDER}
    per = _per_topic(sums, k, fields)
    arr = F.array(*[F.struct(F.lit(l).alias("sentiment"), F.col(l).alias("share")) for l in REPORT_LABELS])
    return (per.select("stream_id", "seq", F.col("topic_id").cast("int"), F.explode(arr).alias("y"))
            .select("stream_id", "seq", "topic_id", "y.sentiment", "y.share"))


def topic_polarity(sums: DataFrame, k: int) -> DataFrame:
    def pol(t):
        p, q = F.col(f"w_{t}_positive"), F.col(f"w_{t}_negative")
        ratio = p.cast("double") * 100.0 / (p + q).cast("double")
        return F.when(p + q > 0, F.round(F.round(ratio, 9), 0)).otherwise(0.0).cast("long")
    per = _per_topic(sums, k, {"polarity": pol})
    return per.select("stream_id", "seq", F.col("topic_id").cast("int"), "polarity")


def window_members(seqs: DataFrame, size: int = 200) -> DataFrame:
    """``(stream_id, at_seq, seq)`` for every member of the window after each post."""
    members = F.sequence(F.greatest(F.lit(1).cast("long"), F.col("seq") - size + 1), F.col("seq"))
    return seqs.select("stream_id", F.col("seq").alias("at_seq"), F.explode(members).alias("seq"))


def recent(posts: DataFrame, n: int = 200) -> DataFrame:
    """Each session's ``n`` newest posts, rank 1 the newest."""
    last = posts.groupBy("stream_id").agg(F.max("seq").alias("_last"))
    return (posts.join(last, "stream_id").filter(F.col("seq") > F.col("_last") - n)
            .select("stream_id", (F.col("_last") - F.col("seq") + 1).cast("int").alias("rank"),
                    "seq", "user_name", "text"))


def shifts(pol: DataFrame, lag: int = 200, threshold: float = 25.0) -> DataFrame:
    """Rows whose polarity moved by at least ``threshold`` since ``lag`` posts earlier."""
    prev = pol.select("stream_id", (F.col("seq") + lag).alias("seq"), F.col("polarity").alias("previous"))
    joined = pol.filter(F.col("polarity").isNotNull()).join(prev.filter(F.col("previous").isNotNull()),
                                                           ["stream_id", "seq"])
    return (joined.withColumn("change", F.col("polarity") - F.col("previous"))
            .filter(F.abs("change") >= threshold)
            .select("stream_id", "seq", "polarity", "previous", "change"))


def topic_shifts(sums: DataFrame, times: DataFrame, k: int, size: int = 200, lag: int = 200,
                 threshold: float = 5.0) -> DataFrame:
    """Topics whose share of a full window moved by at least ``threshold`` points since ``lag`` posts earlier.

    A topic absent from a window has share 0 there, so topics that appear or
    vanish are reported too. ``times`` gives ``ts`` per ``(stream_id, seq)``.
    """
    shares = F.array(*[_fixed(f"w_{t}") * 100.0 / F.col("n") for t in range(k)])
    full = sums.filter(F.col("seq") >= size).select("stream_id", "seq", shares.alias("shares"))
    earlier = full.select("stream_id", (F.col("seq") + lag).alias("seq"), F.col("shares").alias("before"))
    moved = (full.join(earlier, ["stream_id", "seq"])
             .select("stream_id", "seq", "before", F.posexplode("shares").alias("topic_id", "share"))
             .withColumn("previous", F.col("before")[F.col("topic_id")])
             .withColumn("change", F.col("share") - F.col("previous"))
             .filter(F.abs(F.round("change", 9)) >= threshold))
    return (moved.join(times, ["stream_id", "seq"])
            .select("stream_id", "seq", "ts", "topic_id", "share", "previous", "change"))


def series(sums: DataFrame, times: DataFrame, k: int) -> DataFrame:
    """Long table of chart points: polarity, topic share and topic polarity per post."""
    pol = polarity(sums).filter(F.col("polarity").isNotNull()).select(
        "stream_id", "seq", F.lit("polarity").alias("metric"), F.lit(None).cast("int").alias("topic_id"),
        F.col("polarity").alias("value"))
    share = topic_share(sums, k).select("stream_id", "seq", F.lit("topic_share").alias("metric"),
                                        "topic_id", F.col("share").alias("value"))
    tpol = topic_polarity(sums, k).select("stream_id", "seq", F.lit("topic_polarity").alias("metric"),
                                          "topic_id", F.col("polarity").cast("double").alias("value"))
    points = pol.unionByName(share).unionByName(tpol)
    return (points.join(times, ["stream_id", "seq"])
            .select("stream_id", "seq", "ts", "metric", "topic_id", "value"))
