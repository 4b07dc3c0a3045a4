"""Streams equal batch results for any split into micro-batches, also across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F

from moodmap.operators import analysis, windows as W
from moodmap.plans import session_jobs
from moodmap.plans.common import models
from moodmap.sources import feed
from moodmap.sources.tables import read_table, table_path
from moodmap.streaming import feed as SF, windows as SW
from tests.conftest import assert_same_rows


def _split_feed(spark, small_dir, parts: int) -> tuple[str, list]:
    """Write the feed as ``parts`` files cut by arrival time, returned in arrival order."""
    msgs = read_table(spark, small_dir, "feed_messages")
    cuts = msgs.select(F.percentile_approx("arrived_at", [i / parts for i in range(1, parts)]).alias("q")) \
        .first()["q"]
    folder = tempfile.mkdtemp(prefix="moodmap-feed-")
    files = []
    bounds = [None] + list(cuts) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("arrived_at") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("arrived_at") <= bounds[i + 1])
        path = os.path.join(folder, f"part{i:03d}")
        msgs.filter(cond).coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files




def _copy_parts(files, dest, upto):
    import glob
    import shutil
    for i, f in enumerate(files[:upto]):
        for p in glob.glob(os.path.join(f, "*.parquet")):
            target = os.path.join(dest, f"p{i:03d}.parquet")
            if not os.path.exists(target):
                shutil.copy(p, target)


@pytest.fixture(scope="module")
def feed_parts(spark, small_dir):
    return _split_feed(spark, small_dir, 4)


def test_analysis_stream_equals_batch(spark, small_dir, feed_parts):
    m = models(spark, small_dir)
    _, files = feed_parts
    src = tempfile.mkdtemp(prefix="moodmap-src-")
    out = tempfile.mkdtemp(prefix="moodmap-out-")
    _copy_parts(files, src, 2)
    stream = SF.read_post_stream(spark, "parquet", src, max_files_per_trigger=1)
    q = SF.analyze_feed(stream, m, os.path.join(out, "a"), os.path.join(out, "r"), os.path.join(out, "ck"))
    q.processAllAvailable()
    q.stop()
    # restart from the checkpoint after more parts have arrived
    _copy_parts(files, src, 4)
    stream = SF.read_post_stream(spark, "parquet", src, max_files_per_trigger=1)
    q = SF.analyze_feed(stream, m, os.path.join(out, "a"), os.path.join(out, "r"), os.path.join(out, "ck"))
    q.processAllAvailable()
    q.stop()
    got = SF.read_batches(spark, os.path.join(out, "a")).select("topic", "partition", "offset", "sentiment", "text")
    posts, _ = feed.parse_posts(read_table(spark, small_dir, "feed_messages"))
    keyed = posts.withColumn("_k", F.struct("topic", "partition", "offset"))
    want = analysis.analyze(keyed, m, key="_k", extra=["topic", "partition", "offset"]) \
        .select("topic", "partition", "offset", "sentiment", "text")
    assert_same_rows(got.collect(), want.collect())


def test_window_stream_equals_batch(spark, small_dir, feed_parts):
    m = models(spark, small_dir)
    _, files = feed_parts
    src = tempfile.mkdtemp(prefix="moodmap-src-")
    out = tempfile.mkdtemp(prefix="moodmap-out-")
    for upto in (1, 3, 4):
        _copy_parts(files, src, upto)
        stream = SF.read_post_stream(spark, "parquet", src, max_files_per_trigger=1)
        q = SW.window_metrics_stream(stream, m, os.path.join(out, "m"), os.path.join(out, "s"),
                                     os.path.join(out, "ck"), size=200)
        q.processAllAvailable()
        q.stop()
    got = {r.stream_id: r for r in SW.final_metrics(spark, os.path.join(out, "m")).collect()}
    sums = W.rolling_sums(W.window_inputs(session_jobs.analyzed_sessions(spark, small_dir), m.k), 200)
    last = sums.groupBy("stream_id").agg(F.max("seq").alias("seq"))
    batch = {r.stream_id: r for r in W.sentiment_share(sums.join(last, ["stream_id", "seq"])).collect()}
    assert set(got) == set(batch)
    for sid, row in batch.items():
        assert got[sid].last_seq == row.seq
        assert got[sid].n == row.n
        assert got[sid].pct_neutral == pytest.approx(row.pct_neutral)
    tshare = W.topic_share(sums.join(last, ["stream_id", "seq"]), m.k).collect()
    for r in tshare:
        assert got[r.stream_id].topic_share[r.topic_id] == pytest.approx(r.share, abs=1e-9)


def test_replayed_batch_is_read_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="moodmap-batches-"), "out")
    write = SF.batch_writer(path)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(rows, 0)
    write(rows, 0)          # the same batch replayed after a failure
    write(rows.limit(1), 1)
    assert sorted(tuple(r) for r in SF.read_batches(spark, path).collect()) == [(1, "a"), (1, "a"), (2, "b")]


def test_counts_lose_nothing_when_files_come_out_of_order(spark, small_dir, feed_parts):
    """Later files may bring much earlier posts; all of them count."""
    from moodmap.plans import stream_jobs
    from moodmap.sources import feed
    from moodmap.streaming import archive as A
    _, files = feed_parts
    source = tempfile.mkdtemp(prefix="moodmap-src-")
    _copy_parts(files[::-1], source, len(files))
    stream = SF.read_post_stream(spark, "parquet", source, max_files_per_trigger=1)
    posts = feed.accepted_posts(read_table(spark, small_dir, "feed_messages").transform(feed.with_parse_outcome))
    counts = stream_jobs.count_feed(spark, stream, A.arrival_counts, "test_arrivals")
    assert counts.agg(F.sum("n")).first()[0] == posts.count()


def test_broken_attempt_is_not_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="moodmap-batches-"), "rows")
    SF.batch_writer(path)(spark.createDataFrame([(1,), (2,)], "x int"), 0)
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(path, "batch=0", "attempt=zzz"))  # never recorded
    assert sorted(r.x for r in SF.read_batches(spark, path).collect()) == [1, 2]


@pytest.mark.parametrize("timeout_hours", [1.0, 720.0])
def test_window_does_not_depend_on_batches(spark, small_dir, timeout_hours):
    """Posts dealt to batches at random end in the windows of the whole feed; idle sessions go on counting."""
    m = models(spark, small_dir)
    source, out = (tempfile.mkdtemp(prefix="moodmap-test-") for _ in range(2))
    messages = read_table(spark, small_dir, "feed_messages")
    # A short timeout only promises this for batches in arrival order.
    deal = F.ntile(3).over(Window.orderBy("arrived_at" if timeout_hours < 720 else F.xxhash64("topic", "offset")))
    dealt = messages.withColumn("part", deal).persist()
    size = 40
    for part in (1, 2, 3):
        dealt.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        stream = SF.read_post_stream(spark, "parquet", source)
        query = SW.window_metrics_stream(stream, m, f"{out}/m", f"{out}/s", f"{out}/ck", size=size,
                                         idle_timeout_hours=timeout_hours)
        query.processAllAvailable()
        query.stop()
    got = {r.stream_id: r for r in SW.final_metrics(spark, f"{out}/m").collect()}
    sessions: dict = {}
    for r in session_jobs.analyzed_sessions(spark, small_dir).orderBy("stream_id", "seq").collect():
        sessions.setdefault(r.stream_id, []).append(r)
    assert set(got) == set(sessions)
    for name, posts in sessions.items():
        start = max([0] + [i for i in range(1, len(posts))
                           if (posts[i].ts - posts[i - 1].ts).total_seconds() > timeout_hours * 3600])
        window = posts[max(start, len(posts) - size):]
        assert (got[name].last_seq, got[name].n) == (len(posts), len(window))
        for label in ("positive", "negative", "neutral", "irrelevant"):
            share = 100 * sum(p.sentiment == label for p in window) / len(window)
            assert got[name][f"pct_{label}"] == pytest.approx(share)


def test_job_resumes_in_its_folder(spark, small_dir):
    """A second run over the same folder adds nothing, and a broken attempt left there isn't read."""
    from moodmap.plans import stream_jobs
    out = tempfile.mkdtemp(prefix="moodmap-test-")
    first = stream_jobs.archive_feed_posts(spark, small_dir, out).collect()
    broken = SF.read_batches(spark, f"{out}/posts").limit(3)
    broken.write.parquet(f"{out}/posts/batch=0/attempt=zzz")  # never recorded
    assert_same_rows(stream_jobs.archive_feed_posts(spark, small_dir, out).collect(), first)
    assert len(first) == session_jobs.session_posts(spark, small_dir).count()


def test_side_tables_are_appended(spark, small_dir):
    out = tempfile.mkdtemp(prefix="moodmap-test-")
    accepted = session_jobs.parse_posts(spark, small_dir, out).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert accepted + rejects.count() == read_table(spark, small_dir, "feed_messages").count()
    assert rejects.filter("reason IS NULL").isEmpty()
    once = session_jobs.metric_series(spark, small_dir, out).count()
    assert once > 0
    # A second run finds its points in the table already.
    assert session_jobs.metric_series(spark, small_dir, out).count() == once
    session_jobs.parse_posts(spark, small_dir, out)
    assert spark.read.parquet(f"{out}/rejects").count() == rejects.count()


def test_settings_are_applied_once_to_each_post(spark, small_dir):
    out = tempfile.mkdtemp(prefix="moodmap-out-")
    judged = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def chosen(offset):
        judged.add(1)
        return offset % 2 == 0

    q = SF.analyze_feed(SF.read_post_stream(spark, "parquet", table_path(small_dir, "feed_messages")), models(spark, small_dir),
                        os.path.join(out, "a"), os.path.join(out, "r"), os.path.join(out, "ck"), keep=lambda posts: posts.where(chosen("offset")))
    q.processAllAvailable()
    q.stop()
    posts, _ = feed.parse_posts(read_table(spark, small_dir, "feed_messages"))
    assert judged.value == posts.count()
    assert SF.read_batches(spark, os.path.join(out, "a")).count() == posts.where("offset % 2 = 0").count()
