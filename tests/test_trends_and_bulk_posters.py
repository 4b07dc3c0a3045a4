"""Rising words and bulk posters against plain Python on made-up rows, and their jobs on the stored tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from pyspark.sql import functions as F

from moodmap.operators import reports, trends
from moodmap.plans import model_jobs, stream_jobs
from moodmap.sources.tables import read_table
from moodmap.streaming import archive


def expected_rises(rows: list, days: int, top: int) -> list:
    counts, totals = Counter(), Counter()
    for stream, day, word, n in rows:
        counts[stream, day, word] += n
        totals[stream, day] += n
    found = []
    for stream, day in totals:
        past = [day - datetime.timedelta(days=k) for k in range(1, days + 1)]
        before = sum(totals[stream, d] for d in past)
        if not before:
            continue
        rises = []
        for s, d, word in list(counts):
            if (s, d) == (stream, day):
                share = counts[s, d, word] / totals[stream, day]
                previous = sum(counts[stream, p, word] for p in past) / before
                rises.append((-(share - previous), word, share, previous))
        listed = [r for r in sorted(rises) if r[0] < 0][:top]
        found += [(stream, day, k + 1, w, share, previous, -rise) for k, (rise, w, share, previous) in enumerate(listed)]
    return sorted(found)


def test_rising_words(spark):
    rng = random.Random(2)
    start = datetime.date(2017, 2, 26)
    rows = [(rng.choice("ab"), start + datetime.timedelta(days=rng.choice([0, 1, 2, 5, 8, 9, 20, 27, 28])), rng.choice("uvwxyz"), rng.randint(1, 9))
            for _ in range(150)]
    found = trends.rising_words(spark.createDataFrame(rows, "stream_id string, day date, word string, n long"), top=3)
    assert sorted(tuple(r) for r in found.collect()) == expected_rises(rows, 7, 3)


def test_rising_words_of_the_feed_and_after_a_restart(spark, small_dir, tmp_path):
    out = str(tmp_path / "rising")
    found = sorted(map(tuple, stream_jobs.rising_words(spark, small_dir, out).collect()))
    assert found == sorted(map(tuple, stream_jobs.rising_words(spark, small_dir, out).collect()))
    stops = [r.term for r in read_table(spark, small_dir, "lexicon").filter("kind = 'stop'").collect()]
    counts = archive.topic_word_counts(read_table(spark, small_dir, "feed_messages"), stops)
    assert found == expected_rises([tuple(r) for r in counts.collect()], 7, 20)


def test_bulk_posters(spark):
    # Accounts and texts made up for the test.
    rows = [(1, "Buy now")] * 6 + [(1, "buy NOW")] * 5 + [(1, f"own {k}") for k in range(9)]  # 11 of 20 repeat
    rows += [(2, "same")] * 10 + [(2, f"own {k}") for k in range(10)]  # exactly half
    rows += [(3, "")] * 30 + [(4, "same")] * 19 + [(None, "same")] * 40  # emptied texts, too few posts, no account
    posts = spark.createDataFrame(rows, "user_id long, clean string")
    assert [tuple(r) for r in reports.bulk_posters(posts).collect()] == [(1, 20, 11)]
    assert reports.bulk_posters(posts.limit(0)).count() == 0


def test_spam_impact(spark, small_dir, tmp_path):
    percents = ["pct_posts", "pct_positive", "pct_neutral", "pct_negative", "pct_irrelevant"]
    # The stored posts, twice each, with and without an account that repeats itself.
    stored = read_table(spark, small_dir, "archived_posts").filter("lang = 'en' AND text IS NOT NULL")
    accounts = F.when(F.col("id") % 3 == 0, F.lit(-5)).otherwise(F.col("id"))
    spam = stored.withColumn("user_id", accounts.cast(stored.schema["user_id"].dataType)).withColumn(
        "text", F.when(F.col("user_id") == -5, F.lit("great phone, buy this phone today")).otherwise(F.col("text")))
    for name, posts in (("clean", stored.withColumn("user_id", F.col("id"))), ("spam", spam)):
        folder = tmp_path / name
        posts.union(posts).write.parquet(str(folder / "archived_posts.parquet"))
        for table in ("sentiment_labels", "lexicon"):
            read_table(spark, small_dir, table).write.parquet(str(folder / f"{table}.parquet"))
        rows = model_jobs.spam_impact_report(spark, str(folder)).collect()
        n, repeated = (posts.select("id").distinct().filter(c).count() for c in ("true", "id % 3 = 0"))
        assert [r.topic_id for r in sorted(rows)] == list(range(10))
        assert {(r.posts, r.kept_posts) for r in rows} == {(n, n if name == "clean" else n - repeated)}
        same = [abs((r[p] or 0) - (r[f"kept_{p}"] or 0)) < 1e-9 for r in rows for p in percents]
        assert all(same) if name == "clean" else not all(same)
