"""The topic model that follows the live feed day by day."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
from pyspark.sql import functions as F
from moodmap.plans import model_jobs
from moodmap.sources.tables import read_table

# Word sets made up for the test.
OLD = [["apple", "banana", "cherry", "grape", "mango", "lemon"], ["piano", "violin", "guitar", "drums", "flute", "cello"]]
NEW = ["rocket", "planet", "comet", "galaxy", "orbit", "lander", "probe", "crater"]


def test_days_are_kept_and_later_messages_change_none(spark, small_dir, tmp_path):
    """The feed arrives in two parts, the second from the middle of the third day on."""
    for name in os.listdir(small_dir):
        if not name.startswith("feed_messages"):
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    feed = read_table(spark, small_dir, "feed_messages")
    start = feed.agg(F.to_date(F.min("arrived_at"))).first()[0]
    hours = (F.unix_timestamp("arrived_at") - F.unix_timestamp(F.lit(start).cast("timestamp"))) / 3600
    folder, out = str(tmp_path / "feed_messages.parquet"), str(tmp_path / "out")
    feed.where(hours < 60).coalesce(1).write.parquet(folder)
    before = model_jobs.evolve_topic_model(spark, str(tmp_path), out).collect()
    feed.where((hours >= 60) & (hours < 120)).coalesce(1).write.mode("append").parquet(folder)
    resumed = {(r.day, r.topic_id): r for r in model_jobs.evolve_topic_model(spark, str(tmp_path), out).collect()}
    whole = model_jobs.evolve_topic_model(spark, str(tmp_path)).collect()
    days = sorted({day for day, _ in resumed})
    assert len(whole) == len(resumed) == 10 * len(days)
    for r in whole:
        other = resumed[r.day, r.topic_id]
        assert (r.posts, r.terms, r.kept) == (other.posts, other.terms, other.kept) and abs(r.share - other.share) < 1e-6
        assert (r.kept is None) == (r.day == days[0])
    newest = max(r.day for r in before)
    assert all(resumed[r.day, r.topic_id] == r for r in before if r.day < newest)
    for day in days:
        assert abs(sum(resumed[day, t].share for t in range(10)) - 1) < 1e-9
