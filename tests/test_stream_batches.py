"""Stream jobs take many small files together: micro-batches follow the size of the feed, not its number of files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from moodmap.plans import stream_jobs
from moodmap.sources.tables import TABLES, read_table, table_path
from moodmap.streaming import feed as SF


@pytest.fixture(scope="module")
def many_files(spark, small_dir) -> str:
    """The small tables with the feed in nine files."""
    folder = tempfile.mkdtemp(prefix="moodmap-test-")
    for name in TABLES:
        if name != "feed_messages":
            shutil.copy(table_path(small_dir, name), folder)
    read_table(spark, small_dir, "feed_messages").repartition(9).write.parquet(table_path(folder, "feed_messages"))
    return folder


@pytest.mark.parametrize("job, table", [
    ("live_session_dashboard", "metrics"),
    ("purge_deleted_posts", "archive/posts"),
    ("archive_feed_posts", "posts"),
    ("emit_session_updates", "delivered"),
    ("rising_words", "counts"),
    ("analyze_feed_stream", "analyzed"),
    ("stream_window_metrics", "metrics"),
])
def test_small_files_share_a_batch(spark, many_files, job, table):
    out = tempfile.mkdtemp(prefix="moodmap-test-")
    assert not getattr(stream_jobs, job)(spark, many_files, out).isEmpty()
    assert SF.committed_attempts(spark, os.path.join(out, table)).count() == 1
