"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    from moodmap.session import build_session
    s = build_session("moodmap-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodmap-test-ckpt-"))
    yield s


def normalise(value, places: int = 6):
    """Comparable form of a result cell: floats rounded, containers normalised."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    return value


def rows_of(df) -> list:
    return sorted((normalise(tuple(r)) for r in df.collect()), key=repr)


def assert_same_rows(actual: list, expected: list) -> None:
    a = sorted((normalise(tuple(r)) for r in actual), key=repr)
    e = sorted((normalise(tuple(r)) for r in expected), key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
