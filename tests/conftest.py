"""Shared fixtures: one local Spark session and the folder holding the test tables.

The tables folder comes from the TEST_DATA_DIR environment variable; it holds
sf0.001, sf0.01 and sf0.1 (and an 'odd' copy with nulls and repeats, when present).
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from rillet.session import build_session


def tables(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rillet-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="rillet-run-")


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_bag(rows) -> Counter:
    """Rows (Spark Rows or tuples) as a multiset of normalised tuples."""
    return Counter(_norm(r) for r in rows)


def assert_same_rows(left, right, sums_tolerance: bool = False):
    a, b = as_bag(left), as_bag(right)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {sum((a - b).values())} only left {only_a}; "
                             f"{sum((b - a).values())} only right {only_b}")
