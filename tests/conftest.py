"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from bopages.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", shuffle_partitions=4, app="bopages-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bopages-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def norm(value):
    """Comparable form of a cell from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def pages_df(spark, rows):
    """Page rows (nr, url, page_type, html) built by a test."""
    return spark.createDataFrame(rows, "nr long, url string, page_type string, html string")
