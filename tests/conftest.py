"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import Row, SparkSession


def tables_dir(scale: str) -> str:
    """Folder of the Parquet tables at one scale (or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the checkout, as an installed
    # package would be found on a cluster.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in (REPO_ROOT, os.environ.get("PYTHONPATH", "")) if p
    )
    checkpoints = tempfile.mkdtemp(prefix="newswire-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("newswire-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def plain(v):
    """A comparable Python value: rows and structs to tuples, instants to naive UTC."""
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list:
    return sorted((plain(r) for r in df.collect()), key=repr)
