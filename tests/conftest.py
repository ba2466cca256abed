"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start from the JVM's environment; let them import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[8]").appName("bookline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bookline-test-"))
    yield session


@pytest.fixture(scope="session")
def small_feed(spark, data_root):
    """The odd copy of the feed: NULLs, repeated rows and repeated keys."""
    from bookline.sources.feed import read_feed

    return read_feed(spark, f"{data_root}/odd/feed_msgs.parquet")


@pytest.fixture(scope="session")
def small_feed_pdf(data_root):
    import pandas as pd

    return pd.read_parquet(f"{data_root}/odd/feed_msgs.parquet")
