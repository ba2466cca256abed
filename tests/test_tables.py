"""Landed tables, plans and the publish-then-load round trip."""

from __future__ import annotations

import tempfile

from bookline import schemas
from bookline.operators import normalize as N
from bookline.plans import batch
from bookline.sources.feed import read_feed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reset_leaves_empty_tables(spark, data_root):
    """The result is made in the JVM: rows made in Python would start workers beside those of the replay."""
    result = batch.table_reset(spark, f"{data_root}/sf0.001")
    assert _rows(result) == sorted((kind, 0) for kind in schemas.KINDS)
    assert result.columns == ["table_name", "rows"]
    assert "RDD" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_flattening_stays_in_the_jvm(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001/feed_msgs.parquet")
    for df in (N.trade_events(feed), N.ticker_events(feed), N.l2_delta_rows(feed),
               N.l2_snapshot_rows(feed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Pandas" not in plan
        assert "PushedFilters: [IsNotNull(channel), EqualTo(channel," in plan
    plan = N.trade_events(feed)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "delta" not in scan and "bids" not in scan
