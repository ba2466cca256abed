"""End-to-end jobs against what their rows should be, over the odd copy of the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookline import schemas
from bookline.operators import book as B
from bookline.operators import factors as FX
from bookline.operators import normalize as N
from bookline.operators import quality as Q
from bookline.plans import batch


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def l2_rows(spark, odd):
    return batch.l2_events(spark, odd).persist()


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("column, back", [("receipt_ts", None), ("event_ts", None), ("event_ts", dt.timedelta(hours=3))])
def test_recent_rows_equal_those_of_the_whole_history(small_feed, l2_rows, column, back):
    span = dt.timedelta(hours=1)
    as_of = back and Q.latest_time(l2_rows) - back
    recent = FX.recent_l2_events(B.prepare(N.l2_messages(small_feed), 50), as_of, span, column, chunk_messages=50)
    assert _rows(Q.lookback_filter(recent, as_of, span, column)) == _rows(Q.lookback_filter(l2_rows, as_of, span, column))


def test_a_query_leaves_no_cached_tables(spark, odd):
    """A session that runs many queries would fill up with them."""
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = cached().size()
    batch.topic_route(spark, odd).count()
    assert cached().size() <= before


def test_topics_of_messages(spark, odd, small_feed_pdf):
    sampled = {r.msg_id for r in batch.factor_throttle(spark, odd).filter(F.col("exchange").isin("binance", "okx")).collect()}
    expected = Counter()
    for m in small_feed_pdf.drop_duplicates("msg_id").itertuples():
        exchange = m.exchange.lower() if isinstance(m.exchange, str) else None
        symbol = m.symbol if isinstance(m.symbol, str) else None
        kinds = [m.channel] if m.channel in ("trades", "l2", "ticker") else []
        kinds += ["factors"] if m.msg_id in sampled else []
        expected.update((m.msg_id, f"crypto.{exchange}.{k}", symbol) for k in kinds if exchange in ("binance", "okx"))
    assert _rows(batch.topic_route(spark, odd)) == expected


def test_landing_twice_replaces_the_tables(spark, odd):
    first, second = (_rows(batch.feed_to_tables(spark, odd)) for _ in range(2))
    assert first == second
    scanned = batch.feed_scan_query(spark, odd)
    for kind, rows in (("trades", N.trade_events(scanned)), ("ticker", N.ticker_events(scanned)),
                       ("l2", FX.l2_events(N.l2_messages(scanned)))):
        assert sum(r[-1] for r in second if r[0] == kind) == rows.filter(F.col("exchange").isin("binance", "okx")).count()


def test_rows_to_land_are_worked_out_once(spark, odd):
    """The rows are read several times while they land; copies are dropped before they are stored."""
    rows, _ = batch.build_tables(spark, odd)
    for kind in ("trades", "ticker", "factors"):
        assert "Aggregate" not in rows[kind]._jdf.queryExecution().optimizedPlan().toString()
        assert rows[kind].count() == rows[kind].select("msg_id").distinct().count() > 0


def test_rows_removed_by_the_depth_filter(spark, odd, l2_rows):
    listed = _counts(batch.l2_delta_rows(spark, odd))
    kept = _counts(l2_rows.filter("type = 'delta'"))
    shown = _counts(l2_rows.filter("type = 'snapshot'"))
    for r in batch.depth_filter_savings(spark, odd).collect():
        key = (r.exchange, r.symbol)
        assert (r.delta_rows, r.kept_rows, r.snapshot_rows) == (listed[key], kept[key], shown[key])


def _counts(df) -> Counter:
    return Counter({(r.exchange, r.symbol): r["count"] for r in df.groupBy("exchange", "symbol").count().collect()})


def test_union_of_feed_and_bus(spark, odd, l2_rows):
    both = batch.venue_union(spark, odd)
    columns = [c for c in schemas.L2_COLUMNS if c != "msg_id"]
    assert _rows(both.filter("source = 'feed'").select(columns)) == _rows(l2_rows.select(columns))
    assert both.filter("source = 'bus'").count() == batch.json_ingest(spark, odd).count()
