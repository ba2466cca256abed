"""Hand-built edge cases for each row rule, on rows the tests build themselves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bookline import schemas
from bookline.operators import book as B
from bookline.operators import factors as FX
from bookline.operators import normalize as N
from bookline.operators import quality as Q
from bookline.operators import routing as RT

T0 = 1_800_000_000.0  # an arbitrary epoch second for the made-up feeds below


def feed_rows(spark, rows):
    """Feed rows from partial dicts; missing fields are NULL."""
    names = [f.name for f in schemas.FEED.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.FEED)


def lv(*pairs):
    return [{"price": float(p), "amount": float(a)} for p, a in pairs]


def l2(msg_id, t, delta=None, bids=None, asks=None, **kw):
    if isinstance(delta, list):
        delta = dict(delta)  # entries keep their listed order
    base = dict(msg_id=msg_id, channel="l2", exchange="BINANCE", symbol="TEST-USDT",
                timestamp=T0 + t, receipt_timestamp=T0 + t, delta=delta, bids=bids, asks=asks,
                sequence_number=msg_id)
    base.update(kw)
    return base


@pytest.fixture(scope="module")
def scenario(spark):
    """Eight L2 messages of one instrument (receipt seconds after T0)."""
    return feed_rows(spark, [
        l2(1, 0.5, bids=lv((100, 2), (99, 4), (98, 8)), asks=lv((101, 1), (102, 1))),
        l2(2, 1.0, delta=[("bid", lv((97, 1), (96, 0)))]),
        l2(3, 1.5, delta=[("bid", lv((100, 0))), ("ask", lv((101, 3)))]),
        l2(4, 2.5, delta=[("ask", lv((101, 0), (102, 0)))]),
        l2(5, 2.75, delta=[("ask", lv((98.5, 4)))]),
        l2(6, 3.75, delta=[("bid", []), ("ask", [])]),
        l2(7, 5.0, bids=[], asks=[]),
        l2(8, 5.25, delta=[("bid", lv((90, 1))), ("ask", lv((91, 3)))]),
    ])


@pytest.mark.parametrize("chunk", [2, 1000])
def test_scenario_depth_filter(scenario, chunk):
    msgs = B.prepare(N.l2_messages(scenario), chunk)
    rows = FX.l2_events(msgs, depth=2, chunk_messages=chunk).collect()
    per_msg = {}
    for r in rows:
        per_msg[r.msg_id] = per_msg.get(r.msg_id, 0) + 1
    # Snapshot keeps 2 levels per side; a deep new level drops, removals always pass.
    assert per_msg == {1: 4, 2: 1, 3: 2, 4: 2, 5: 1, 8: 2}
    kept2 = [(r.side, r.price, r.amount) for r in rows if r.msg_id == 2]
    assert kept2 == [("bid", 96.0, 0.0)]


@pytest.mark.parametrize("chunk", [2, 1000])
def test_scenario_factors(scenario, chunk):
    msgs = B.prepare(N.l2_messages(scenario), chunk)
    got = {r.msg_id: r for r in FX.factor_events(msgs, chunk_messages=chunk).collect()}
    # 2 is too soon, 4 is one-sided, 7 empties the book; the timer moves only on samples.
    assert sorted(got) == [1, 3, 5, 6, 8]
    assert (got[1].best_bid, got[1].best_ask, got[1].mid_price, got[1].spread) == (100, 101, 100.5, 1)
    # The full book counts for the imbalance: bids 2+4+8 against asks 1+1.
    assert got[1].imbalance_5 == pytest.approx(0.75)
    assert (got[3].best_bid, got[3].best_ask, got[3].spread) == (99, 101, 2)
    assert (got[5].best_bid, got[5].best_ask, got[5].mid_price, got[5].spread) == (99, 98.5, 98.75, -0.5)
    assert (got[6].best_bid, got[6].best_ask) == (99, 98.5)
    assert (got[8].best_bid, got[8].best_ask, got[8].imbalance_5) == (90, 91, -0.5)


def test_scenario_book_state(scenario):
    book = B.book_at_end(N.l2_messages(scenario)).collect()
    assert sorted((r.side, r.price, r.amount, r.as_of_msg_id) for r in book) == [
        ("ask", 91.0, 3.0, 8), ("bid", 90.0, 1.0, 8)]


def test_imbalance_of_empty_volumes(spark):
    df = spark.createDataFrame([(0.0, 0.0), (3.0, 1.0)], "vb double, va double")
    got = [r[0] for r in df.select(FX.imbalance(F.col("vb"), F.col("va"))).collect()]
    assert got == [0.0, 0.5]


def test_trade_rows(spark):
    feed = feed_rows(spark, [
        dict(msg_id=1, channel="trades", exchange="OKX", symbol="A", price="1.50", amount="2",
             timestamp=T0, receipt_timestamp=T0 + 0.0000005, side="buy"),
        dict(msg_id=1, channel="trades", exchange="OKX", symbol="A", price="1.50", amount="2",
             timestamp=T0, receipt_timestamp=T0 + 0.0000005, side="buy"),
        dict(msg_id=2, channel="trades", exchange="Binance", symbol=None, price="n/a", amount="",
             timestamp=None, receipt_timestamp=T0),
    ])
    rows = {r.msg_id: r for r in N.trade_events(feed).collect()}
    assert len(rows) == 2
    assert (rows[1].exchange, rows[1].price, rows[1].amount, rows[1].id, rows[1].type) == (
        "okx", 1.5, 2.0, None, None)
    assert (rows[2].exchange, rows[2].price, rows[2].amount, rows[2].event_ts) == (
        "binance", None, None, None)
    utc = dt.timezone.utc
    assert rows[1].receipt_ts.replace(tzinfo=utc) == dt.datetime.fromtimestamp(T0 + 0.0000005, tz=utc) \
        or rows[1].receipt_ts == dt.datetime.fromtimestamp(T0 + 0.0000005, tz=utc).replace(tzinfo=None)


def test_ticker_last_fallback(spark):
    cases = [(1, 5.0, {"last": "7"}), (2, 0.0, {"last": "7"}), (3, None, {"last": "0"}),
             (4, 0.0, {"bidSz": "1"}), (5, 0.0, None)]
    feed = feed_rows(spark, [dict(msg_id=i, channel="ticker", exchange="OKX", symbol="A",
                                  last=last, raw=raw, bid=0.0, ask=None, timestamp=T0,
                                  receipt_timestamp=T0) for i, last, raw in cases])
    got = {r.msg_id: r for r in N.ticker_events(feed).collect()}
    assert [got[i].last for i in range(1, 6)] == [5.0, 7.0, 0.0, None, None]
    assert (got[1].bid, got[1].ask) == (0.0, None)


def test_l2_row_rules(spark):
    feed = feed_rows(spark, [
        l2(1, 0, delta=[("other", lv((5, 1))), ("BID", lv((4, 1)))], checksum=0),
        l2(2, 1, delta=None, bids=lv((3, 1), (3, 2), (2, 0)), asks=None, timestamp=None),
        l2(3, 2, delta=[], bids=lv((1, 1)), asks=None, timestamp=0.0),
    ])
    d = N.l2_delta_rows(feed).collect()
    assert sorted((r.side, r.checksum, r.type, r.is_snapshot) for r in d) == [
        ("ask", "0", "delta", False), ("ask", "0", "delta", False)]
    s = {(r.msg_id, r.price): r for r in N.l2_snapshot_rows(feed).collect()}
    # A repeated price keeps its later entry; a zero amount is no level; time falls back.
    assert sorted(s) == [(2, 3.0), (3, 1.0)]
    assert s[(2, 3.0)].amount == 2.0
    assert s[(2, 3.0)].event_ts == s[(2, 3.0)].receipt_ts
    assert s[(3, 1.0)].event_ts == s[(3, 1.0)].receipt_ts


def test_route_validation(spark):
    feed = feed_rows(spark, [
        dict(msg_id=1, channel="trades", exchange="OKX", receipt_timestamp=T0),
        dict(msg_id=2, channel="trades", exchange="other", receipt_timestamp=T0),
        dict(msg_id=3, channel="book", exchange="OKX", receipt_timestamp=T0),
        dict(msg_id=4, channel="l2", exchange=" OKX", receipt_timestamp=T0),
        dict(msg_id=5, channel="funding", exchange="ZENEX", receipt_timestamp=T0),
    ])
    got = {r.msg_id: (r.valid, r.reason) for r in RT.route_validate(feed, "reject").collect()}
    assert got == {1: (True, None), 2: (False, "exchange"), 3: (False, "kind"),
                   4: (False, "exchange"), 5: (False, "exchange")}
    with pytest.raises(Exception, match="invalid route"):
        RT.route_validate(feed).collect()
    good = feed.filter("msg_id = 1")
    assert RT.route_validate(good).count() == 1


def test_lookback_bounds(spark):
    as_of = dt.datetime(2026, 11, 2, 12, 0, 0)
    df = spark.createDataFrame([(as_of - dt.timedelta(hours=1),), (as_of + dt.timedelta(seconds=1),),
                                (None,)], "receipt_ts timestamp")
    got = [r.receipt_ts for r in Q.lookback_filter(df, as_of).collect()]
    assert got == [as_of + dt.timedelta(seconds=1)]


def _latency_rows(spark, lat_ms):
    base = dt.datetime(2026, 11, 2, 12, 0, 0)
    return spark.createDataFrame(
        [("okx", "A", base, base + dt.timedelta(milliseconds=x)) for x in lat_ms]
        + [("okx", "A", None, base)],
        "exchange string, symbol string, event_ts timestamp, receipt_ts timestamp")


def test_latency_report(spark):
    rows = _latency_rows(spark, [-1.9, 0.9, 10, 31])
    exact = Q.latency_report(rows, exact=True).first()
    assert (exact["count"], exact.avg_latency_ms, exact.p99_latency_ms) == (5, 10.0, 31)
    approx = Q.latency_report(rows).first()
    assert approx.p99_latency_ms == 31


@pytest.mark.parametrize("bucket", [5, 60])
def test_sequence_gaps(spark, bucket):
    base = dt.datetime(2026, 11, 2, 12, 0, 0)
    pts = [(0, 1), (0, 1), (1, 2), (2, 6), (7, 20), (8, 3), (12.9, 5)]
    df = spark.createDataFrame([("okx", "A", base + dt.timedelta(seconds=s), q) for s, q in pts]
                               + [("okx", "B", base, None), ("okx", "B", base, 2), ("okx", "B", base, 3)],
                               "exchange string, symbol string, event_ts timestamp, seq_id long")
    got = Q.sequence_gap_report(df, bucket_seconds=bucket).collect()
    assert [(r.symbol, r.gap_events, r.min_gap_size, r.max_gap_size) for r in got] == [("A", 2, 2, 4)]


def test_alignment(spark):
    base = dt.datetime(2026, 11, 2, 12, 0, 0)
    l2 = spark.createDataFrame([("okx", "A", base + dt.timedelta(seconds=10)),
                                ("okx", "B", base)], "exchange string, symbol string, event_ts timestamp")
    trades = spark.createDataFrame([("okx", "A", base + dt.timedelta(seconds=12.5))],
                                   "exchange string, symbol string, event_ts timestamp")
    inner = Q.stream_alignment(l2, trades).collect()
    assert [(r.symbol, r.lag_ms) for r in inner] == [("A", -2500)]
    full = {r.symbol: r for r in Q.stream_alignment(l2, trades, "full").collect()}
    assert full["B"].max_trade_ts is None and full["B"].lag_ms is None


def test_json_roundtrip_exact(spark):
    rows = spark.createDataFrame([
        Row(msg_id=1, exchange="okx", symbol=None, side="buy", amount=0.1, price=1e-7, id=None,
            type=None, event_ts=dt.datetime(2026, 11, 2, 6, 0, 4, 433001),
            receipt_ts=dt.datetime(2026, 11, 2, 6, 0, 5))],
        "msg_id long, exchange string, symbol string, side string, amount double, price double, "
        "id string, type string, event_ts timestamp, receipt_ts timestamp")
    text = RT.json_encode(rows)
    value = text.first().value
    assert '"symbol":null' in value and "2026-11-02T06:00:04.433001+00:00" in value
    back = RT.json_decode(text, schemas.TABLES["trades"], keep=("msg_id",)).select(*rows.columns)
    assert back.collect() == rows.collect()


def test_json_members_of_the_wrong_type_are_null(spark):
    from bookline import schemas
    from bookline.operators.routing import json_decode

    # Made-up messages: the first is right, the second has every member in another type.
    right = ('{"exchange": "okx", "symbol": "A-B", "price": 1.5, "seq_id": 7, "is_snapshot": true, "checksum": "77",'
             ' "event_ts": "2026-11-02T06:00:00+00:00"}')
    wrong = ('{"exchange": {"a": 1}, "symbol": 5, "price": "NaN", "seq_id": "7", "is_snapshot": "true", "checksum": 77,'
             ' "event_ts": 5}')
    names = ["exchange", "symbol", "price", "seq_id", "is_snapshot", "checksum", "event_ts"]
    rows = spark.createDataFrame([(1, right), (2, wrong), (3, right + " more")], "id int, value string")
    found = {r.id: r for r in json_decode(rows, schemas.TABLES["l2"], keep=("id",)).collect()}
    assert set(found) == {1, 2}
    assert all(found[1][n] is not None for n in names)
    assert all(found[2][n] is None for n in names)
