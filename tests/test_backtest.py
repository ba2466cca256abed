"""Rows for backtests and forecasts of the mid price, against plain versions over the odd copy of the feed."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from book_model import _none, replay, throttle
from pyspark.sql import functions as F

from bookline.operators import backtest as BT
from bookline.operators import forecast as FC
from bookline.operators import normalize as N
from bookline.operators import outlook as OL

SAMPLE = "exchange string, symbol string, msg_id long, receipt_ts timestamp, mid_price double, spread double, imbalance_5 double"


@pytest.fixture(scope="module")
def quotes(small_feed_pdf):
    """Per instrument: (msg_id, receipt time, mid price) after every message with a two-sided book, and the sampled ids."""
    q = replay(small_feed_pdf)["quotes"]
    out = defaultdict(list)
    for r in q.sort_values("msg_id").itertuples():
        out[r.exchange, _none(r.symbol)].append((r.msg_id, r.receipt_us, (r.best_bid + r.best_ask) / 2))
    return out, set(throttle(q))


@pytest.mark.parametrize("cell", [7, 1 << 16])
def test_backtest_rows(spark, small_feed, quotes, cell):
    history, sampled = quotes
    rows = [(*k, m, dt.datetime.fromtimestamp(us / 1e6, dt.timezone.utc), mid, 0.0, 0.0)
            for k, h in history.items() for m, us, mid in h if m in sampled]
    trades, tickers = N.trade_events(small_feed), N.ticker_events(small_feed)
    found = {r.msg_id: r for r in BT.backtest_rows(spark.createDataFrame(rows, SAMPLE), trades, tickers, cell=cell)
             .withColumns({c: F.unix_micros(c) for c in ("receipt_ts", "trade_ts", "ticker_ts")}).collect()}
    assert found.keys() == sampled
    events = {name: defaultdict(list) for name in ("trade", "ticker")}
    for name, df, price in (("trade", trades, "price"), ("ticker", tickers, "last")):
        for r in df.withColumn("us", F.unix_micros("event_ts")).collect():
            events[name][r.exchange, r.symbol].append((r.us, r.msg_id, r[price], r))
    fresh = 0
    for key, h in history.items():
        previous = -1
        for m, _, _ in (q for q in h if q[0] in sampled):
            r = found[m]
            for name, got in (("trade", (r.trade_ts, r.trade_price)), ("ticker", (r.ticker_ts, r.ticker_last))):
                known = [e[:3] for e in events[name][key] if e[1] < m and e[0] is not None and e[2] is not None]
                us, _, price = max(known, default=(None, None, None))
                stale = us is None or r.receipt_ts - us > 5_000_000
                assert got == ((None, None) if stale else (us, price))
                fresh += not stale
            for side, volume in (("buy", r.buy_volume), ("sell", r.sell_volume)):
                between = [e[3].amount or 0 for e in events["trade"][key] if previous < e[1] < m and e[3].side == side]
                assert math.isclose(volume, sum(between), abs_tol=1e-9)
            previous = m
    assert fresh


def test_backtest_rows_without_trades(spark):
    """One made-up sample, and no trade or ticker at all."""
    sample = spark.createDataFrame([("okx", None, 1, dt.datetime(2024, 1, 1), 2.0, 1.0, 0.0)], SAMPLE)
    none = spark.createDataFrame([], "exchange string, symbol string, msg_id long, side string, amount double, price double, "
                                     "last double, event_ts timestamp")
    (row,) = BT.backtest_rows(sample, none, none).collect()
    assert row[7:] == (None, None, None, None, 0.0, 0.0)
    assert BT.backtest_rows(sample.limit(0), none, none).count() == 0


def test_backtest_windows_grow_from_the_start(spark, capsys):
    """A window that reaches to the end of its rows is worked out anew for each, so that many rows take ever longer."""
    now = dt.datetime(2024, 1, 1)
    sample = spark.createDataFrame([("okx", "A", 3, now, 2.0, 1.0, 0.0)], SAMPLE)
    event = spark.createDataFrame([("okx", "A", 1, "buy", 1.0, 2.0, 2.0, now)], "exchange string, symbol string, msg_id long, "
                                  "side string, amount double, price double, last double, event_ts timestamp")
    BT.backtest_rows(sample, event, event).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_forecast_rows_and_losses(small_feed, quotes):
    history, sampled = quotes
    receipts = sorted(us for h in history.values() for _, us, _ in h)
    split_us = receipts[len(receipts) // 2]
    expected = {}
    for h in history.values():
        for i, (m, us, mid) in enumerate(h):
            later = next((q for q in h[i + 1:] if q[2] != mid), None)
            if m in sampled and later is not None and (later[1] < split_us or us >= split_us):
                expected[m] = ("train" if later[1] < split_us else "test", later[2] > mid)
    every = OL.quotes_after_every_message(N.l2_messages(small_feed), 40)
    split = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=split_us)
    rows = FC.mid_move_forecast(every, split).collect()
    assert {r.msg_id: (r.phase, r.up) for r in rows} == expected and len(rows) == len(expected)
    share = sum(up for phase, up in expected.values() if phase == "train") / sum(p == "train" for p, _ in expected.values())
    for phase, allowed in (("train", 1.0), ("test", 1.1)):
        of = [(r.up, r.p_up) for r in rows if r.phase == phase]
        loss = sum(-math.log(p if up else 1 - p) for up, p in of) / len(of)
        assert of and loss <= allowed * sum(-math.log(share if up else 1 - share) for up, _ in of) / len(of)
    # Before the first receipt there is nothing to learn from.
    assert {(r.phase, r.p_up) for r in FC.mid_move_forecast(every, dt.datetime(1990, 1, 1)).collect()} == {("test", None)}


def test_forecast_learns_from_the_imbalance(spark):
    """Made-up samples whose mid price follows the imbalance nine times out of ten."""
    rows = [(i % 10 != 0, 0.8, 0.0) for i in range(300)] + [(i % 10 == 0, -0.8, 0.0) for i in range(300)]
    train = spark.createDataFrame(rows, "up boolean, imbalance_5 double, last_move double")
    given = {r.imbalance_5: r.p for r in train.select("imbalance_5", FC.fit_rise(train).alias("p")).distinct().collect()}
    assert given[0.8] > 0.8 and given[-0.8] < 0.2
