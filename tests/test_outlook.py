"""Reports that look across exchanges or ahead in time, against plain versions over the odd copy of the feed."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from book_model import _none, dedup, micros, replay, throttle
from pyspark.sql import functions as F

from bookline.operators import arbitrage as AR
from bookline.operators import book as B
from bookline.operators import normalize as N
from bookline.operators import outlook as OL
from bookline.plans import batch

CHUNK = 40


@pytest.fixture(scope="module")
def model(small_feed_pdf):
    return replay(small_feed_pdf)


@pytest.fixture(scope="module")
def history(small_feed_pdf, model):
    """Per instrument the quotes after every L2 message: (msg_id, receipt time, best bid, best ask)."""
    receipt = {r.msg_id: micros(r.receipt_timestamp) for r in small_feed_pdf.itertuples()}
    return {k: [(m, receipt[m], b, a) for m, b, a in sorted(h)] for k, h in model["history"].items()}


@pytest.fixture(scope="module")
def quotes(small_feed):
    return OL.quotes_after_every_message(N.l2_messages(small_feed), CHUNK)


def _mid_at(history, us):
    """Mid price after the last message received by then; None if the book is one-sided or ends before."""
    before = [q for q in history if q[1] <= us]
    if not before or history[-1][1] < us or None in before[-1][2:]:
        return None
    return (before[-1][2] + before[-1][3]) / 2


def _close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_signal_report(quotes, model, history):
    q = model["quotes"]
    sampled = q[q.msg_id.isin(throttle(q))]
    expected = {}
    for horizon in OL.HORIZONS:
        groups = defaultdict(list)
        for r in sampled.itertuples():
            key = r.exchange, _none(r.symbol)
            later = _mid_at(history[key], r.receipt_us + horizon * 1_000_000)
            total = r.bid_volume + r.ask_volume
            if later is not None:
                groups[key].append(((r.bid_volume - r.ask_volume) / total if total > 0 else 0.0, later - (r.best_bid + r.best_ask) / 2))
        for key, rows in groups.items():
            x, y = np.array(rows).T
            varied = len({*x}) > 1 and len({*y}) > 1
            signs = [a * b > 0 for a, b in rows if a != 0 and b != 0]
            expected[(*key, horizon)] = (len(rows), np.corrcoef(x, y)[0, 1] if varied else None, np.mean(signs) if signs else None)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in OL.signal_report(quotes).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    for key, values in expected.items():
        assert all(map(_close, found[key], values)), key


def test_trades_against_the_book_and_what_they_cost(spark, data_root, small_feed, small_feed_pdf, quotes, history):
    features = {r.msg_id: r for r in batch.trade_tick_features(spark, f"{data_root}/odd").collect()}
    trades = N.trade_events(small_feed).collect()
    assert features.keys() == {t.msg_id for t in trades}
    receipt = {r.msg_id: micros(r.receipt_timestamp) for r in small_feed_pdf.itertuples()}
    groups = defaultdict(list)
    for t in trades:
        past = [q for q in history.get((t.exchange, t.symbol), []) if q[0] < t.msg_id]
        bid, ask = past[-1][2:] if past else (None, None)
        mid = None if bid is None or ask is None else (bid + ask) / 2
        distance = None if mid is None or t.price is None else t.price - mid
        f = features[t.msg_id]
        assert (f.side, f.price, f.amount, f.best_bid, f.best_ask, f.mid_price, f.mid_distance) == (
            t.side, t.price, t.amount, bid, ask, mid, distance)
        assert f.spread == (None if mid is None else ask - bid)
        if t.side in ("buy", "sell") and (t.amount or 0) > 0 and distance is not None:
            later = _mid_at(history[t.exchange, t.symbol], receipt[t.msg_id] + 60_000_000)
            if later is not None:
                sign = 2 if t.side == "buy" else -2
                groups[t.exchange, t.symbol].append((t.amount, sign * distance, sign * (t.price - later), sign * (later - mid)))
    report = {(r.exchange, r.symbol): r for r in OL.cost_report(N.trade_events(small_feed), quotes).collect()}
    assert report.keys() == groups.keys() and report
    for key, rows in groups.items():
        amount, *parts = np.array(rows).T
        r = report[key]
        assert r.trades == len(rows) and _close(r.volume, amount.sum())
        for got, part in zip((r.effective_spread, r.realized_spread, r.price_impact), parts):
            assert _close(got, float((part * amount).sum() / amount.sum()))
        assert _close(r.effective_spread, r.realized_spread + r.price_impact)


def _plain_periods(history, max_age_us):
    """Opportunities found by looking at every moment at which any quote starts or ends."""
    held = {key: [(q[1], min([n[1] for n in h[i + 1:i + 2]] + [q[1] + max_age_us]), *q[2:]) for i, q in enumerate(h)]
            for key, h in history.items() if key[1] is not None and key[0] in ("binance", "okx")}
    out = set()
    for symbol in {s for _, s in held}:
        for buy, sell in permutations(("binance", "okx"), 2):
            asks, bids = held.get((buy, symbol), []), held.get((sell, symbol), [])
            parts = sorted((max(a[0], b[0]), min(a[1], b[1]), b[2] - a[3]) for a in asks for b in bids
                           if max(a[0], b[0]) < min(a[1], b[1]) and None not in (a[3], b[2]) and b[2] > a[3])
            while parts:
                start, end, edge = parts.pop(0)
                while parts and parts[0][0] == end:
                    _, end, more = parts.pop(0)
                    edge = max(edge, more)
                out.add((symbol, buy, sell, start, end, edge))
    return out


@pytest.mark.parametrize("stretch, max_age_s", [(60_000_000, 5), (700_000, 5), (10_000_000_000, 3600)])
def test_arbitrage_periods(quotes, history, stretch, max_age_s):
    found = AR.arbitrage_periods(quotes, max_age_s, stretch=stretch).select(
        *AR._PAIR, F.unix_micros("start_ts"), F.unix_micros("end_ts"), "max_edge").collect()
    assert len(found) == len({*found})
    assert {*map(tuple, found)} == _plain_periods(history, max_age_s * 1_000_000)


def test_arbitrage_periods_of_made_up_quotes(spark):
    """Prices that cross often, quotes that come at once, and gaps; made up for the test."""
    rng = np.random.default_rng(7)
    rows, history, t = [], defaultdict(list), 0
    for i in range(1500):
        t += int(rng.choice([0, 1, 7, 1000, 9000]))
        exchange = ("binance", "okx")[rng.integers(2)]
        bid = None if rng.random() < 0.1 else float(rng.integers(90, 110))
        ask = None if rng.random() < 0.1 else float(rng.integers(95, 115))
        rows.append((exchange, "A-B", i, t, bid, ask))
        history[exchange, "A-B"].append((i, t, bid, ask))
    quotes = spark.createDataFrame(rows, "exchange string, symbol string, msg_id long, receipt_us long, best_bid double, best_ask double")
    for stretch in (500, 60_000_000):
        found = AR.arbitrage_periods(quotes, 0.004, stretch=stretch).select(
            *AR._PAIR, F.unix_micros("start_ts"), F.unix_micros("end_ts"), "max_edge").collect()
        assert len(found) > 100 and {*map(tuple, found)} == _plain_periods(history, 4000)


def test_depth_profile(small_feed, small_feed_pdf):
    depths = (1, 5, 10, 30)
    expected = defaultdict(list)
    l2 = dedup(small_feed_pdf)
    l2 = l2[l2.channel == "l2"].assign(ex=lambda d: d.exchange.str.lower())
    tops = defaultdict(lambda: {"bid": [], "ask": []})
    for m, _, _, side, _, _, amount in replay(small_feed_pdf, top_n=30)["tops"]:
        tops[m][side].append(amount)
    for r in l2.itertuples():
        minute = micros(r.receipt_timestamp) // 60_000_000 * 60_000_000
        for n in depths:
            expected[r.ex, _none(r.symbol), minute, n].append([sum(tops[r.msg_id][s][:n]) for s in ("bid", "ask")])
    found = B.depth_profile(N.l2_messages(small_feed), depths, chunk_messages=CHUNK).withColumn("minute", F.unix_micros("minute")).collect()
    assert len(found) == len(expected)
    for r in found:
        volumes = expected[r.exchange, r.symbol, r.minute, r.levels]
        assert r.messages == len(volumes)
        assert np.allclose((r.bid_volume, r.ask_volume), np.mean(volumes, axis=0))
