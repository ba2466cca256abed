"""Book drift at snapshots and the cost of market orders, against plain versions over the odd copy of the feed."""

from __future__ import annotations

from collections import defaultdict

import pytest
from book_model import _none, dedup, micros, replay, throttle
from pyspark.sql import functions as F

from bookline.operators import drift as DR
from bookline.operators import factors as FX
from bookline.operators import normalize as N
from bookline.operators import order_costs as OC
from bookline.operators.replay import fill_amounts

CHUNK = 40


@pytest.fixture(scope="module")
def model(small_feed_pdf):
    return replay(small_feed_pdf, top_n=5000)


@pytest.fixture(scope="module")
def books(model):
    """Per L2 message its book: side to levels, best first."""
    out = defaultdict(lambda: {"bid": [], "ask": []})
    for m, _, _, side, _, price, amount in model["tops"]:
        out[m][side].append((price, amount))
    return out


def test_drift_at_snapshots(small_feed, small_feed_pdf, model, books):
    expected = {}
    feed = dedup(small_feed_pdf)
    snapshots = {r.msg_id for r in feed[feed.channel == "l2"].itertuples() if r.delta is None or len(r.delta) == 0}
    for key, messages in model["history"].items():
        ids = sorted(m for m, _, _ in messages)
        for before, after in zip(ids, ids[1:]):
            for side in ("bid", "ask") if after in snapshots else ():
                old, new = dict(books[before][side][:30]), dict(books[after][side][:30])
                both = old.keys() & new.keys()
                error = next(iter(old)) - next(iter(new)) if old and new else None
                equal = sum(old[p] == new[p] for p in both)
                expected[after, side] = (*key, equal, len(both) - equal, len(new) - len(both), len(old) - len(both), error)
    found = DR.drift_at_snapshots(N.l2_messages(small_feed), chunk_messages=CHUNK).drop("receipt_ts").collect()
    assert len(found) == len(expected) > 4
    assert {(r.msg_id, r.side): (r.exchange, r.symbol, r.matching, r.changed, r.missing, r.extra, r.best_price_error) for r in found} == expected


def test_order_costs(small_feed, small_feed_pdf, model, books):
    quotes = model["quotes"]
    sums = defaultdict(lambda: [0, []])
    for r in quotes[quotes.msg_id.isin(throttle(quotes))].itertuples():
        mid = (r.best_bid + r.best_ask) / 2
        for side, levels in (("buy", books[r.msg_id]["ask"]), ("sell", books[r.msg_id]["bid"])):
            for value in OC.ORDER_VALUES:
                total = sums[r.exchange, _none(r.symbol), r.receipt_us // OC._HOUR_US * OC._HOUR_US, side, value]
                total[0] += 1
                left, taken = value, 0.0
                for price, amount in levels:
                    part = min(amount, left / price)
                    taken, left = taken + part, left - part * price
                    if left <= 1e-9 * value:
                        cost = 10_000 * (value / taken - mid) / mid
                        total[1].append(cost if side == "buy" else -cost)
                        break
    msgs = N.l2_messages(small_feed)
    samples = FX.factor_throttle(msgs, chunk_messages=CHUNK)
    found = OC.order_costs(msgs, samples, chunk_messages=CHUNK).withColumn("hour", F.unix_micros("hour")).collect()
    assert len(found) == len(sums) and any(0 < r.filled < r.samples for r in found)
    for r in found:
        n, costs = sums[tuple(r)[:5]]
        assert (r.samples, r.filled) == (n, len(costs))
        assert r.cost_bps == (pytest.approx(sum(costs) / len(costs), rel=1e-6, abs=1e-6) if costs else None)


def test_orders_take_whole_levels_and_part_of_the_last():
    assert fill_amounts([(10.0, 1.0), (20.0, 2.0)], (5, 10, 30, 50, 51)) == [0.5, 1.0, 2.0, 3.0, None]
    assert fill_amounts([], (1,)) == [None]
