"""Messages that were received out of order: a later msg_id with an earlier receipt time, as after a replayed recording."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from book_model import micros, replay, throttle
from pyspark.sql import functions as F

from bookline import schemas
from bookline.operators import book as B
from bookline.operators import factors as FX
from bookline.operators import normalize as N
from bookline.operators import outlook as OL
from bookline.plans import batch
from bookline.sources.feed import read_feed

START = 1_793_600_000


@pytest.fixture(scope="module")
def folder(spark):
    """A made-up feed of two instruments, whose second half goes back to the first half's hours."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        late = 30 * (rng.random() < 0.1)
        t = START + 0.25 * (i % 250) + (i // 250) * 20 - late
        row = dict(msg_id=100 + i, exchange="OKX", symbol=("A-USDT", None)[i % 2], timestamp=t, receipt_timestamp=t)
        if i % 5 == 4:
            row |= dict(channel="trades", side="buy", price="100", amount="1")
        else:
            bid = 100.0 + int(rng.integers(-3, 4))
            levels = [[dict(price=p, amount=float(rng.integers(1, 9)))] for p in (bid, bid + 1)]
            row |= dict(channel="l2", bids=levels[0], asks=levels[1], sequence_number=i)
        rows.append(tuple(row.get(f.name) for f in schemas.FEED.fields))
    path = tempfile.mkdtemp(prefix="late-")
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.parquet(f"{path}/feed_msgs.parquet")
    return path


@pytest.fixture(scope="module")
def model(folder):
    return replay(pd.read_parquet(f"{folder}/feed_msgs.parquet"))


@pytest.fixture(scope="module")
def sampled(model):
    """The msg_ids at which factors are sampled, found one message after the other."""
    found = throttle(model["quotes"])
    assert len(found) > 50
    return found


def _ids(df):
    return sorted(r.msg_id for r in df.select("msg_id").collect())


@pytest.mark.parametrize("chunk", [7, 40, 10**9])
def test_throttle(spark, folder, sampled, chunk):
    msgs = B.prepare(N.l2_messages(read_feed(spark, f"{folder}/feed_msgs.parquet")), chunk)
    assert _ids(FX.factor_throttle(msgs, chunk_messages=chunk)) == sampled


def test_factor_events(spark, folder, model, sampled):
    quotes = model["quotes"].set_index("msg_id")
    rows = {r.msg_id: (r.best_bid, r.best_ask) for r in batch.factor_events(spark, folder).collect()}
    assert rows == {m: (quotes.best_bid[m], quotes.best_ask[m]) for m in sampled}


def test_topics_of_samples(spark, folder, sampled):
    assert _ids(batch.topic_route(spark, folder).where("topic = 'crypto.okx.factors'")) == sampled


def test_published_factors(spark, folder, model, sampled):
    found = batch.bus_publish(spark, folder).where("topic = 'crypto.okx.factors'")
    quotes = model["quotes"].set_index("msg_id")
    assert sorted(float(r[0]) for r in found.select(F.get_json_object("value", "$.best_bid")).collect()) == sorted(
        quotes.best_bid[sampled])


def test_backtest_rows(spark, folder, sampled):
    rows = batch.backtest_dataset(spark, folder).collect()
    assert sorted(r.msg_id for r in rows) == sampled
    # Every trade buys 1, and counts at the next sample of its instrument.
    ends = [max(m for m in sampled if m % 2 == i) for i in (0, 1)]
    assert sum(r.buy_volume for r in rows) == sum(m < ends[m % 2] for m in range(104, 500, 5))


def test_order_costs_count_every_sample(spark, folder, sampled):
    rows = batch.order_cost_curve(spark, folder).where("side = 'buy' and order_value = 1000")
    assert rows.agg(F.sum("samples")).first()[0] == len(sampled)


def test_signal_report_takes_the_newest_book(spark, folder, model, sampled):
    """The book at an instant is that of the greatest msg_id received by then, whatever was received last."""
    feed = pd.read_parquet(f"{folder}/feed_msgs.parquet")
    receipt = {r.msg_id: micros(r.receipt_timestamp) for r in feed.itertuples()}
    quotes = model["quotes"].set_index("msg_id")
    mid = (quotes.best_bid + quotes.best_ask) / 2
    signs = {}
    for m in sampled:
        line = [q for q in quotes.index if q % 2 == m % 2]
        total = quotes.bid_volume[m] + quotes.ask_volume[m]
        for horizon in OL.HORIZONS:
            at = receipt[m] + horizon * 1_000_000
            if max(receipt[q] for q in line) >= at:
                change = mid[max(q for q in line if receipt[q] <= at)] - mid[m]
                signs.setdefault((m % 2, horizon), []).append(np.sign(change * (quotes.bid_volume[m] - quotes.ask_volume[m]) / total))
    expected = {k: (len(v), np.mean([s > 0 for s in v if s]) if any(v) else None) for k, v in signs.items()}
    found = {(int(r.symbol is None), r.horizon_s): (r.samples, r.hit_rate) for r in batch.factor_signal_eval(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_forecast_rows(spark, folder, model, sampled):
    quotes = model["quotes"].set_index("msg_id")
    mid = quotes.best_bid + quotes.best_ask
    expected = {}
    for m in sampled:
        later = [q for q in quotes.index if q > m and q % 2 == m % 2 and mid[q] != mid[m]]
        if later:
            expected[m] = bool(mid[min(later)] > mid[m])
    assert {r.msg_id: r.up for r in batch.mid_move_forecast(spark, folder).collect()} == expected
