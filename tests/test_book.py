"""Book, depth filter, factors and throttle against the sequential model, on the odd feed.

Small chunks force many chunk boundaries, so the starting books and the throttle's stitching are
exercised; the result must not depend on the chunk size.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import book_model as M
from bookline.operators import book as B
from bookline.operators import factors as FX
from bookline.operators import normalize as N

CHUNKS = [7, 10**9]


@pytest.fixture(scope="module")
def model(small_feed_pdf):
    return M.replay(small_feed_pdf)


@pytest.fixture(scope="module", params=CHUNKS)
def prepared(request, small_feed):
    return B.prepare(N.l2_messages(small_feed), request.param)


def test_quotes_match_model(prepared, model):
    got = FX.quotes(prepared).toPandas().sort_values("msg_id").reset_index(drop=True)
    exp = model["quotes"].sort_values("msg_id").reset_index(drop=True)
    assert list(got["msg_id"]) == list(exp["msg_id"])
    for c in ["best_bid", "best_ask", "bid_volume", "ask_volume", "receipt_us"]:
        assert list(got[c]) == list(exp[c]), c
    assert list(got["book_event_us"]) == list(exp["event_us"])
    assert [None if v is None else v for v in got["checksum"]] == list(exp["checksum"])


def test_depth_filter_matches_model(prepared, model):
    got = list(tuple(r) for r in FX.depth_filter(prepared).select(
        "msg_id", "exchange", "symbol", "side", "price", "amount").collect())
    assert sorted(got, key=str) == sorted(model["kept"], key=str)


def test_top_levels_match_model(prepared, model):
    got = list(tuple(r) for r in B.top_levels_per_message(prepared, 5).select(
        "msg_id", "exchange", "symbol", "side", "level", "price", "amount").collect())
    assert sorted(got, key=str) == sorted(model["tops"], key=str)


def test_throttle_matches_model(prepared, model):
    got = sorted(r.msg_id for r in FX.factor_throttle(prepared).collect())
    assert got == M.throttle(model["quotes"])


def test_trades_against_book_match_model(prepared, small_feed, small_feed_pdf, model):
    got = list(tuple(r) for r in FX.trade_book_asof(small_feed, prepared).select(
        "msg_id", "book_msg_id", "best_bid", "best_ask").collect())
    assert sorted(got, key=str) == sorted(M.trades_against_book(small_feed_pdf, model["history"]),
                                          key=str)


def test_book_at_end_matches_model(small_feed, model):
    got = B.book_at_end(N.l2_messages(small_feed, dedup=False)).collect()
    rows = [(r.exchange, r.symbol, r.side, r.price, r.amount, r.as_of_msg_id) for r in got]
    exp = []
    for (ex, sym), (book, last) in model["finals"].items():
        for side in ("bid", "ask"):
            for p, a in book[side].items():
                exp.append((ex, sym, side, p, a, last))
    assert sorted(rows, key=str) == sorted(exp, key=str)


def test_factor_events_columns(prepared, model):
    got = FX.factor_events(prepared)
    assert got.columns == ["msg_id", "exchange", "symbol", "mid_price", "spread", "imbalance_5",
                           "best_bid", "best_ask", "checksum", "event_ts", "receipt_ts"]
    row = got.orderBy("msg_id").first()
    q = model["quotes"].set_index("msg_id").loc[row.msg_id]
    assert row.mid_price == (q.best_bid + q.best_ask) / 2
    assert row.spread == q.best_ask - q.best_bid
    assert got.filter(F.abs("imbalance_5") > 1).count() == 0


def test_one_replay_gives_both_tables(prepared):
    chunk = 7 if prepared.agg(F.max("chunk")).first()[0] > 0 else 10**9
    l2, factors = FX.l2_and_factor_events(prepared, chunk_messages=chunk)
    key = str
    assert sorted(map(tuple, l2.collect()), key=key) == sorted(
        map(tuple, FX.l2_events(prepared, chunk_messages=chunk).collect()), key=key)
    assert sorted(map(tuple, factors.collect()), key=key) == sorted(
        map(tuple, FX.factor_events(prepared, chunk_messages=chunk).collect()), key=key)
