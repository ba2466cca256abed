"""Stalls and mid bars against plain pandas versions of the same rules, on the odd feed."""

from __future__ import annotations

import pandas as pd
import pytest

import book_model as M
from bookline.operators import book as B
from bookline.operators import factors as FX
from bookline.operators import normalize as N
from bookline.operators import stalls as ST


@pytest.mark.parametrize("span", [16, 1 << 16])
def test_feed_stalls_match_pandas(small_feed, small_feed_pdf, span):
    got = [(r.exchange, r.symbol, r.channel, r.msg_id, r.prev_msg_id, r.gap_ms)
           for r in ST.feed_stalls(small_feed, 60, id_span=span).collect()]
    f = M.dedup(small_feed_pdf).copy()
    f["ex"] = f["exchange"].str.lower()
    f["us"] = [M.micros(x) for x in f["receipt_timestamp"]]
    exp = []
    for (ex, sym, ch), g in f.groupby(["ex", "symbol", "channel"], dropna=False):
        g = g.sort_values("msg_id")
        ids, us = g["msg_id"].tolist(), g["us"].tolist()
        for i in range(1, len(ids)):
            gap = int((us[i] - us[i - 1]) / 1000)
            if gap > 60_000:
                exp.append((ex, None if pd.isna(sym) else sym, ch, ids[i], ids[i - 1], gap))
    assert sorted(got, key=str) == sorted(exp, key=str)
    assert got  # the odd feed has silences longer than a minute


def test_mid_bars_match_pandas(small_feed, small_feed_pdf):
    got = ST.mid_bars(FX.quotes(B.prepare(N.l2_messages(small_feed), 7), chunk_messages=7)).toPandas()
    q = M.replay(small_feed_pdf)["quotes"].copy()
    q["mid"] = (q.best_bid + q.best_ask) / 2
    q["spread"] = q.best_ask - q.best_bid
    q["bar"] = q.receipt_us // 60_000_000
    exp = {}
    for (ex, sym, bar), g in q.sort_values("msg_id").groupby(["exchange", "symbol", "bar"], dropna=False):
        exp[(ex, None if pd.isna(sym) else sym, bar)] = (
            g.mid.iloc[0], g.mid.max(), g.mid.min(), g.mid.iloc[-1], len(g))
    assert len(got) == len(exp)
    for r in got.itertuples(index=False):
        key = (r.exchange, None if pd.isna(r.symbol) else r.symbol,
               int(r.bar_start.value // 60_000_000_000))
        assert (r.open, r.high, r.low, r.close, r.quotes) == exp[key]
