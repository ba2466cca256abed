"""A plain sequential model of the collector's book, filter, factor and throttle rules.

It replays each instrument's L2 messages one by one with dicts, exactly as the rules read, and is
the brute-force reference the Spark jobs are tested against on small inputs.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def micros(seconds: float | None) -> int | None:
    """Epoch seconds to epoch microseconds the way a UTC datetime is built from a float."""
    if seconds is None or (isinstance(seconds, float) and math.isnan(seconds)):
        return None
    return (dt.datetime.fromtimestamp(seconds, tz=UTC) - EPOCH) // dt.timedelta(microseconds=1)


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def dedup(feed: pd.DataFrame) -> pd.DataFrame:
    return feed.drop_duplicates(subset=["msg_id"], keep="first")


def _clean(levels) -> dict[float, float]:
    book: dict[float, float] = {}
    for lv in levels if levels is not None else []:
        book[lv["price"]] = lv["amount"]
    return {p: a for p, a in book.items() if a > 0}


def _best_first(side: str, book: dict[float, float]) -> list[float]:
    return sorted(book, reverse=(side == "bid"))


def replay(feed: pd.DataFrame, depth: int = 30, levels: int = 5, top_n: int = 5) -> dict:
    """Replay every instrument. Returns quotes, top rows, kept delta rows, final books, and the
    book at every L2 message (for probes)."""
    msgs = dedup(feed)
    l2 = msgs[msgs["channel"] == "l2"].copy()
    l2["ex"] = l2["exchange"].str.lower()
    quotes, tops, kept, finals = [], [], [], {}
    history = defaultdict(list)  # instrument -> [(msg_id, best_bid, best_ask)]
    for (ex, sym), grp in l2.groupby(["ex", "symbol"], dropna=False, sort=False):
        sym = _none(sym)
        book = {"bid": {}, "ask": {}}
        for row in grp.sort_values("msg_id").itertuples(index=False):
            delta = row.delta
            if delta is None or len(delta) == 0:
                book = {"bid": _clean(row.bids), "ask": _clean(row.asks)}
                rows = []
            else:
                rows = []
                for key, lvls in delta:
                    side = "bid" if key == "bid" else "ask"
                    for lv in lvls if lvls is not None else []:
                        p, a = lv["price"], lv["amount"]
                        if a > 0:
                            book[side][p] = a
                        else:
                            book[side].pop(p, None)
                        rows.append((side, p, a))
            best = {s: _best_first(s, book[s]) for s in ("bid", "ask")}
            for side, p, a in rows:
                if not (a > 0) or p in best[side][:depth]:
                    kept.append((row.msg_id, ex, sym, side, p, a))
            bb = best["bid"][0] if best["bid"] else None
            ba = best["ask"][0] if best["ask"] else None
            history[(ex, sym)].append((row.msg_id, bb, ba))
            if bb is not None and ba is not None:
                vb = float(sum(book["bid"][p] for p in best["bid"][:levels]))
                va = float(sum(book["ask"][p] for p in best["ask"][:levels]))
                ts = _none(row.timestamp)
                ev = micros(row.receipt_timestamp) if (ts is None or ts == 0) else micros(ts)
                quotes.append(dict(msg_id=row.msg_id, exchange=ex, symbol=sym, best_bid=bb,
                                   best_ask=ba, bid_volume=vb, ask_volume=va,
                                   receipt_us=micros(row.receipt_timestamp), event_us=ev,
                                   checksum=None if _none(row.checksum) is None
                                   else str(int(row.checksum))))
            for s in ("bid", "ask"):
                for i, p in enumerate(best[s][:top_n], start=1):
                    tops.append((row.msg_id, ex, sym, s, i, p, book[s][p]))
        finals[(ex, sym)] = (book, int(grp["msg_id"].max()))
    return dict(quotes=pd.DataFrame(quotes), tops=tops, kept=kept, finals=finals, history=history)


def throttle(quotes: pd.DataFrame, interval_us: int = 1_000_000) -> list[int]:
    """msg_ids kept: first candidate, then each at least ``interval_us`` after the last kept."""
    out = []
    for _, grp in quotes.groupby(["exchange", "symbol"], dropna=False, sort=False):
        last = None
        for r in grp.sort_values("msg_id").itertuples(index=False):
            if last is None or r.receipt_us - last >= interval_us:
                out.append(r.msg_id)
                last = r.receipt_us
    return sorted(out)


def trades_against_book(feed: pd.DataFrame, history: dict) -> list[tuple]:
    """(msg_id, book_msg_id, best_bid, best_ask) of every trade."""
    msgs = dedup(feed)
    trades = msgs[msgs["channel"] == "trades"]
    out = []
    for r in trades.itertuples(index=False):
        key = (r.exchange.lower(), _none(r.symbol))
        prior = [h for h in history.get(key, []) if h[0] < r.msg_id]
        if prior:
            h = max(prior)
            out.append((r.msg_id, h[0], h[1], h[2]))
        else:
            out.append((r.msg_id, None, None, None))
    return sorted(out)
