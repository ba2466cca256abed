"""Hourly quality, stored books and the causes of sequence gaps, against plain versions over the odd copy of the feed."""

from __future__ import annotations

import datetime as dt

import pytest
from book_model import _none, dedup, micros, replay
from pyspark.sql import functions as F

from bookline.operators import book as B
from bookline.operators import checkpoints as CP
from bookline.operators import gap_causes as GC
from bookline.operators import normalize as N
from bookline.operators import quality as Q
from bookline.plans import batch

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def test_stored_books_and_books_restored_from_them(spark, odd, small_feed, small_feed_pdf):
    feed = dedup(small_feed_pdf)
    feed = feed[feed.channel == "l2"].assign(hour=lambda d: d.receipt_timestamp.map(micros) // CP.HOUR_US)
    expected = set()
    for hour in sorted(feed.hour.unique()):
        now = {(r.exchange.lower(), _none(r.symbol)) for r in feed[feed.hour == hour].itertuples()}
        for key, (book, msg_id) in replay(feed[feed.hour <= hour])["finals"].items():
            if key in now:
                expected |= {(hour * CP.HOUR_US, *key, side, p, a, msg_id) for side in book for p, a in book[side].items()}
    stored = batch.book_checkpoints(spark, odd).persist()
    found = stored.withColumn("hour", F.unix_micros("hour")).collect()
    assert len(found) == len(expected) and {*map(tuple, found)} == expected

    msgs = N.l2_messages(small_feed).persist()
    times = sorted(feed.receipt_timestamp.map(micros))
    for at_us in (times[0] + 1, times[len(times) // 2], times[-1]):
        restored = CP.restore_books(stored, msgs, at_us).collect()
        assert sorted(restored, key=str) == sorted(B.book_at_instant(msgs, at_us).collect(), key=str) and restored


def test_causes_of_made_up_gaps(spark):
    """Sequence numbers made up for the test: jumps, a reset, repeats, and numbers that only some tables have."""
    t0 = dt.datetime(2026, 11, 2, 6, tzinfo=dt.timezone.utc)
    seqs = [1, 2, 9, 10, 10, 70_000, 5, 6, 200_000, 7, None, 12]
    l2 = [("okx", s, t0 + i * dt.timedelta(seconds=1), n) for s in ("A", None) for i, n in enumerate(seqs)] + [("okx", "A", None, 11)]
    fields = "exchange string, symbol string, event_ts timestamp, seq_id long"
    messages = [("okx", "A", None, n) for n in [*seqs, 3, 3, 4, 11, 69_999, 300_000]]
    other = [("okx", "A", None, n) for n in (4, 8, 8, 150_000)] + [("binance", "A", None, 13)]
    found = GC.gap_causes(*[spark.createDataFrame(rows, fields) for rows in (l2, messages, other)]).collect()
    have = [{n for e, s, _, n in rows if (e, s) == ("okx", "A") and n is not None} for rows in (l2, messages, other)]
    expected = set()
    for g in Q.sequence_gaps(spark.createDataFrame(l2, fields).filter("symbol is not null")).collect():
        between = {n for n in set().union(*have) if g.prev_seq_id < n < g.seq_id}
        counts = [len(between & have[0]), len(between & have[1] - have[0]), len(between & have[2] - have[1] - have[0])]
        missing = g.seq_id - g.prev_seq_id - 1
        expected.add((g.exchange, g.symbol, g.event_ts, g.seq_id, g.prev_seq_id, missing, *counts, missing - sum(counts)))
    assert {*map(tuple, found)} == expected and len(found) == 3


def test_gap_causes_add_up(spark, odd):
    gaps = batch.sequence_gap_causes(spark, odd).collect()
    assert gaps and all(g.missing == g.reordered + g.filtered + g.elsewhere + g.unseen and min(g[5:]) >= 0 for g in gaps)
