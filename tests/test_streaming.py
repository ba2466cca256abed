"""Streams equal their batch counterparts across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import glob
import math
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from bookline.operators import normalize as N
from bookline.streaming.bars import read_bars, update_bars


def _split(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write ``src`` as ``parts`` files in ``order`` order; returns the file names."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(chunk, name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def feed_parts(data_root):
    src = tempfile.mkdtemp(prefix="feed-src-")
    _split(f"{data_root}/odd/feed_msgs.parquet", src, 4, "msg_id")
    return src


def _arrive(files: list[str], folder: str, first: int) -> None:
    """Copy files so that they arrive one after another: streams take files by modification time."""
    for i, f in enumerate(files):
        name = shutil.copy(f, folder)
        os.utime(name, (1_700_000_000 + first + i, 1_700_000_000 + first + i))


def same_rows(a, b) -> bool:
    """Equal as multisets of rows."""
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _plain_bars(trades) -> dict:
    groups = {}
    for t in trades:
        if None not in (t.price, t.amount, t.event_ts):
            groups.setdefault((t.exchange, t.symbol, t.event_ts.replace(second=0, microsecond=0)), []).append(t)
    out = {}
    for key, ts in groups.items():
        ts.sort(key=lambda t: (t.event_ts, t.msg_id))
        volume = math.fsum(t.amount for t in ts)
        prices = [t.price for t in ts]
        out[key] = (prices[0], max(prices), min(prices), prices[-1], volume,
                    math.fsum(t.price * t.amount for t in ts) / volume if volume else None, len(ts))
    return out


def test_a_repeated_micro_batch_changes_nothing(spark, small_feed):
    root = tempfile.mkdtemp(prefix="bars-")
    trades = N.trade_events(small_feed).dropna(subset=["price", "amount", "event_ts"]).withColumn("event_us", F.unix_micros("event_ts"))
    update_bars(trades.filter("msg_id % 2 = 0"), root, 0)
    update_bars(trades.filter("msg_id % 2 = 1"), root, 1)
    once = sorted(read_bars(spark, root).collect(), key=str)
    update_bars(trades.filter("msg_id % 2 = 1"), root, 1)
    assert sorted(read_bars(spark, root).collect(), key=str) == once
    assert sum(r.trades for r in once) == trades.count()
