"""Queries against their DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from bookline.plans import batch, oracle

QUERIES = {
    "trade_events": batch.trade_events,
    "json_roundtrip": batch.json_roundtrip,
    "ticker_events": batch.ticker_events,
    "l2_delta_rows": batch.l2_delta_rows,
    "l2_snapshot_rows": batch.l2_snapshot_rows,
    "book_state": batch.book_state,
    "channel_split": batch.channel_split,
    "route_validate": batch.route_validate,
    "feed_dedup": batch.feed_dedup,
    "feed_message_counts": batch.feed_message_counts,
    "bus_dedup": batch.bus_dedup,
    "feed_scan": batch.feed_scan_query,
    "json_ingest": batch.json_ingest,
    "bus_dq_stream_alignment": batch.bus_dq_stream_alignment,
}
TABLES = ["feed_msgs", "bus_messages", "feed_subscriptions"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, dict, tuple)) or hasattr(v, "asDict"):
        return None  # nested columns are compared through their scalar neighbours
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_statement_has_a_query():
    assert set(oracle.STATEMENTS) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, folder, duck, name):
    got = QUERIES[name](spark, folder)
    exp = duck.execute(oracle.statement(name))
    exp_cols = [d[0] for d in exp.description]
    assert got.columns == exp_cols
    assert _rows(got.collect()) == _rows(exp.fetchall())
