"""DuckDB statements of what several queries return, over the raw tables as views.

Each statement lives in ``sql/`` under a name for what it computes; the mapping below says which
query it states. Queries that need the book replay, the throttle or an approximate percentile have
no statement here; their tests compare them with a sequential model instead.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")

# Query name -> statement file.
STATEMENTS = {
    "trade_events": "trade_rows.sql",
    "json_roundtrip": "trade_rows.sql",
    "ticker_events": "ticker_rows.sql",
    "l2_delta_rows": "l2_delta_level_rows.sql",
    "l2_snapshot_rows": "l2_snapshot_top_levels.sql",
    "book_state": "book_after_last_message.sql",
    "channel_split": "channel_branches.sql",
    "route_validate": "route_verdicts.sql",
    "feed_dedup": "feed_copies.sql",
    "feed_message_counts": "feed_counts.sql",
    "bus_dedup": "bus_copies.sql",
    "feed_scan": "subscribed_messages.sql",
    "json_ingest": "bus_l2_rows.sql",
    "bus_dq_stream_alignment": "bus_stream_alignment.sql",
}


def statement(name: str) -> str:
    return (_SQL / STATEMENTS[name]).read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
