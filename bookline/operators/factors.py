"""Per-message book queries: best quotes, mid and spread, depth imbalance, the sampled factors
table, trades against the book, and the depth-filtered L2 table.

All of them read one chunked replay of the book (see ``bookline.operators.book``); the rest is
column arithmetic that stays in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline import schemas
from bookline.functions import INSTRUMENT, instrument_join
from bookline.operators import book as B
from bookline.operators.normalize import DEFAULT_DEPTH, delta_rows_of, snapshot_rows_of, trade_events
from bookline.operators.throttle import DEFAULT_INTERVAL_US, throttle
from bookline.session import materialize

# Levels per side summed by the depth imbalance.
DEFAULT_IMBALANCE_LEVELS = 5


def imbalance(bid_volume: Column, ask_volume: Column) -> Column:
    """(Vb - Va) / (Vb + Va), or 0 when the total is not positive (never divides by zero)."""
    total = bid_volume + ask_volume
    return F.when(total > 0, (bid_volume - ask_volume) / total).otherwise(F.lit(0.0))


def quotes(msgs: DataFrame, levels: int = DEFAULT_IMBALANCE_LEVELS,
           chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Best quotes and top-``levels`` volumes after every message with a two-sided book."""
    return B.quotes_per_message(msgs, levels, chunk_messages)


def best_bid_ask(msgs: DataFrame, **kw) -> DataFrame:
    """Top of book after every L2 message that leaves both sides non-empty."""
    return quotes(msgs, **kw).select("msg_id", *INSTRUMENT, "best_bid", "best_ask")


def mid_spread(msgs: DataFrame, **kw) -> DataFrame:
    """Mid price and spread after every message with a two-sided book; crossed books kept."""
    q = quotes(msgs, **kw)
    return q.select("msg_id", *INSTRUMENT, "best_bid", "best_ask",
                    ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid_price"),
                    (F.col("best_ask") - F.col("best_bid")).alias("spread"))


def depth_imbalance(msgs: DataFrame, levels: int = DEFAULT_IMBALANCE_LEVELS, **kw) -> DataFrame:
    """Volume imbalance of the best ``levels`` levels per side after every two-sided message."""
    q = quotes(msgs, levels, **kw)
    return q.select("msg_id", *INSTRUMENT,
                    F.col("bid_volume").alias(f"bid_volume_{levels}"),
                    F.col("ask_volume").alias(f"ask_volume_{levels}"),
                    imbalance(F.col("bid_volume"), F.col("ask_volume")).alias(f"imbalance_{levels}"))


def sampled_quotes(msgs: DataFrame, interval_us: int = DEFAULT_INTERVAL_US,
                   levels: int = DEFAULT_IMBALANCE_LEVELS,
                   chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """The quote rows the throttle keeps: at most one per interval per instrument."""
    return throttle(materialize(quotes(msgs, levels, chunk_messages), "quotes"), interval_us)


def factor_throttle(msgs: DataFrame, interval_us: int = DEFAULT_INTERVAL_US, **kw) -> DataFrame:
    """The L2 messages at which factors are sampled."""
    return sampled_quotes(msgs, interval_us, **kw).select(
        "msg_id", *INSTRUMENT, F.timestamp_micros("receipt_us").alias("receipt_ts"))


def factor_rows(sampled: DataFrame) -> DataFrame:
    """Factor table rows from sampled quote rows."""
    return sampled.select(
        "msg_id", *INSTRUMENT,
        ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid_price"),
        (F.col("best_ask") - F.col("best_bid")).alias("spread"),
        imbalance(F.col("bid_volume"), F.col("ask_volume")).alias("imbalance_5"),
        "best_bid", "best_ask", "checksum",
        F.timestamp_micros("book_event_us").alias("event_ts"),
        F.timestamp_micros("receipt_us").alias("receipt_ts"))


def factor_events(msgs: DataFrame, interval_us: int = DEFAULT_INTERVAL_US, **kw) -> DataFrame:
    """The factors table: best quotes, mid, spread and top-5 imbalance at sampled messages.

    Factors are produced even when the depth filter dropped every row of the message, because
    they read the book, not the published rows.
    """
    return factor_rows(sampled_quotes(msgs, interval_us, **kw)).select(*schemas.FACTOR_COLUMNS)


def depth_filter(msgs: DataFrame, depth: int = DEFAULT_DEPTH,
                 chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Delta rows kept by the depth filter: removals always, other levels only if their price is
    among the ``depth`` best of its side once the whole message is applied."""
    return B.depth_filtered_deltas(msgs, depth, chunk_messages).select(*schemas.L2_COLUMNS)


def l2_events(msgs: DataFrame, depth: int = DEFAULT_DEPTH,
              chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """The L2 table: retained snapshot rows plus depth-filtered delta rows."""
    snaps = snapshot_rows_of(msgs, depth).select(*schemas.L2_COLUMNS)
    return snaps.unionByName(depth_filter(msgs, depth, chunk_messages))


def recent_l2_events(msgs: DataFrame, as_of: dt.datetime | None, lookback: dt.timedelta,
                     column: str = "receipt_ts", depth: int = DEFAULT_DEPTH,
                     chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """L2 table rows from which those newer than ``as_of - lookback`` by ``column`` can be picked.

    Only the parts of the book's history that can hold such rows are replayed. Without ``as_of``, which
    then is the table's latest receipt, that part starts from the latest row known without a replay: the
    depth filter keeps all removals, and snapshots don't pass through it. The latest row is in the result.
    """
    msgs = B.prepare(msgs, chunk_messages)
    snaps = snapshot_rows_of(msgs, depth).select(*schemas.L2_COLUMNS)
    known = as_of
    if known is None:
        removals = delta_rows_of(msgs).filter(F.col("amount") <= 0)
        known = snaps.select("receipt_ts").unionByName(removals.select("receipt_ts")).agg(F.max("receipt_ts")).first()[0]
    if known is None:
        return l2_events(msgs, depth, chunk_messages)

    def recent(receipt_ts: Column, time: Column) -> Column:
        newer = time > F.lit(known - lookback)
        return newer if as_of is not None else newer | (receipt_ts >= F.lit(known))

    wanted = recent(F.timestamp_micros("receipt_us"), F.timestamp_micros(column.replace("_ts", "_us")))
    deltas = B.depth_filtered_deltas(msgs, depth, chunk_messages, wanted).select(*schemas.L2_COLUMNS)
    return snaps.unionByName(deltas).filter(recent(F.col("receipt_ts"), F.col(column)))


def l2_and_factor_events(msgs: DataFrame, depth: int = DEFAULT_DEPTH,
                         interval_us: int = DEFAULT_INTERVAL_US,
                         chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> tuple[DataFrame, DataFrame]:
    """(L2 table rows, factors table rows) from a single replay of the book, and one run of the throttle."""
    msgs = B.prepare(msgs, chunk_messages)
    both = B.filtered_deltas_and_quotes(msgs, depth, DEFAULT_IMBALANCE_LEVELS, chunk_messages)
    l2 = snapshot_rows_of(msgs, depth).select(*schemas.L2_COLUMNS).unionByName(
        B.kept_deltas_of(both).select(*schemas.L2_COLUMNS))
    factors = factor_rows(throttle(B.quotes_of(both), interval_us)).select(*schemas.FACTOR_COLUMNS)
    return l2, materialize(factors, "factors")


def trade_book_asof(feed: DataFrame, msgs: DataFrame,
                    chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Every trade with the best quotes of its instrument's book as the trade arrived.

    book_msg_id is the instrument's last L2 message before the trade; a side that is empty then
    gives NULL. Trades join the replay as probes in the chunk their msg_id falls in, so no
    per-instrument as-of join is needed.
    """
    trades = trade_events(feed).select("msg_id", *INSTRUMENT, "price")
    at = B.book_at_messages(msgs, trades.select(*INSTRUMENT, "msg_id"), chunk_messages)
    joined = instrument_join(trades, at, "left", extra=["msg_id"])
    return joined.select("msg_id", *INSTRUMENT, "price", "book_msg_id", "best_bid", "best_ask")


def depth_filter_savings(msgs: DataFrame, depth: int = DEFAULT_DEPTH,
                         chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Per instrument: delta rows before and after the depth filter, the share removed, and
    snapshot levels listed against snapshot rows published."""
    per_msg = msgs.groupBy(*INSTRUMENT).agg(
        F.sum(F.when(F.col("is_snapshot"), F.col("listed_levels")).otherwise(0))
        .cast("long").alias("snapshot_levels"))
    deltas = delta_rows_of(msgs).groupBy(*INSTRUMENT).agg(F.count(F.lit(1)).alias("delta_rows"))
    kept = depth_filter(msgs, depth, chunk_messages).groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("kept_rows"))
    snaps = snapshot_rows_of(msgs, depth).groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("snapshot_rows"))
    out = instrument_join(per_msg, deltas, "left")
    out = instrument_join(out, kept, "left")
    out = instrument_join(out, snaps, "left")
    d = F.coalesce(F.col("delta_rows"), F.lit(0)).cast("long")
    k = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long")
    return out.select(
        *INSTRUMENT, d.alias("delta_rows"), k.alias("kept_rows"),
        F.when(d > 0, F.lit(1.0) - k / d).alias("removed_share"),
        "snapshot_levels",
        F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("long").alias("snapshot_rows"))
