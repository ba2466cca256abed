"""Stalled streams and mid-price bars.

A stall is a silence: the receipt time between consecutive messages of one instrument and channel
exceeding a threshold. Gaps can be hours long, so the predecessor of a message is found without a
per-instrument window: messages are windowed per msg_id chunk, and the first message of each chunk
takes the last message of the previous non-empty chunk, from a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import epoch_to_ts, lower_exchange
from bookline.sources.feed import dedup_messages

# Silence, in seconds, from which a stream counts as stalled.
DEFAULT_STALL_SECONDS = 60
# Width of the msg_id ranges that split a stream for the predecessor search.
DEFAULT_ID_SPAN = 1 << 16


def previous_in_stream(rows: DataFrame, keys: list[str], order: str, carry: list[str],
                       id_span: int = DEFAULT_ID_SPAN) -> DataFrame:
    """Each row with ``prev_<c>`` for ``c`` in ``carry``: the values of the row before it in
    ``order`` within ``keys``, however far back.

    Rows are windowed per (keys, order bucket); the first row of a bucket takes the last row of
    the nearest earlier non-empty bucket. The per-bucket table has one row per bucket, so its own
    window is small even for the busiest key.
    """
    b = rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(id_span)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    lagged = b.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
                      F.row_number().over(w).alias("_pos"))
    tails = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*carry), F.col(order)).alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    handover = tails.select(*keys, "_bucket", F.lag("_tail").over(wb).alias("_before"))
    j = _join_on(lagged, handover, keys + ["_bucket"])
    first = F.col("_pos") == 1
    out = j.select(*rows.columns, *[
        F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
        for c in carry])
    return out


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], "_before")
    cond = None
    for k in keys:
        t = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = t if cond is None else cond & t
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def feed_stalls(feed: DataFrame, stall_seconds: float = DEFAULT_STALL_SECONDS,
                id_span: int = DEFAULT_ID_SPAN) -> DataFrame:
    """Silences longer than ``stall_seconds`` per instrument and channel, one row each.

    Columns: exchange, symbol, channel, msg_id (the message ending the silence), receipt_ts,
    prev_msg_id, prev_receipt_ts, gap_ms.
    """
    msgs = dedup_messages(feed.select(
        "msg_id", lower_exchange("exchange").alias("exchange"), "symbol", "channel",
        "receipt_timestamp"))
    keys = ["exchange", "symbol", "channel"]
    paired = previous_in_stream(msgs, keys, "msg_id", ["msg_id", "receipt_timestamp"], id_span)
    gap = paired.select(
        *keys, "msg_id", epoch_to_ts("receipt_timestamp").alias("receipt_ts"),
        F.col("prev_msg_id"), epoch_to_ts("prev_receipt_timestamp").alias("prev_receipt_ts"))
    gap = gap.withColumn(
        "gap_ms", ((F.unix_micros("receipt_ts") - F.unix_micros("prev_receipt_ts")) / 1000)
        .cast("long"))
    return gap.filter(F.col("gap_ms") > F.lit(int(stall_seconds * 1000)))


def mid_bars(quotes: DataFrame, minutes: int = 1) -> DataFrame:
    """Per instrument and ``minutes``-wide bar of receipt time: open, high, low and close of the
    mid price, mean spread, and quote count, from per-message quotes (best bid and ask after every
    two-sided message, with receipt_us).

    Open and close are the mids of the bar's first and last messages; the aggregate is partial on
    the map side, so a busy instrument does not load one task.
    """
    width = minutes * 60_000_000
    bar = (F.floor(F.col("receipt_us") / F.lit(width)) * F.lit(width)).cast("long")
    mids = quotes.select(
        "exchange", "symbol", "msg_id", "receipt_us",
        ((F.col("best_bid") + F.col("best_ask")) / 2).alias("mid_price"),
        (F.col("best_ask") - F.col("best_bid")).alias("spread"))
    return (mids.withColumn("bar_us", bar)
            .groupBy("exchange", "symbol", "bar_us")
            .agg(F.min_by("mid_price", "msg_id").alias("open"),
                 F.max("mid_price").alias("high"),
                 F.min("mid_price").alias("low"),
                 F.max_by("mid_price", "msg_id").alias("close"),
                 F.avg("spread").alias("mean_spread"),
                 F.count(F.lit(1)).alias("quotes"))
            .select("exchange", "symbol", F.timestamp_micros("bar_us").alias("bar_start"),
                    "open", "high", "low", "close", "mean_spread", "quotes"))

