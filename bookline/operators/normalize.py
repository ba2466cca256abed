"""Flatten recorded feed messages into typed rows of the trades, ticker and l2 tables.

Each builder projects first and deduplicates on msg_id second, so the deduplicating shuffle carries
only the output columns. Nothing here shuffles more than once, and snapshot books are cleaned with
array functions inside their own row, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.functions import epoch_to_micros, epoch_to_ts, lower_exchange, parse_double
from bookline.sources.feed import dedup_messages

# Depth of the book the collector keeps and publishes.
DEFAULT_DEPTH = 30
# Spacing of delta map entries in the sequence number of a level within its message.
_ENTRY_STRIDE = 1_000_000


def trade_events(feed: DataFrame) -> DataFrame:
    """One typed row per trade message: prices parsed from text, both times converted.

    ``id`` and ``type`` exist in the table but the collector never fills them, so they are NULL.
    Unparseable price or amount text becomes NULL; no row is dropped for a bad value.
    """
    return dedup_messages(trade_rows(feed))


def trade_rows(feed: DataFrame) -> DataFrame:
    """As ``trade_events``, with a row for every copy of a message."""
    return feed.filter(F.col("channel") == "trades").select(
        "msg_id",
        lower_exchange("exchange").alias("exchange"),
        "symbol",
        "side",
        parse_double("amount").alias("amount"),
        parse_double("price").alias("price"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("type"),
        epoch_to_ts("timestamp").alias("event_ts"),
        epoch_to_ts("receipt_timestamp").alias("receipt_ts"),
    )


def last_price(last: Column, raw: Column) -> Column:
    """The ticker's last price, or the raw payload's when it is missing or zero."""
    fallback = parse_double(F.try_element_at(raw, F.lit("last")))
    return F.coalesce(F.nullif(last, F.lit(0.0)), fallback)


def ticker_events(feed: DataFrame) -> DataFrame:
    """One typed row per ticker message; bid and ask pass through, ``last`` has a fallback."""
    rows = feed.filter(F.col("channel") == "ticker").select(
        "msg_id",
        lower_exchange("exchange").alias("exchange"),
        "symbol",
        "bid",
        "ask",
        last_price(F.col("last"), F.col("raw")).alias("last"),
        epoch_to_ts("timestamp").alias("event_ts"),
        epoch_to_ts("receipt_timestamp").alias("receipt_ts"),
    )
    return dedup_messages(rows)


def clean_side(levels: str, best_first_sign: int) -> Column:
    """A snapshot side as a clean book: best level first, one entry per price, amounts above 0.

    A price listed twice keeps its later entry. ``best_first_sign`` is -1 for bids (highest price
    first) and +1 for asks. Elements are ``struct(price, amount)``; a NULL list is an empty side.
    Sorting and de-duplication happen inside the row with array functions, so a deep snapshot
    never leaves its task.
    """
    keyed = (f"sort_array(transform(coalesce({levels}, array()), (x, i) -> named_struct("
             f"'k', {best_first_sign} * x.price, 'later', -i, 'price', x.price, 'amount', x.amount)))")
    # Sorted by (price best first, later entry first): the first entry of each price wins.
    unique = (f"filter(sorted, (x, i) -> CASE WHEN i = 0 THEN true "
              f"ELSE sorted[i - 1].k != x.k END)")
    # The one-element transform binds the sorted array to a name the filter can index.
    deduped = f"element_at(transform(array({keyed}), sorted -> {unique}), 1)"
    return F.expr(
        f"transform(filter({deduped}, x -> x.amount > 0), "
        f"x -> named_struct('price', x.price, 'amount', x.amount))")


def l2_messages(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per L2 message with its clean snapshot book and raw delta.

    With ``dedup=False`` repeated recordings stay; aggregates that ignore copies (max, max_by) can
    then skip the deduplicating shuffle.

    Columns: msg_id, exchange, symbol, is_snapshot, delta (NULL on snapshots), bid_book and
    ask_book (clean books of snapshots, best first, full depth; NULL on deltas), checksum as text,
    seq_id, event_us (exchange time, no fallback), book_event_us (receipt time when the exchange
    time is missing or zero, as snapshots and factors use) and receipt_us, all in epoch micros;
    listed_levels counts a snapshot's levels as sent, before any cleaning or truncation.
    """
    raw = feed.filter(F.col("channel") == "l2").select(
        "msg_id", "exchange", "symbol", "timestamp", "receipt_timestamp", "delta", "bids", "asks",
        "sequence_number", "checksum")
    msgs = dedup_messages(raw) if dedup else raw
    # size(NULL) is NULL or -1, depending on a session setting.
    is_snap = F.col("delta").isNull() | (F.size("delta") == 0)
    receipt_us = epoch_to_micros("receipt_timestamp")
    ts_missing = F.col("timestamp").isNull() | (F.col("timestamp") == 0)
    return msgs.select(
        "msg_id",
        lower_exchange("exchange").alias("exchange"),
        "symbol",
        is_snap.alias("is_snapshot"),
        F.when(~is_snap, F.col("delta")).alias("delta"),
        F.when(is_snap, clean_side("bids", -1)).alias("bid_book"),
        F.when(is_snap, clean_side("asks", 1)).alias("ask_book"),
        F.col("checksum").cast("string").alias("checksum"),
        F.col("sequence_number").alias("seq_id"),
        epoch_to_micros("timestamp").alias("event_us"),
        F.when(ts_missing, receipt_us).otherwise(epoch_to_micros("timestamp")).alias("book_event_us"),
        receipt_us.alias("receipt_us"),
        F.when(is_snap, _listed("bids") + _listed("asks"))
        .alias("listed_levels"),
    )


def _listed(side: str) -> Column:
    """Number of levels of one side, 0 for NULL whatever the session settings."""
    return F.when(F.col(side).isNull(), 0).otherwise(F.size(side))


def delta_levels(msgs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per level listed in a delta message, in map order then list order.

    ``seq`` orders the levels of one message; ``side`` is 'bid' for the key exactly 'bid' and 'ask'
    for any other key. A key with an empty list gives no rows; a level listed twice gives two.
    ``carry`` names further message columns to keep on each level.
    """
    entries = msgs.filter(~F.col("is_snapshot")).select(
        "*", F.posexplode("delta").alias("entry_pos", "side_key", "levels"))
    levels = entries.select(
        "*", F.posexplode("levels").alias("level_pos", "level"))
    return levels.select(
        "msg_id", "exchange", "symbol",
        F.when(F.col("side_key") == "bid", "bid").otherwise("ask").alias("side"),
        F.col("level.price").alias("price"),
        F.col("level.amount").alias("amount"),
        (F.col("entry_pos").cast("long") * _ENTRY_STRIDE + F.col("level_pos")).alias("seq"),
        "checksum", "seq_id", "event_us", "receipt_us", *carry)


def snapshot_levels(msgs: DataFrame, depth: int | None = None,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per level of each snapshot's clean book, with its 1-based ``level`` per side.

    ``depth`` keeps only the best levels of each side; None keeps the whole book. ``carry`` names
    further message columns to keep on each level.
    """
    snaps = msgs.filter(F.col("is_snapshot"))

    def side(book: str, name: str) -> DataFrame:
        arr = F.col(book) if depth is None else F.slice(F.col(book), 1, depth)
        return snaps.select(
            "msg_id", "exchange", "symbol", F.lit(name).alias("side"),
            F.posexplode(arr).alias("pos", "level_row"), "checksum", "seq_id", "book_event_us",
            "receipt_us", *carry)

    both = side("bid_book", "bid").unionByName(side("ask_book", "ask"))
    return both.select(
        "msg_id", "exchange", "symbol", "side", (F.col("pos") + 1).alias("level"),
        F.col("level_row.price").alias("price"), F.col("level_row.amount").alias("amount"),
        "checksum", "seq_id", "book_event_us", "receipt_us", *carry)


def _l2_row(df: DataFrame, is_snapshot: bool, event_us: str) -> DataFrame:
    return df.select(
        "msg_id", "exchange", "symbol", "side", "price", "amount", "checksum", "seq_id",
        F.lit(is_snapshot).alias("is_snapshot"),
        F.lit("snapshot" if is_snapshot else "delta").alias("type"),
        F.timestamp_micros(event_us).alias("event_ts"),
        F.timestamp_micros("receipt_us").alias("receipt_ts"))


def l2_delta_rows(feed: DataFrame) -> DataFrame:
    """Every level of every delta message as an l2 row, before any depth filter."""
    return _l2_row(delta_levels(l2_messages(feed)), False, "event_us")


def l2_snapshot_rows(feed: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The retained book of each snapshot as l2 rows: the best ``depth`` levels per side."""
    return snapshot_rows_of(l2_messages(feed), depth)


def snapshot_rows_of(msgs: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    return _l2_row(snapshot_levels(msgs, depth), True, "book_event_us")


def delta_rows_of(msgs: DataFrame) -> DataFrame:
    return _l2_row(delta_levels(msgs), False, "event_us")
