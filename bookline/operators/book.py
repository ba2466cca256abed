"""Order books rebuilt from L2 snapshots and deltas, as Spark jobs.

Two shapes of question are asked of the book:

* **The book at one point per instrument** (after the last message, or at an instant). This is an
  aggregate: per level, the latest update since the instrument's last snapshot. It runs as one
  partial aggregation on (instrument, side, price) and never replays anything.
* **The book after every message** (best quotes, top levels, the depth filter, trades against the
  book). Each answer depends on every earlier message, so it needs a replay. To keep a busy
  instrument from landing in one task, its messages are cut into *chunks* of about
  ``chunk_messages`` messages. The book each chunk starts from is computed in parallel: per chunk
  and level, the last update since the chunk's last snapshot (its "final"); a final stays in force
  for the following chunks until the level is touched again or a snapshot resets the book. Finals
  that are live are fanned out to those chunks, and each chunk replays only its own messages from
  that starting book in one task. Cost is the updates plus live levels times
  chunks, and no task holds more than one chunk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookline.functions import INSTRUMENT, broadcast_if_small, instrument_join
from bookline.operators import replay as R
from bookline.operators.normalize import delta_levels, snapshot_levels
from bookline.session import materialize

# Default number of an instrument's L2 messages per replay chunk.
DEFAULT_CHUNK_MESSAGES = 16_384


def _side_code(col: str = "side"):
    return F.when(F.col(col) == "bid", F.lit(R.BID)).otherwise(F.lit(R.ASK))


def book_updates(msgs: DataFrame) -> DataFrame:
    """Every level a message sets: snapshots' whole clean books and deltas' listed levels.

    Columns: exchange, symbol, msg_id, seq (order within the message), side, price, amount.
    """
    snaps = snapshot_levels(msgs).select(
        "exchange", "symbol", "msg_id", F.col("level").cast("long").alias("seq"), "side", "price",
        "amount")
    deltas = delta_levels(msgs).select(
        "exchange", "symbol", "msg_id", "seq", "side", "price", "amount")
    return snaps.unionByName(deltas)


def _rank_key():
    # Best first: highest bid, lowest ask.
    return F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))


def rank_levels(levels: DataFrame, n: int | None, partition: list[str]) -> DataFrame:
    """Add ``level`` (1 = best) per partition and side; keep the ``n`` best when n is given.

    Prices within a side are distinct, so the rank has no ties. A rank filter on a window is
    planned as a per-partition limit before the shuffle.
    """
    w = Window.partitionBy(*partition, "side").orderBy(_rank_key())
    ranked = levels.withColumn("level", F.row_number().over(w))
    return ranked.filter(F.col("level") <= n) if n is not None else ranked


def book_at_end(msgs: DataFrame) -> DataFrame:
    """Each instrument's full book after its last L2 message in ``msgs``.

    Columns: exchange, symbol, side, price, amount, as_of_msg_id. Only levels with amount above 0.
    """
    last_snap = (msgs.filter("is_snapshot").groupBy(*INSTRUMENT)
                 .agg(F.max("msg_id").alias("last_snapshot")))
    upd = instrument_join(book_updates(msgs), broadcast_if_small(last_snap), "left")
    since = upd.filter(F.col("last_snapshot").isNull() | (F.col("msg_id") >= F.col("last_snapshot")))
    latest = (since.groupBy(*INSTRUMENT, "side", "price")
              .agg(F.max_by("amount", F.struct("msg_id", "seq")).alias("amount")))
    as_of = msgs.groupBy(*INSTRUMENT).agg(F.max("msg_id").alias("as_of_msg_id"))
    return instrument_join(latest.filter(F.col("amount") > 0), broadcast_if_small(as_of),
                           "inner").select(
        *INSTRUMENT, "side", "price", "amount", "as_of_msg_id")


# ----------------------------------------------------------------------------------------------
# Chunked replay


def assign_chunks(msgs: DataFrame, chunk_messages: int) -> DataFrame:
    """Cut each instrument's messages into chunks of ``chunk_messages`` to twice as many messages.

    Messages are counted per instrument and fixed range of msg_id, and a running sum over this small
    table numbers the chunks. A range holds at most ``chunk_messages`` distinct messages, so a burst is
    cut like any other stretch. Adds ``cell`` (the range), ``width`` (its size), ``chunk`` and the
    instrument's ``last_chunk``.
    """
    ranged = msgs.withColumn("width", F.lit(chunk_messages).cast("long")).withColumn("cell", _cell_of("msg_id"))
    counts = ranged.groupBy(*INSTRUMENT, "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*INSTRUMENT).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    chunk = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(chunk_messages)).cast("long")
    numbered = counts.select(*INSTRUMENT, "cell", chunk.alias("chunk"))
    numbered = numbered.withColumn("last_chunk", F.max("chunk").over(Window.partitionBy(*INSTRUMENT)))
    return instrument_join(ranged, broadcast_if_small(numbered), "inner", extra=["cell"])


def _cell_of(msg_id: str):
    return F.floor(F.col(msg_id) / F.col("width")).cast("long")


def locate_chunks(prepared: DataFrame, probes: DataFrame) -> DataFrame:
    """The chunk in which other messages (exchange, symbol, msg_id) of the same instruments fall.

    A range without L2 messages belongs to the chunk before it, or to the first.
    """
    placed = instrument_join(probes.select(*INSTRUMENT, "msg_id"), broadcast_if_small(chunk_stats(prepared)),
                             "inner").withColumn("cell", _cell_of("msg_id"))
    cells = prepared.select(*INSTRUMENT, "cell", "chunk").unionByName(
        placed.select(*INSTRUMENT, "cell", F.lit(None).cast("long").alias("chunk")))
    upto = Window.partitionBy(*INSTRUMENT).orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    filled = cells.groupBy(*INSTRUMENT, "cell").agg(F.max("chunk").alias("chunk")).select(
        *INSTRUMENT, "cell", F.coalesce(F.max("chunk").over(upto), F.lit(0)).alias("chunk"))
    return instrument_join(placed.select(*INSTRUMENT, "cell", "msg_id"), filled, "inner", extra=["cell"]).select(
        *INSTRUMENT, "msg_id", "chunk")


def prepare(msgs: DataFrame, chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Deduplicated L2 messages tagged with their replay chunk, computed once.

    Every per-message book query reads this table several times (levels, chunk statistics,
    starting books, the replay itself). It is checkpointed to the shared folder so the feed is
    scanned and deduplicated once, and a lost executor does not send the work back to the scan.
    Already prepared input is returned as it is.
    """
    if "chunk" in msgs.columns:
        return msgs
    # Chunk statistics and the chunked rows both read the deduplicated messages; keep them on
    # executors (memory, then disk) while the table is written.
    kept = msgs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return materialize(assign_chunks(kept, chunk_messages), "l2_messages")
    finally:
        kept.unpersist()


def chunk_stats(prepared: DataFrame) -> DataFrame:
    """Per instrument: ``width`` and ``last_chunk`` of its chunking."""
    return prepared.groupBy(*INSTRUMENT).agg(
        F.first("width").alias("width"),
        F.first("last_chunk").alias("last_chunk"))


def chunk_info(prepared: DataFrame, active: DataFrame) -> DataFrame:
    """One row per instrument and chunk number: the chunk's last snapshot, the next chunk holding
    a snapshot, the last message before the chunk, and whether the chunk has rows to replay.

    This table has one row per chunk, a tiny fraction of the messages, so its per-instrument
    windows are cheap even for the busiest instrument.
    """
    stats = chunk_stats(prepared)
    chunks = stats.select(*INSTRUMENT, "last_chunk",
                          F.explode(F.sequence(F.lit(0).cast("long"), "last_chunk")).alias("chunk"))
    per_chunk = prepared.groupBy(*INSTRUMENT, "chunk").agg(
        F.max(F.when(F.col("is_snapshot"), F.lit(1)).otherwise(F.lit(0))).alias("has_snapshot"),
        F.max(F.when(F.col("is_snapshot"), F.col("msg_id"))).alias("last_snapshot"),
        F.max("msg_id").alias("max_msg_id"))
    info = instrument_join(chunks, per_chunk, "left", extra=["chunk"])
    info = instrument_join(info, active.withColumn("active", F.lit(True)), "left", extra=["chunk"])
    # A frame that grows from the start is kept up row by row; one that shrinks is worked out anew.
    after = Window.partitionBy(*INSTRUMENT).orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*INSTRUMENT).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    return info.select(
        *INSTRUMENT, "chunk", "last_chunk", "last_snapshot",
        F.min(F.when(F.col("has_snapshot") == 1, F.col("chunk"))).over(after).alias("next_reset"),
        F.max("max_msg_id").over(before).alias("last_before"),
        F.coalesce(F.col("active"), F.lit(False)).alias("active"))


def starting_books(upd_c: DataFrame, info: DataFrame) -> DataFrame:
    """The live levels each active chunk starts from, as (instrument, chunk, side, price, amount).

    A chunk's final for a level is its last update since the chunk's last snapshot. It is in force
    from the next chunk through the chunk that touches the level again or holds the next snapshot.
    ``info`` (from ``chunk_info``) lists every chunk, so each update finds its chunk's row.
    """
    meta = info.select(*INSTRUMENT, "chunk", "last_snapshot", "next_reset", "last_chunk")
    upd = instrument_join(upd_c, meta, "inner", extra=["chunk"])
    since = upd.filter(F.col("last_snapshot").isNull() | (F.col("msg_id") >= F.col("last_snapshot")))
    finals = (since.groupBy(*INSTRUMENT, "chunk", "next_reset", "last_chunk", "side", "price")
              .agg(F.max_by("amount", F.struct("msg_id", "seq")).alias("amount")))
    touch = Window.partitionBy(*INSTRUMENT, "side", "price").orderBy("chunk")
    upper = F.least(F.lead("chunk").over(touch), F.col("next_reset"), F.col("last_chunk"))
    spans = finals.withColumn("upper", upper).filter(
        (F.col("amount") > 0) & (F.col("upper") > F.col("chunk")))
    fanned = spans.select(
        *INSTRUMENT, F.explode(F.sequence(F.col("chunk") + 1, F.col("upper"))).alias("chunk"),
        "side", "price", "amount")
    active = info.filter("active").select(*INSTRUMENT, "chunk")
    return instrument_join(fanned, active, "left_semi", extra=["chunk"])


REPLAY_SCHEMA = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("side", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("receipt_us", T.LongType()),
    T.StructField("book_event_us", T.LongType()),
    T.StructField("event_us", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("seq_id", T.LongType()),
])


def _conform(df: DataFrame) -> DataFrame:
    cols = []
    for f in REPLAY_SCHEMA.fields:
        cols.append(F.col(f.name).cast(f.dataType) if f.name in df.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def replay_rows(msgs: DataFrame, chunk_messages: int = DEFAULT_CHUNK_MESSAGES,
                probes: DataFrame | None = None, wanted: Column | None = None) -> DataFrame:
    """All rows a chunked replay needs, tagged with instrument and chunk (REPLAY_SCHEMA).

    With ``wanted``, a condition on messages, only chunks that hold such a message are replayed.

    ``probes`` (exchange, symbol, msg_id) are non-L2 messages, such as trades, at which the book is
    to be reported; they join the chunk their msg_id falls in.
    """
    prepared = prepare(msgs, chunk_messages)
    level_cols = [*INSTRUMENT, "chunk", "msg_id", "seq", "side", "price", "amount"]
    snap_lv = snapshot_levels(prepared, carry=("chunk",)).select(
        *INSTRUMENT, "chunk", "msg_id", F.col("level").cast("long").alias("seq"), "side", "price",
        "amount")
    delta_lv = delta_levels(prepared, carry=("chunk",)).select(*level_cols)
    upd_c = snap_lv.unionByName(delta_lv)

    active = (prepared if wanted is None else prepared.filter(wanted)).select(*INSTRUMENT, "chunk")
    probes_c = None
    if probes is not None:
        probes_c = locate_chunks(prepared, probes)
        active = active.unionByName(probes_c.select(*INSTRUMENT, "chunk"))
    info = broadcast_if_small(chunk_info(prepared, active.distinct()))
    start = starting_books(upd_c, info)
    if wanted is not None:
        chosen = info.filter("active").select(*INSTRUMENT, "chunk")
        prepared, snap_lv, delta_lv = (instrument_join(rows, chosen, "left_semi", extra=["chunk"])
                                       for rows in (prepared, snap_lv, delta_lv))

    parts = [
        start.select(*INSTRUMENT, "chunk", F.lit(R.START).alias("kind"), F.lit(-1).alias("msg_id"),
                     _side_code().alias("side"), "price", "amount"),
        info.filter("active").select(*INSTRUMENT, "chunk", F.lit(R.START).alias("kind"),
                                     F.lit(-1).alias("msg_id"), F.col("last_before").alias("seq"),
                                     F.lit(-1).alias("side")),
        prepared.select(*INSTRUMENT, "chunk",
                        F.when(F.col("is_snapshot"), F.lit(R.SNAPSHOT)).otherwise(F.lit(R.DELTA))
                        .alias("kind"), "msg_id", "receipt_us", "book_event_us", "event_us",
                        "checksum", "seq_id"),
        snap_lv.select(*INSTRUMENT, "chunk", F.lit(R.SNAP_LEVEL).alias("kind"), "msg_id", "seq",
                       _side_code().alias("side"), "price", "amount"),
        delta_lv.select(*INSTRUMENT, "chunk", F.lit(R.DELTA_LEVEL).alias("kind"), "msg_id", "seq",
                        _side_code().alias("side"), "price", "amount"),
    ]
    if probes_c is not None:
        parts.append(probes_c.select(*INSTRUMENT, "chunk", F.lit(R.PROBE).alias("kind"), "msg_id"))
    out = None
    for p in parts:
        p = _conform(p)
        out = p if out is None else out.unionByName(p)
    return out


QUOTES_SCHEMA = ("exchange string, symbol string, chunk long, msg_id long, receipt_us long, "
                 "book_event_us long, checksum string, best_bid double, best_ask double, "
                 "bid_volume double, ask_volume double")
TOP_SCHEMA = ("exchange string, symbol string, chunk long, msg_id long, side string, level int, "
              "price double, amount double")
FILTERED_SCHEMA = ("exchange string, symbol string, chunk long, msg_id long, side string, "
                   "price double, amount double, checksum string, seq_id long, event_us long, "
                   "receipt_us long")
PROBE_SCHEMA = ("exchange string, symbol string, chunk long, msg_id long, book_msg_id long, "
                "best_bid double, best_ask double")


def _replayed(rows: DataFrame, fn, schema: str) -> DataFrame:
    """What ``fn`` makes of the rows of each chunk (see ``replay.replay_slices``).

    Spark sorts the rows and hands them over in batches, so a Python worker never holds a whole chunk.
    """
    slices = rows.repartition(*INSTRUMENT, "chunk").sortWithinPartitions(*INSTRUMENT, "chunk", "msg_id", "kind", "seq")
    return slices.mapInPandas(lambda batches: R.replay_slices(batches, fn), schema)


def quotes_per_message(msgs: DataFrame, levels: int = 5,
                       chunk_messages: int = DEFAULT_CHUNK_MESSAGES, one_sided: bool = False) -> DataFrame:
    """Best bid/ask and top-``levels`` volumes after every message with a two-sided book; with
    ``one_sided`` after every message, NULL being the best price of an empty side."""
    rows = replay_rows(msgs, chunk_messages)
    return _replayed(rows, lambda p, book: R.quotes_after_messages(p, book, levels, one_sided), QUOTES_SCHEMA)


PROFILE_SCHEMA = ("exchange string, symbol string, chunk long, interval_us long, levels long, bid_volume double, "
                  "ask_volume double, messages long")


def depth_profile(msgs: DataFrame, depths: tuple[int, ...] = (1, 5, 10, 30), seconds: int = 60,
                  chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Mean volume within the best levels of each side, per instrument, minute of receipt and number of levels.

    Every message counts, with the whole book as it leaves it; an empty side has volume 0. The replay adds volumes up
    per minute, so a chunk gives a few rows instead of one for each message and level.
    """
    interval_us = seconds * 1_000_000
    ascending = tuple(sorted(set(depths)))
    sums = _replayed(replay_rows(msgs, chunk_messages), lambda p, book: R.depth_volumes(p, book, ascending, interval_us), PROFILE_SCHEMA)
    total = F.sum("messages")
    return sums.groupBy(*INSTRUMENT, "interval_us", "levels").agg(
        (F.sum("bid_volume") / total).alias("bid_volume"), (F.sum("ask_volume") / total).alias("ask_volume"),
        total.alias("messages")).select(
        *INSTRUMENT, F.timestamp_micros("interval_us").alias("minute"), F.col("levels").cast("int").alias("levels"),
        "bid_volume", "ask_volume", "messages")


def top_levels_per_message(msgs: DataFrame, n: int = 5,
                           chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """The ``n`` best levels per side after every message."""
    rows = replay_rows(msgs, chunk_messages)
    return _replayed(rows, lambda p, book: R.top_levels_after_messages(p, book, n), TOP_SCHEMA).drop("chunk")


def depth_filtered_deltas(msgs: DataFrame, depth: int = 30,
                          chunk_messages: int = DEFAULT_CHUNK_MESSAGES,
                          wanted: Column | None = None) -> DataFrame:
    """Delta levels kept by the depth filter, as l2 rows; ``wanted`` as in ``replay_rows``."""
    rows = replay_rows(msgs, chunk_messages, wanted=wanted)
    kept = _replayed(rows, lambda p, book: R.depth_filtered_levels(p, book, depth), FILTERED_SCHEMA)
    return kept.select(
        "msg_id", *INSTRUMENT, "side", "price", "amount", "checksum", "seq_id",
        F.lit(False).alias("is_snapshot"), F.lit("delta").alias("type"),
        F.timestamp_micros("event_us").alias("event_ts"),
        F.timestamp_micros("receipt_us").alias("receipt_ts"))


BOTH_SCHEMA = ("exchange string, symbol string, chunk long, tag string, msg_id long, side string, "
               "price double, amount double, checksum string, seq_id long, event_us long, "
               "receipt_us long, book_event_us long, best_bid double, best_ask double, "
               "bid_volume double, ask_volume double")


def filtered_deltas_and_quotes(msgs: DataFrame, depth: int = 30, levels: int = 5,
                               chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """One replay giving both kept delta levels (tag 'level') and two-sided quotes (tag 'quote').

    For jobs that need the L2 table and the factors table together; the result is written once
    so both read it without replaying twice.
    """
    rows = replay_rows(msgs, chunk_messages)
    both = _replayed(rows, lambda p, book: R.filtered_levels_and_quotes(p, book, depth, levels), BOTH_SCHEMA)
    return materialize(both, "replay")


def kept_deltas_of(both: DataFrame) -> DataFrame:
    """The l2 rows of the kept delta levels in a combined replay result."""
    return both.filter(F.col("tag") == "level").select(
        "msg_id", *INSTRUMENT, "side", "price", "amount", "checksum", "seq_id",
        F.lit(False).alias("is_snapshot"), F.lit("delta").alias("type"),
        F.timestamp_micros("event_us").alias("event_ts"),
        F.timestamp_micros("receipt_us").alias("receipt_ts"))


def quotes_of(both: DataFrame) -> DataFrame:
    """The quote rows of a combined replay result, shaped as ``quotes_per_message``'s."""
    return both.filter(F.col("tag") == "quote").select(
        *INSTRUMENT, "chunk", "msg_id", "receipt_us", "book_event_us", "checksum", "best_bid",
        "best_ask", "bid_volume", "ask_volume")


def book_at_messages(msgs: DataFrame, probes: DataFrame,
                     chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """For each probe message: the last earlier L2 message of its instrument and the best quotes
    of the book right after it (NULL for an empty side)."""
    rows = replay_rows(msgs, chunk_messages, probes=probes)
    return _replayed(rows, R.book_at_probes, PROBE_SCHEMA).drop("chunk")


def at_probes(msgs: DataFrame, probes: DataFrame, fn, schema: str,
              chunk_messages: int = DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """What ``fn`` makes of each chunk that holds a probe (exchange, symbol, msg_id); other chunks are not replayed.

    A probe sees the book after all L2 messages up to its msg_id, that one included.
    """
    return _replayed(replay_rows(msgs, chunk_messages, probes=probes, wanted=F.lit(False)), fn, schema).drop("chunk")


def book_at_instant(msgs: DataFrame, at_us: int | None = None) -> DataFrame:
    """Each instrument's full book right after its last L2 message received at or before
    ``at_us`` (epoch micros; default the latest L2 receipt). Columns as ``book_at_end``."""
    if at_us is None:
        at_us = msgs.agg(F.max("receipt_us")).first()[0]
        if at_us is None:
            return book_at_end(msgs.limit(0))
    last = (msgs.filter(F.col("receipt_us") <= F.lit(at_us)).groupBy(*INSTRUMENT)
            .agg(F.max("msg_id").alias("cut")))
    prefix = instrument_join(msgs, broadcast_if_small(last), "inner").filter(
        F.col("msg_id") <= F.col("cut")).drop("cut")
    return book_at_end(prefix)
