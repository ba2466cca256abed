"""End-to-end batch jobs over a folder of recorded data.

Each job takes a SparkSession and the folder holding ``feed_msgs.parquet``, ``bus_messages.parquet``
and ``feed_subscriptions.parquet``, and returns a DataFrame. Jobs that must write (landed tables,
quarantines, deduplicated copies) write under ``bookline.session.work_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline import schemas
from bookline.functions import INSTRUMENT, epoch_to_ts, instrument_join, lower_exchange, utc_date
from bookline.operators import arbitrage as AR
from bookline.operators import backtest as BT
from bookline.operators import book as B
from bookline.operators import checkpoints as CP
from bookline.operators import drift as DR
from bookline.operators import factors as FX
from bookline.operators import forecast as FC
from bookline.operators import gap_causes as GC
from bookline.operators import normalize as N
from bookline.operators import order_costs as OC
from bookline.operators import outlook as OL
from bookline.operators import quality as Q
from bookline.operators import routing as RT
from bookline.operators import stalls as ST
from bookline.session import materialize, work_dir
from bookline.sources import bus as BUS
from bookline.sources.feed import dedup_messages, feed_scan, read_bus, read_feed, read_subscriptions
from bookline.sources.tables import LandedTables, with_event_date

# ---------------------------------------------------------------------------------------------
# Inputs


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/feed_msgs.parquet")


def bus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bus(spark, f"{data_dir}/bus_messages.parquet")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscriptions(spark, f"{data_dir}/feed_subscriptions.parquet")


def l2_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated L2 messages, chunked and checkpointed for the per-message book replay."""
    return B.prepare(N.l2_messages(feed(spark, data_dir)))


def l2_msgs_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 messages with repeated recordings kept, for aggregates that ignore copies."""
    return N.l2_messages(feed(spark, data_dir), dedup=False)


# ---------------------------------------------------------------------------------------------
# Flattening


def trade_events(spark, data_dir):
    """Typed trade rows, one per trade message."""
    return N.trade_events(feed(spark, data_dir)).select(*schemas.TRADE_COLUMNS)


def ticker_events(spark, data_dir):
    """Typed ticker rows, one per ticker message, with the raw-payload fallback for last."""
    return N.ticker_events(feed(spark, data_dir)).select(*schemas.TICKER_COLUMNS)


def l2_delta_rows(spark, data_dir):
    """Every level of every delta message, before the depth filter."""
    return N.l2_delta_rows(feed(spark, data_dir)).select(*schemas.L2_COLUMNS)


def l2_snapshot_rows(spark, data_dir):
    """The best 30 levels per side of every snapshot."""
    return N.l2_snapshot_rows(feed(spark, data_dir)).select(*schemas.L2_COLUMNS)


def l2_events(spark, data_dir):
    """The L2 table: snapshot rows plus depth-filtered delta rows."""
    return FX.l2_events(l2_msgs(spark, data_dir)).select(*schemas.L2_COLUMNS)


def depth_filter(spark, data_dir):
    """Delta rows the depth-30 filter keeps."""
    return FX.depth_filter(l2_msgs(spark, data_dir))


def depth_filter_savings(spark, data_dir):
    """Per instrument: delta rows before and after the depth filter, and snapshot truncation."""
    return FX.depth_filter_savings(l2_msgs(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Book and factors


def book_state(spark, data_dir):
    """Each instrument's full book after its last L2 message."""
    return B.book_at_end(l2_msgs_with_copies(spark, data_dir))


def book_top_n(spark, data_dir, n: int = 30):
    """The best ``n`` levels per side of each instrument's current book."""
    ranked = B.rank_levels(B.book_at_end(l2_msgs_with_copies(spark, data_dir)), n, INSTRUMENT)
    return ranked.select(*INSTRUMENT, "side", F.col("level").cast("int"), "price", "amount")


def book_at_time(spark, data_dir, at: dt.datetime | None = None, n: int = 30):
    """Each instrument's top-``n`` book as it stood at ``at`` (default: the latest L2 receipt)."""
    at_us = None
    if at is not None:
        at_us = int((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    book = B.book_at_instant(l2_msgs_with_copies(spark, data_dir), at_us)
    ranked = B.rank_levels(book, n, INSTRUMENT)
    return ranked.select(*INSTRUMENT, "side", F.col("level").cast("int"), "price", "amount",
                         "as_of_msg_id")


def book_history_top(spark, data_dir, n: int = 5):
    """The best ``n`` levels per side after every L2 message."""
    top = B.top_levels_per_message(l2_msgs(spark, data_dir), n)
    return top.select("msg_id", *INSTRUMENT, "side", "level", "price", "amount")


def best_bid_ask(spark, data_dir):
    """Top of book after every L2 message with a two-sided book."""
    return FX.best_bid_ask(l2_msgs(spark, data_dir))


def mid_spread(spark, data_dir):
    """Mid price and spread after every L2 message with a two-sided book."""
    return FX.mid_spread(l2_msgs(spark, data_dir))


def depth_imbalance(spark, data_dir):
    """Top-5 volume imbalance after every L2 message with a two-sided book."""
    return FX.depth_imbalance(l2_msgs(spark, data_dir))


def factor_throttle(spark, data_dir):
    """The L2 messages at which factors are sampled (at most one per second per instrument)."""
    return FX.factor_throttle(l2_msgs(spark, data_dir))


def factor_events(spark, data_dir):
    """The factors table at the sampled L2 messages."""
    return FX.factor_events(l2_msgs(spark, data_dir))


def trade_book_asof(spark, data_dir):
    """Every trade with the top of its instrument's book when the trade arrived."""
    f = feed(spark, data_dir)
    return FX.trade_book_asof(f, B.prepare(N.l2_messages(f)))


def mid_bars(spark, data_dir, minutes: int = 1):
    """One-minute open/high/low/close bars of mid price, with mean spread, per instrument."""
    return ST.mid_bars(FX.quotes(l2_msgs(spark, data_dir)), minutes)


def book_depth_profile(spark, data_dir):
    """Mean volume within the best 1, 5, 10 and 30 levels of each side, per instrument and minute."""
    return B.depth_profile(l2_msgs(spark, data_dir))


def venue_arbitrage(spark, data_dir, max_age_s: float = AR.DEFAULT_MAX_AGE):
    """Periods in which a symbol's bid on one exchange lay above its ask on another, both quotes being fresh."""
    f = feed(spark, data_dir).filter(lower_exchange("exchange").isin(*schemas.EXCHANGES) & F.col("symbol").isNotNull())
    return AR.arbitrage_periods(OL.quotes_after_every_message(N.l2_messages(f)), max_age_s)


def book_checkpoints(spark, data_dir):
    """Store each instrument's full book at the end of every hour, partitioned by day; the rows stored.

    ``checkpoints.restore_books`` gives the book at any later instant from these and the messages after them.
    """
    path = f"{work_dir(spark, 'book_checkpoints', fresh=True)}/books"
    books = CP.hourly_books(l2_msgs(spark, data_dir))
    books.withColumn("day", utc_date("hour")).write.partitionBy("day").parquet(path)
    return spark.read.schema(books.schema).parquet(path).select(*books.columns)


def book_drift_audit(spark, data_dir, depth: int = N.DEFAULT_DEPTH):
    """How far each book had drifted from the exchange's own, seen at every snapshot after the first."""
    return DR.drift_at_snapshots(l2_msgs(spark, data_dir), depth)


def order_cost_curve(spark, data_dir, order_values: tuple[int, ...] = OC.ORDER_VALUES):
    """What market orders of several values would have cost against the mid price, per instrument and hour."""
    msgs = l2_msgs(spark, data_dir)
    return OC.order_costs(msgs, materialize(FX.factor_throttle(msgs), "samples"), order_values)


def factor_signal_eval(spark, data_dir):
    """How well the sampled imbalance foretells the mid price 1, 10 and 60 seconds later, per instrument."""
    return OL.signal_report(OL.quotes_after_every_message(l2_msgs(spark, data_dir)))


def mid_move_forecast(spark, data_dir, split: dt.datetime | None = None):
    """Whether each factor sample's mid price next rose or fell, and the probability that a model gave a rise."""
    return FC.mid_move_forecast(OL.quotes_after_every_message(l2_msgs(spark, data_dir)), split)


def backtest_dataset(spark, data_dir, max_age_s: float = BT.DEFAULT_MAX_AGE_SECONDS):
    """Each factor sample with the latest trade and ticker price before it and the volume since the previous one."""
    samples = materialize(FX.factor_rows(FX.sampled_quotes(l2_msgs(spark, data_dir))), "samples")
    f = feed(spark, data_dir)
    return BT.backtest_rows(samples, N.trade_events(f), N.ticker_events(f), max_age_s)


def trade_tick_features(spark, data_dir):
    """Each trade with mid price and spread of the book it met, and its distance from the mid price."""
    trades = trade_events(spark, data_dir)
    return OL.tick_features(trades, B.book_at_messages(l2_msgs(spark, data_dir), trades))


def trade_cost_report(spark, data_dir, horizon_s: float = OL.DEFAULT_IMPACT_SECONDS):
    """What takers paid per instrument: effective spread, realized spread and price impact after a minute."""
    return OL.cost_report(trade_events(spark, data_dir), OL.quotes_after_every_message(l2_msgs(spark, data_dir)), horizon_s)


# ---------------------------------------------------------------------------------------------
# Feed handling


def feed_scan_query(spark, data_dir):
    """Messages of subscribed, enabled instruments and channels, one per msg_id."""
    return feed_scan(feed(spark, data_dir), subscriptions(spark, data_dir)).select(
        *[f.name for f in schemas.FEED.fields])


def channel_split(spark, data_dir):
    """Which transform each message feeds: its channel's, and for L2 also the factors branch."""
    f = dedup_messages(feed(spark, data_dir).select("msg_id", "channel"))
    branches = (F.when(F.col("channel") == "trades", F.array(F.lit("trades")))
                .when(F.col("channel") == "ticker", F.array(F.lit("ticker")))
                .when(F.col("channel") == "l2", F.array(F.lit("l2"), F.lit("factors"))))
    return f.select("msg_id", F.explode(branches).alias("branch"))


def feed_dedup(spark, data_dir):
    """Write the feed with one row per msg_id; return msg_id, channel and copies per message."""
    f = feed(spark, data_dir)
    out = work_dir(spark, "feed_dedup")
    dedup_messages(f).write.mode("overwrite").parquet(f"{out}/feed_msgs")
    return f.groupBy("msg_id").agg(F.first("channel").alias("channel"),
                                   F.count(F.lit(1)).alias("copies"))


def feed_message_counts(spark, data_dir):
    """Messages and rows per instrument and channel, with first and last receipt times."""
    f = feed(spark, data_dir)
    return (f.groupBy(lower_exchange("exchange").alias("exchange"), "symbol", "channel")
            .agg(F.count_distinct("msg_id").alias("messages"),
                 F.count(F.lit(1)).alias("rows"),
                 epoch_to_ts(F.min("receipt_timestamp")).alias("first_receipt_ts"),
                 epoch_to_ts(F.max("receipt_timestamp")).alias("last_receipt_ts")))


def feed_stalls(spark, data_dir, stall_seconds: float = ST.DEFAULT_STALL_SECONDS):
    """Silences longer than a minute between messages of one instrument and channel."""
    return ST.feed_stalls(feed(spark, data_dir), stall_seconds)


def route_validate(spark, data_dir):
    """Route check of every message, in reject mode: all verdicts returned, rejects written."""
    verdicts = RT.route_validate(feed(spark, data_dir), mode="reject")
    verdicts.filter(~F.col("valid")).write.mode("overwrite").parquet(
        f"{work_dir(spark, 'route_validate')}/rejected")
    return verdicts


def topic_route(spark, data_dir):
    """Bus topic and key of each valid message, plus the factors topic of sampled messages."""
    f = feed(spark, data_dir)
    sampled = FX.factor_throttle(B.prepare(N.l2_messages(f)))
    return RT.topic_route(f, sampled)


def ingest_stamp(spark, data_dir, ingest_ts: dt.datetime | None = None):
    """Trade rows stamped with one publish instant for the whole run."""
    return RT.ingest_stamp(trade_events(spark, data_dir), ingest_ts)


def json_encode(spark, data_dir, ingest_ts: dt.datetime | None = None):
    """Stamped trade rows as JSON objects with explicit nulls and microsecond UTC times."""
    return RT.json_encode(ingest_stamp(spark, data_dir, ingest_ts))


def json_roundtrip(spark, data_dir):
    """Trade rows encoded to JSON and read back by the trades schema; nothing may change."""
    encoded = json_encode(spark, data_dir)
    schema = schemas.TABLES["trades"]
    back = RT.json_decode(encoded, schema, keep=("msg_id",))
    return back.select(*schemas.TRADE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Bus


def json_ingest(spark, data_dir, kind: str = "l2"):
    """Bus payloads of one kind parsed by its table schema; invalid JSON quarantined."""
    rows, bad = BUS.json_ingest(bus(spark, data_dir), kind)
    bad.write.mode("overwrite").parquet(f"{work_dir(spark, 'json_ingest')}/{kind}_quarantine")
    return rows.select("message_id", *schemas.table_columns(kind))


def bus_load(spark, data_dir):
    """Load the bus into the four landed tables; rows loaded per kind, instrument and day."""
    root = work_dir(spark, "bus_load")
    tables = LandedTables(spark, f"{root}/tables", prefix="bus_load")
    return BUS.bus_load(spark, bus(spark, data_dir), tables, f"{root}/rejected")


def bus_dedup(spark, data_dir):
    """Write the bus with one row per message_id; return message_id, topic and copies."""
    b = bus(spark, data_dir)
    BUS.bus_dedup(b).write.mode("overwrite").parquet(f"{work_dir(spark, 'bus_dedup')}/bus_messages")
    return BUS.bus_copies(b)


def _bus_rows(spark, data_dir, kind):
    rows, _ = BUS.json_ingest(bus(spark, data_dir), kind)
    return rows.drop("message_id")


def _bus_l2_since(spark, data_dir, column):
    rows = materialize(_bus_rows(spark, data_dir, "l2"))
    as_of = Q.latest_time(rows, "receipt_ts")
    return Q.lookback_filter(rows, as_of, Q.DEFAULT_LOOKBACK, column)


def bus_dq_latency(spark, data_dir):
    """The latency check over the L2 rows the bus loads, redelivered copies included."""
    return Q.latency_report(_bus_l2_since(spark, data_dir, "receipt_ts"))


def bus_dq_sequence_gaps(spark, data_dir):
    """The sequence-gap check over the L2 rows the bus loads."""
    return Q.sequence_gap_report(_bus_l2_since(spark, data_dir, "event_ts"))


def bus_dq_stream_alignment(spark, data_dir):
    """L2-versus-trades freshness over the rows the bus loads."""
    return Q.stream_alignment(_bus_rows(spark, data_dir, "l2"), _bus_rows(spark, data_dir, "trades"))


# ---------------------------------------------------------------------------------------------
# Data quality


def lookback_filter(spark, data_dir, as_of: dt.datetime | None = None,
                    lookback: dt.timedelta = Q.DEFAULT_LOOKBACK, column: str = "receipt_ts"):
    """L2 rows newer than ``as_of - lookback`` (default: latest L2 receipt minus one hour)."""
    rows = FX.recent_l2_events(l2_msgs(spark, data_dir), as_of, lookback, column)
    return Q.lookback_filter(materialize(rows, "recent_l2"), as_of, lookback, column)


def dq_latency(spark, data_dir):
    """Per instrument: L2 rows, mean and approximate p99 latency in ms over the last hour."""
    return Q.latency_report(lookback_filter(spark, data_dir))


def dq_latency_exact(spark, data_dir):
    """The latency report with an exact discrete 99th percentile."""
    return Q.latency_report(lookback_filter(spark, data_dir), exact=True)


def dq_sequence_gaps(spark, data_dir):
    """Per instrument: L2 sequence jumps above one between rows under five seconds apart."""
    return Q.sequence_gap_report(lookback_filter(spark, data_dir, column="event_ts"))


def sequence_gap_detail(spark, data_dir):
    """Every L2 sequence gap of the last hour, one row each."""
    return Q.sequence_gaps(lookback_filter(spark, data_dir, column="event_ts"))


def sequence_gap_causes(spark, data_dir):
    """Every L2 sequence gap with its missing messages counted by what became of them."""
    msgs = l2_msgs(spark, data_dir)
    return GC.gap_causes(materialize(FX.l2_events(msgs), "l2_rows"), msgs, _bus_rows(spark, data_dir, "l2"))


def landed_dq_history(spark, data_dir, tables: LandedTables | None = None):
    """Latency, sequence gaps and stream alignment of landed tables, hour by hour.

    Without ``tables``, which may come from an earlier run and are only read, the feed is landed first.
    """
    if tables is None:
        root = work_dir(spark, "landed_dq_history")
        feed_to_tables(spark, data_dir, root=root, prefix="history")
        tables = LandedTables(spark, f"{root}/tables", prefix="history")
    return Q.quality_history(tables.read("l2"), tables.read("trades"))


def _kind_rows(spark, data_dir, kind):
    if kind == "l2":
        return l2_events(spark, data_dir)
    if kind == "trades":
        return trade_events(spark, data_dir)
    if kind == "ticker":
        return ticker_events(spark, data_dir)
    if kind == "factors":
        return factor_events(spark, data_dir)
    raise ValueError(f"unknown kind {kind!r}")


def stream_freshness(spark, data_dir, kind: str = "l2"):
    """Latest event time per instrument in one kind's rows, over all history."""
    return Q.stream_freshness(_kind_rows(spark, data_dir, kind))


def dq_stream_alignment(spark, data_dir):
    """Per instrument: signed ms by which the newest L2 row leads the newest trade."""
    return Q.stream_alignment(l2_events(spark, data_dir), trade_events(spark, data_dir))


def dq_stream_alignment_full(spark, data_dir):
    """Stream alignment that also lists instruments where one stream never arrived."""
    return Q.stream_alignment(l2_events(spark, data_dir), trade_events(spark, data_dir), "full")


def channel_latency(spark, data_dir):
    """Latency per channel and instrument over the whole feed, with exact p99."""
    f = feed(spark, data_dir)
    cols = [*INSTRUMENT, "event_ts", "receipt_ts"]
    rows = (N.trade_events(f).select(F.lit("trades").alias("channel"), *cols)
            .unionByName(N.ticker_events(f).select(F.lit("ticker").alias("channel"), *cols))
            .unionByName(FX.l2_events(B.prepare(N.l2_messages(f)))
                         .select(F.lit("l2").alias("channel"), *cols)))
    return Q.latency_report(rows, exact=True, by=("channel",))


def venue_union(spark, data_dir):
    """L2 rows of the feed and of the bus stacked by name, tagged by source."""
    feed_rows = l2_events(spark, data_dir).drop("msg_id")
    bus_rows = _bus_rows(spark, data_dir, "l2").drop("ingest_ts")
    cols = ["source", *[c for c in schemas.L2_COLUMNS if c != "msg_id"]]
    return Q.venue_union({"feed": feed_rows, "bus": bus_rows}).select(*cols)


# ---------------------------------------------------------------------------------------------
# Landed tables


def build_tables(spark: SparkSession, data_dir: str, ingest_ts: dt.datetime | None = None):
    """The four landed tables' rows from the subscribed feed, stamped once; plus rejects.

    Each kind picks its channel before it drops repeated recordings. The rows are stored, as they are read for the
    rejects, for the order in which they land, and to be written.
    """
    f = feed_scan(feed(spark, data_dir), subscriptions(spark, data_dir), dedup=False)
    msgs = B.prepare(N.l2_messages(f))
    stamp = ingest_ts or RT.job_instant()
    l2, factors = FX.l2_and_factor_events(msgs)
    rows = {"trades": materialize(N.trade_events(f), "trades"), "ticker": materialize(N.ticker_events(f), "ticker"),
            "l2": l2, "factors": factors}
    good, bad = {}, []
    for kind, df in rows.items():
        ok, rejected = RT.split_routes(df, kind)
        good[kind] = RT.ingest_stamp(ok, stamp)
        bad.append(rejected.select("msg_id", F.lit(kind).alias("kind"), *INSTRUMENT, "reason"))
    return good, bad


def feed_to_tables(spark, data_dir, root: str | None = None, prefix: str = "feed"):
    """Replay the subscribed feed into the four landed tables; rows written per table and day.

    A rerun replaces the tables' contents. Rows with a rejected route go to a quarantine folder.
    """
    root = root or work_dir(spark, "feed_to_tables")
    tables = LandedTables(spark, f"{root}/tables", prefix=prefix)
    good, bad = build_tables(spark, data_dir)
    rejects = bad[0]
    for b in bad[1:]:
        rejects = rejects.unionByName(b)
    rejects.write.mode("overwrite").parquet(f"{root}/rejected")
    out = None
    for kind in schemas.KINDS:
        tables.replace(kind, good[kind])
        c = tables.partition_counts(kind).select(F.lit(kind).alias("table_name"), *INSTRUMENT,
                                                 "event_date", F.col("rows").cast("long"))
        out = c if out is None else out.unionByName(c)
    return out


def table_reset(spark, data_dir, kinds: tuple[str, ...] = schemas.KINDS):
    """Land the feed's four tables, then empty the listed ones keeping schema and partitioning."""
    root = work_dir(spark, "table_reset")
    feed_to_tables(spark, data_dir, root=root, prefix="reset")
    tables = LandedTables(spark, f"{root}/tables", prefix="reset")
    for kind in kinds:
        tables.truncate(kind)
    counts = [F.struct(F.lit(kind).alias("table_name"), F.lit(tables.read(kind).count()).cast("long").alias("rows")) for kind in kinds]
    return spark.range(1).select(F.inline(F.array(*counts)))


def partitioned_write(spark, data_dir):
    """Append the L2 rows to the l2 landed table; rows written per day and instrument."""
    rows = materialize(with_event_date(l2_events(spark, data_dir)))
    tables = LandedTables(spark, f"{work_dir(spark, 'partitioned_write')}/tables",
                          prefix="partitioned_write")
    tables.append("l2", RT.ingest_stamp(rows))
    return (rows.groupBy("event_date", *INSTRUMENT).agg(F.count(F.lit(1)).alias("rows")))


def bus_publish(spark, data_dir):
    """Publish every normalized row as a JSON message on its exchange's per-kind topic.

    Rows with a rejected route are written with their reason; messages go to one folder per topic.
    """
    root = work_dir(spark, "bus_publish")
    f = feed(spark, data_dir)
    msgs = B.prepare(N.l2_messages(f))
    stamp = RT.job_instant()
    l2, factors = FX.l2_and_factor_events(msgs)
    rows = {"trades": N.trade_events(f), "ticker": N.ticker_events(f), "l2": l2, "factors": factors}
    messages, rejects = None, None
    for kind, df in rows.items():
        ok, bad = RT.split_routes(df, kind)
        stamped = RT.ingest_stamp(ok, stamp)
        m = stamped.select(RT.topic(F.col("exchange"), F.lit(kind)).alias("topic"),
                           F.col("symbol").alias("key"),
                           RT.json_value(schemas.table_columns(kind)).alias("value"))
        r = bad.select("msg_id", F.lit(kind).alias("kind"), *INSTRUMENT, "reason")
        messages = m if messages is None else messages.unionByName(m)
        rejects = r if rejects is None else rejects.unionByName(r)
    rejects.write.mode("overwrite").parquet(f"{root}/rejected")
    messages.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/topics")
    return spark.read.parquet(f"{root}/topics").select("topic", "key", "value")


def dq_report(spark, data_dir, lookback: dt.timedelta = Q.DEFAULT_LOOKBACK):
    """Land the feed, then run the three quality checks over its tables (see ``landed_report``)."""
    root = work_dir(spark, "dq_report")
    feed_to_tables(spark, data_dir, root=root, prefix="dq")
    return landed_report(LandedTables(spark, f"{root}/tables", prefix="dq"), lookback)


def landed_report(tables: LandedTables, lookback: dt.timedelta = Q.DEFAULT_LOOKBACK) -> DataFrame:
    """The three quality checks over tables that are already landed, one row per instrument.

    The gap check bounds event_date as well as event_ts, so only the partitions it needs are scanned.
    """
    l2 = tables.read("l2")
    as_of = Q.latest_time(l2, "receipt_ts")
    latency = Q.latency_report(Q.lookback_filter(l2, as_of, lookback, "receipt_ts"))
    since = as_of - lookback if as_of is not None else None
    recent = l2 if since is None else l2.filter(F.col("event_date") >= utc_date(F.lit(since)))
    gaps = Q.sequence_gap_report(Q.lookback_filter(recent, as_of, lookback, "event_ts"))
    align = Q.stream_alignment(l2, tables.read("trades"))
    report = instrument_join(latency.withColumnRenamed("count", "latency_rows"), gaps, "full")
    report = instrument_join(report, align, "full")
    return report.select(
        *INSTRUMENT, "latency_rows", "avg_latency_ms", "p99_latency_ms",
        F.coalesce(F.col("gap_events"), F.lit(0)).cast("long").alias("gap_events"),
        "min_gap_size", "max_gap_size", "max_l2_ts", "max_trade_ts", "lag_ms")
