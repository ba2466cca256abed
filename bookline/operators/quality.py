"""Data-quality checks over L2, trade and ticker rows: latency, sequence gaps, freshness and the
alignment of streams.

They are aggregates over (exchange, symbol), which Spark combines partially on the map side, so an
instrument holding a large share of the rows does not overload one task. The one ordered step, the
predecessor of each L2 row for the gap check, runs per instrument and time bucket rather than per
instrument.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, instrument_join, ms_between

# Defaults of the collector's quality script.
DEFAULT_LOOKBACK = dt.timedelta(hours=1)
DEFAULT_MAX_GAP_SECONDS = 5
# Width of the time buckets that split an instrument's rows for the gap check. It must not be
# below the gap window, so that a predecessor two buckets back is never close enough to count.
DEFAULT_GAP_BUCKET_SECONDS = 60
_HOUR_US = 3_600_000_000


def latest_time(rows: DataFrame, column: str = "receipt_ts") -> dt.datetime | None:
    """The latest value of a time column (one scalar, computed as a distributed aggregate)."""
    return rows.agg(F.max(column)).first()[0]


def lookback_filter(rows: DataFrame, as_of: dt.datetime | None = None,
                    lookback: dt.timedelta = DEFAULT_LOOKBACK,
                    column: str = "receipt_ts") -> DataFrame:
    """Rows whose ``column`` is strictly later than ``as_of - lookback``; no upper bound.

    ``as_of`` defaults to the latest receipt time of ``rows``. The bound is a literal, so it
    reaches the scan of a landed table as a pushed filter.
    """
    if as_of is None:
        as_of = latest_time(rows, "receipt_ts")
    if as_of is None:
        return rows.limit(0)
    return rows.filter(F.col(column) > F.lit(as_of - lookback))


def with_latency(rows: DataFrame) -> DataFrame:
    """Adds latency_ms: receipt minus event time in whole ms, truncated toward zero."""
    return rows.withColumn("latency_ms", ms_between("receipt_ts", "event_ts"))


def latency_report(rows: DataFrame, exact: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Per group: rows, mean latency and the 99th percentile of latency in ms.

    ``exact`` picks the smallest latency with at least 99% of latencies at or below it; otherwise
    an approximate percentile with a rank error far below 1% is used. NULL latencies count as rows
    but stay out of the mean and the percentile. Sorted by the group columns.
    """
    keys = [*by, *INSTRUMENT]
    lat = with_latency(rows)
    if exact:
        p99 = F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY latency_ms)")
    else:
        p99 = F.percentile_approx("latency_ms", 0.99)
    return (lat.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("latency_ms").alias("avg_latency_ms"),
                 p99.cast("long").alias("p99_latency_ms"))
            .orderBy(*keys))


def _gap_candidates(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each row with its predecessor in (event_ts, seq_id NULLs first) order per instrument.

    Rows are windowed per instrument and time bucket; the first row of a bucket takes the last row
    of the previous bucket, found by a small per-bucket aggregate. A predecessor further back is
    more than a bucket away and can never be a gap.
    """
    bucket_us = bucket_seconds * 1_000_000
    r = rows.select(*INSTRUMENT, "event_ts", "seq_id").withColumn(
        "bucket", F.floor(F.unix_micros("event_ts") / F.lit(bucket_us)))
    w = Window.partitionBy(*INSTRUMENT, "bucket").orderBy(
        F.col("event_ts").asc_nulls_first(), F.col("seq_id").asc_nulls_first())
    r = r.select("*", F.lag("seq_id").over(w).alias("lag_seq"),
                 F.lag("event_ts").over(w).alias("lag_ts"),
                 F.row_number().over(w).alias("pos"))
    tails = (r.filter(F.col("bucket").isNotNull())
             .groupBy(*INSTRUMENT, "bucket")
             .agg(F.max_by(F.struct("event_ts", "seq_id"),
                           F.struct("event_ts", "seq_id")).alias("tail"))
             .select(*INSTRUMENT, (F.col("bucket") + 1).alias("bucket"),
                     F.col("tail.event_ts").alias("tail_ts"), F.col("tail.seq_id").alias("tail_seq")))
    j = instrument_join(r, tails, "left", extra=["bucket"])
    first = F.col("pos") == 1
    return j.select(
        *INSTRUMENT, "event_ts", "seq_id",
        F.when(first, F.col("tail_ts")).otherwise(F.col("lag_ts")).alias("prev_event_ts"),
        F.when(first, F.col("tail_seq")).otherwise(F.col("lag_seq")).alias("prev_seq_id"))


def sequence_gaps(rows: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
                  bucket_seconds: int = DEFAULT_GAP_BUCKET_SECONDS) -> DataFrame:
    """Every L2 sequence jump above 1 less than ``max_gap_seconds`` after its predecessor.

    Repeats, resets and NULLs are never gaps. Columns: exchange, symbol, event_ts, seq_id,
    prev_event_ts, prev_seq_id, gap_size.
    """
    if bucket_seconds < max_gap_seconds:
        raise ValueError("gap buckets must span at least the gap window")
    c = _gap_candidates(rows, bucket_seconds)
    gap = F.col("seq_id") - F.col("prev_seq_id")
    close = (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) < F.lit(
        max_gap_seconds * 1_000_000)
    return c.filter((gap > 1) & close).select(
        *INSTRUMENT, "event_ts", "seq_id", "prev_event_ts", "prev_seq_id", gap.alias("gap_size"))


def sequence_gap_report(rows: DataFrame, **kw) -> DataFrame:
    """Per instrument with gaps: how many, and the least and greatest jump."""
    return sequence_gaps(rows, **kw).groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("gap_events"),
        F.min("gap_size").alias("min_gap_size"),
        F.max("gap_size").alias("max_gap_size"))


def _hour(ts: str) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)).cast("long") * F.lit(_HOUR_US)).alias("hour")


def quality_history(l2: DataFrame, trades: DataFrame) -> DataFrame:
    """Rows, latency, sequence gaps and the lead of L2 over trades, per instrument and UTC hour of event_ts.

    Rows without an event_ts belong to no hour. A gap belongs to the hour of its later row, also if the earlier one lies
    in the hour or day before. An hour without L2 rows has no latency and no gaps; lag_ms is NULL if either stream is
    missing. Percentiles and counts are merged from partial ones, so a busy instrument's hour does not load one task.
    """
    keys = [*INSTRUMENT, "hour"]
    l2, trades = (rows.filter(F.col("event_ts").isNotNull()) for rows in (l2, trades))
    books = with_latency(l2).groupBy(*INSTRUMENT, _hour("event_ts")).agg(
        F.count(F.lit(1)).alias("l2_rows"), F.avg("latency_ms").alias("avg_latency_ms"),
        F.percentile_approx("latency_ms", 0.99).cast("long").alias("p99_latency_ms"), F.max("event_ts").alias("max_l2_ts"))
    gaps = sequence_gaps(l2).groupBy(*INSTRUMENT, _hour("event_ts")).agg(F.count(F.lit(1)).alias("gap_events"))
    dealt = trades.groupBy(*INSTRUMENT, _hour("event_ts")).agg(
        F.count(F.lit(1)).alias("trade_rows"), F.max("event_ts").alias("max_trade_ts"))
    both = instrument_join(instrument_join(books, gaps, "left", extra=["hour"]), dealt, "full", extra=["hour"])
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("l2_rows", "trade_rows", "gap_events")}
    return both.select(*keys, counts["l2_rows"], counts["trade_rows"], "avg_latency_ms", "p99_latency_ms", counts["gap_events"],
                       ms_between("max_l2_ts", "max_trade_ts").alias("lag_ms"))


def stream_freshness(rows: DataFrame, name: str = "max_ts") -> DataFrame:
    """Latest event time per instrument over all history (NULL when all are NULL)."""
    return rows.groupBy(*INSTRUMENT).agg(F.max("event_ts").alias(name))


def stream_alignment(l2: DataFrame, trades: DataFrame, how: str = "inner") -> DataFrame:
    """Signed ms by which the newest L2 row leads the newest trade, per instrument.

    Both sides shrink to one row per instrument before the join. ``how='full'`` also shows
    instruments where one stream never arrived (NULL time and lag).
    """
    a = stream_freshness(l2, "max_l2_ts")
    b = stream_freshness(trades, "max_trade_ts")
    j = instrument_join(a, b, how)
    return j.select(*INSTRUMENT, "max_l2_ts", "max_trade_ts",
                    ms_between("max_l2_ts", "max_trade_ts").alias("lag_ms"))


def venue_union(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack L2 rows of several sources by column name, tagged with ``source``, duplicates kept."""
    tagged = [df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
