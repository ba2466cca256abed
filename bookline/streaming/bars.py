"""One-minute bars of trades, kept up to date by a stream.

A micro-batch adds up its own trades: a partial bar knows its first and last trade, so partial bars of any order can be
merged. They are logged per micro-batch, and the table of bars is worked out anew for the hours that the micro-batch
touches. A repeated micro-batch replaces its own log entry and writes the same bars, so no trade counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookline.functions import INSTRUMENT, utc_date
from bookline.streaming.sink import read_landed

# Folders below the stream's root, and the partitions of both tables.
BARS, PARTS = "bars", "bar_parts"
_HOUR = ["event_date", "hour"]
_MICROS = 60_000_000


def partial_bars(trades: DataFrame) -> DataFrame:
    """Per instrument and minute: first and last trade, greatest and least price, sums and number of trades.

    ``trades`` has msg_id, event_us, price and amount, none of them NULL.
    """
    trade = F.struct("event_us", "msg_id", "price")
    bars = trades.groupBy(*INSTRUMENT, (F.floor(F.col("event_us") / _MICROS) * _MICROS).alias("minute_us")).agg(
        F.min(trade).alias("first"), F.max(trade).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("amount").alias("volume"), F.sum(F.col("price") * F.col("amount")).alias("value"), F.count(F.lit(1)).alias("trades"))
    minute = F.timestamp_micros("minute_us")
    return bars.select(*INSTRUMENT, minute.alias("minute"), "first", "last", "high", "low", "volume", "value", "trades",
                       utc_date(minute).alias("event_date"), F.pmod(F.floor(F.col("minute_us") / (60 * _MICROS)), F.lit(24)).cast("int").alias("hour"))


def merge_bars(parts: DataFrame) -> DataFrame:
    """Whole bars from partial ones."""
    merged = parts.groupBy(*INSTRUMENT, "minute", *_HOUR).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        *[F.sum(c).alias(c) for c in ("volume", "value", "trades")])
    return merged.select(
        *INSTRUMENT, "minute", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume",
        F.try_divide("value", "volume").alias("vwap"), "trades", *_HOUR)


def update_bars(trades: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's trades to the tables below ``root``."""
    new = partial_bars(trades).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *_HOUR).parquet(f"{root}/{PARTS}"))
    parts = trades.sparkSession.read.schema(new.schema).parquet(f"{root}/{PARTS}")
    # At most one row for each hour that holds a trade of this micro-batch.
    touched = parts.where(F.col("batch_id") == batch_id).select(*_HOUR).distinct().collect()
    if not touched:
        return
    hours = F.struct(*_HOUR).isin([F.struct(F.lit(r.event_date), F.lit(r.hour)) for r in touched])
    (merge_bars(parts.where(hours & (F.col("batch_id") <= batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_HOUR).parquet(f"{root}/{BARS}"))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars kept below ``root``, one row per instrument and minute."""
    return read_landed(spark, f"{root}/{BARS}", T.StructType.fromDDL(
        "exchange string, symbol string, minute timestamp, open double, high double, low double, close double, "
        "volume double, vwap double, trades long"))
