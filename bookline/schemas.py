"""Explicit schemas of the raw inputs and of the landed tables.

Every schema is declared, never inferred, so a scan reads exactly these columns with exactly these
types. Prices, amounts and factors are 64-bit doubles; the three time columns are UTC timestamps with
microsecond precision; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

LEVEL = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])
LEVELS = T.ArrayType(LEVEL)

# One row per received message; fields of other channels are NULL.
FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("receipt_timestamp", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("raw", T.MapType(T.StringType(), T.StringType())),
    T.StructField("delta", T.MapType(T.StringType(), LEVELS)),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("checksum", T.LongType()),
])

BUS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

_TIMES = [
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("receipt_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
]


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    head = [T.StructField("exchange", T.StringType()), T.StructField("symbol", T.StringType())]
    return T.StructType(head + [T.StructField(n, t) for n, t in fields] + _TIMES)


# The four landed tables, in the column order the collector publishes.
TABLES: dict[str, T.StructType] = {
    "trades": _table(("side", T.StringType()), ("amount", T.DoubleType()), ("price", T.DoubleType()),
                     ("id", T.StringType()), ("type", T.StringType())),
    "l2": _table(("side", T.StringType()), ("price", T.DoubleType()), ("amount", T.DoubleType()),
                 ("checksum", T.StringType()), ("seq_id", T.LongType()),
                 ("is_snapshot", T.BooleanType()), ("type", T.StringType())),
    "ticker": _table(("bid", T.DoubleType()), ("ask", T.DoubleType()), ("last", T.DoubleType())),
    "factors": _table(("mid_price", T.DoubleType()), ("spread", T.DoubleType()),
                      ("imbalance_5", T.DoubleType()), ("best_bid", T.DoubleType()),
                      ("best_ask", T.DoubleType()), ("checksum", T.StringType())),
}

# Allow-lists of the publisher: exchanges and kinds of data (one topic per pair).
EXCHANGES = ("binance", "okx")
KINDS = ("trades", "l2", "ticker", "factors")

# Column lists of the normalized per-message outputs.
L2_COLUMNS = ["msg_id", "exchange", "symbol", "side", "price", "amount", "checksum", "seq_id",
              "is_snapshot", "type", "event_ts", "receipt_ts"]
TRADE_COLUMNS = ["msg_id", "exchange", "symbol", "side", "amount", "price", "id", "type",
                 "event_ts", "receipt_ts"]
TICKER_COLUMNS = ["msg_id", "exchange", "symbol", "bid", "ask", "last", "event_ts", "receipt_ts"]
FACTOR_COLUMNS = ["msg_id", "exchange", "symbol", "mid_price", "spread", "imbalance_5", "best_bid",
                  "best_ask", "checksum", "event_ts", "receipt_ts"]


def table_columns(kind: str) -> list[str]:
    return [f.name for f in TABLES[kind].fields]
