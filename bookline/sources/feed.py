"""Scans of the recorded feed, the bus and the subscription list.

Every scan uses a declared schema, so Parquet reads only the columns a query projects and filters on
``channel`` or ``exchange`` reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline import schemas
from bookline.functions import lower_exchange


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Recorded feed messages (Parquet) with the declared feed schema."""
    return spark.read.schema(schemas.FEED).parquet(path)


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """Bus messages (Parquet) with the declared bus schema."""
    return spark.read.schema(schemas.BUS).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """The subscription list (Parquet) with its declared schema."""
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(path)


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per msg_id.

    Rows sharing a msg_id are identical recordings of one message, so any copy stands for it. The
    aggregate is partial on the map side, so even a message recorded millions of times ships one
    row per input partition to the shuffle.
    """
    return feed.dropDuplicates(["msg_id"])


def feed_scan(feed: DataFrame, subscriptions: DataFrame, dedup: bool = True) -> DataFrame:
    """Messages of subscribed, enabled (exchange, symbol, channel) triples, one row per msg_id.

    The exchange is lower-cased and otherwise compared exactly, so padded or unknown names drop
    out, as do channels nobody subscribes to; a NULL symbol never matches. The subscription list is
    a small configuration table, so the planner broadcasts it and the feed is not shuffled for the
    join itself. With ``dedup=False`` repeated recordings stay, for readers that drop them on their own.
    """
    enabled = (subscriptions.filter(F.col("enabled"))
               .select(F.col("exchange").alias("s_exchange"), F.col("symbol").alias("s_symbol"),
                       F.col("channel").alias("s_channel")))
    cond = ((lower_exchange(feed["exchange"]) == enabled["s_exchange"])
            & (feed["symbol"] == enabled["s_symbol"])
            & (feed["channel"] == enabled["s_channel"]))
    kept = feed.join(enabled, cond, "left_semi")
    return dedup_messages(kept) if dedup else kept
