"""How far a book rebuilt from deltas has drifted from the exchange's own.

A reconnect snapshot shows the true book. The levels right before it, which the deltas gave, and right after it are taken
from one replay of the chunks that hold such a snapshot, and compared price by price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, broadcast_if_small, instrument_join
from bookline.operators import book as B
from bookline.operators import replay as R
from bookline.operators.normalize import DEFAULT_DEPTH

_LEVELS = "exchange string, symbol string, chunk long, msg_id long, side string, price double, amount double"


def drift_at_snapshots(msgs: DataFrame, depth: int = DEFAULT_DEPTH, chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """One row per side and snapshot, but for an instrument's first L2 message.

    Of the ``depth`` best levels, matching counts prices in both books with equal amounts, changed those with other
    amounts, missing those in the true book alone and extra those in the rebuilt one alone. best_price_error is the
    rebuilt best price minus the true one, NULL if either side is empty.
    """
    msgs = B.prepare(msgs, chunk_messages)
    first = msgs.groupBy(*INSTRUMENT).agg(F.min("msg_id").alias("first_msg_id"))
    snapshots = instrument_join(msgs.filter("is_snapshot").select(*INSTRUMENT, "msg_id", "receipt_us"), broadcast_if_small(first)).filter(
        F.col("msg_id") > F.col("first_msg_id")).drop("first_msg_id")
    # Arrival numbers are whole, so the book before a message is that of the number before.
    seen = snapshots.select(*INSTRUMENT, F.col("msg_id").alias("snapshot"), F.explode(F.array(
        F.struct((F.col("msg_id") - 1).alias("msg_id"), F.lit(False).alias("true_book")),
        F.struct("msg_id", F.lit(True).alias("true_book")))).alias("p")).select(*INSTRUMENT, "snapshot", "p.*")
    levels = B.at_probes(msgs, seen.select(*INSTRUMENT, "msg_id").distinct(), lambda p, book: R.top_levels_at_probes(p, book, depth), _LEVELS, chunk_messages)
    books = instrument_join(seen, levels, extra=["msg_id"])
    actual, rebuilt = (F.max(F.when(F.col("true_book") == t, F.col("amount"))) for t in (True, False))
    prices = books.groupBy("snapshot", "side", "price").agg(actual.alias("actual"), rebuilt.alias("rebuilt"))

    def count(condition: str):
        return F.count_if(F.expr(condition))

    def best(column: str):
        price = F.when(F.col(column).isNotNull(), F.col("price"))
        return F.when(F.first("side") == "bid", F.max(price)).otherwise(F.min(price))

    drift = prices.groupBy(F.col("snapshot").alias("msg_id"), "side").agg(
        count("actual = rebuilt").alias("matching"), count("actual != rebuilt").alias("changed"),
        count("rebuilt is null").alias("missing"), count("actual is null").alias("extra"),
        (best("rebuilt") - best("actual")).alias("best_price_error"))
    sides = snapshots.withColumn("side", F.explode(F.array(F.lit("bid"), F.lit("ask"))))
    return sides.join(drift, ["msg_id", "side"], "left").select(
        "msg_id", *INSTRUMENT, F.timestamp_micros("receipt_us").alias("receipt_ts"), "side",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matching", "changed", "missing", "extra")], "best_price_error")
