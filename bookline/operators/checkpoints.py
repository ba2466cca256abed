"""Every instrument's full book hour by hour, and any later book from one of these and the messages after it.

The hours in which an instrument received L2 messages are its chunks. A level set in one hour stays in force until it
is set again or a snapshot replaces the book, so the books at the end of all hours follow from the last update of each
level and hour, without replaying a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, broadcast_if_small, instrument_join
from bookline.operators import book as B
from bookline.operators.normalize import delta_levels, snapshot_levels

HOUR_US = 3_600_000_000


def hourly_books(msgs: DataFrame) -> DataFrame:
    """The book after the last L2 message that each instrument received in each UTC hour.

    ``msgs`` are deduplicated L2 messages. Columns: hour, exchange, symbol, side, price, amount, as_of_msg_id. Books are
    whole; an empty one has no rows, nor has an hour without L2 messages.
    """
    timed = msgs.drop("chunk", "last_chunk", "width", "cell").withColumn("hour", F.floor(F.col("receipt_us") / HOUR_US).cast("long"))
    ends = timed.groupBy(*INSTRUMENT, "hour").agg(F.max("msg_id").alias("as_of_msg_id"))
    order = Window.partitionBy(*INSTRUMENT).orderBy("hour")
    # One row for each hour. The chunk after the last hour is empty and starts from the final book.
    hours = broadcast_if_small(ends.withColumn("chunk", F.row_number().over(order).cast("long") - 1).withColumn(
        "last_chunk", F.count(F.lit(1)).over(Window.partitionBy(*INSTRUMENT))))
    chunked = instrument_join(timed, hours.drop("as_of_msg_id"), extra=["hour"]).withColumn("width", F.lit(0).cast("long"))
    levels = ["chunk", *INSTRUMENT, "msg_id", "seq", "side", "price", "amount"]
    updates = snapshot_levels(chunked, carry=("chunk",)).withColumn("seq", F.col("level").cast("long")).select(levels).unionByName(
        delta_levels(chunked, carry=("chunk",)).select(levels))
    after = hours.select(*INSTRUMENT, (F.col("chunk") + 1).alias("chunk"), "hour", "as_of_msg_id")
    books = B.starting_books(updates, B.chunk_info(chunked, after.select(*INSTRUMENT, "chunk")))
    return instrument_join(books, after, extra=["chunk"]).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), *INSTRUMENT, "side", "price", "amount", "as_of_msg_id")


def restore_books(checkpoints: DataFrame, msgs: DataFrame, at_us: int) -> DataFrame:
    """Each instrument's full book after its last L2 message received by ``at_us``, columns as ``book_at_end``.

    Starts from each instrument's latest checkpoint of an hour that had ended by then, and applies only the messages
    after it. An instrument without one is built from all its messages.
    """
    past = checkpoints.filter(F.col("hour") <= F.timestamp_micros(F.lit(at_us - HOUR_US)))
    latest = broadcast_if_small(past.groupBy(*INSTRUMENT).agg(F.max("as_of_msg_id").alias("from_msg_id")))
    base = instrument_join(past, latest).filter(F.col("as_of_msg_id") == F.col("from_msg_id"))
    later = instrument_join(msgs.filter(F.col("receipt_us") <= at_us), latest, "left").filter(
        F.col("from_msg_id").isNull() | (F.col("msg_id") > F.col("from_msg_id"))).drop("from_msg_id")
    updates = B.book_updates(later).unionByName(base.select(
        *INSTRUMENT, F.col("as_of_msg_id").alias("msg_id"), F.lit(0).cast("long").alias("seq"), "side", "price", "amount"))
    ends = later.groupBy(*INSTRUMENT).agg(F.max("msg_id").alias("last_msg_id"), F.max(F.when(F.col("is_snapshot"), F.col("msg_id"))).alias("last_snapshot"))
    ends = instrument_join(ends, latest, "full").select(
        *INSTRUMENT, "last_snapshot", F.coalesce("last_msg_id", "from_msg_id").alias("as_of_msg_id"))
    since = instrument_join(updates, broadcast_if_small(ends)).filter(
        F.col("last_snapshot").isNull() | (F.col("msg_id") >= F.col("last_snapshot")))
    return since.groupBy(*INSTRUMENT, "side", "price", "as_of_msg_id").agg(
        F.max_by("amount", F.struct("msg_id", "seq")).alias("amount")).filter("amount > 0").select(
        *INSTRUMENT, "side", "price", "amount", "as_of_msg_id")
