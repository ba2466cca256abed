"""What became of the messages missing in a sequence gap.

A gap may span any number of messages, so none is listed. Every number that is known from somewhere gets its cause, and
running counts of the causes by number, taken at both ends of a gap, give how many lie between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, instrument_join
from bookline.operators.asof import latest_at
from bookline.operators.quality import sequence_gaps

# In the order in which they are tried. What has no cause was seen nowhere.
CAUSES = ("reordered", "filtered", "elsewhere")
# Width of the stretches of numbers that are counted apart.
_CELL = 1 << 16


def _running_counts(known: DataFrame) -> DataFrame:
    """Adds to each number how many numbers up to it have each cause, counted per stretch and then over stretches."""
    cell = F.floor(F.col("number") / _CELL)
    inside = Window.partitionBy(*INSTRUMENT, "cell").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    counted = known.withColumn("cell", cell).select(
        *INSTRUMENT, "cell", "number", *[F.sum((F.col("cause") == i).cast("long")).over(inside).alias(c) for i, c in enumerate(CAUSES)])
    totals = counted.groupBy(*INSTRUMENT, "cell").agg(*[F.max(c).alias(c) for c in CAUSES])
    before = Window.partitionBy(*INSTRUMENT).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*INSTRUMENT, "cell", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in CAUSES])
    return instrument_join(counted, starts, extra=["cell"]).select(
        *INSTRUMENT, "number", F.col("number").alias("msg_id"), *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in CAUSES])


def gap_causes(l2: DataFrame, messages: DataFrame, other: DataFrame) -> DataFrame:
    """Every sequence gap of ``l2`` (rows of the l2 table), with its missing numbers counted by cause.

    reordered: a row of ``l2`` has the number, elsewhere in the order. filtered: only the recorded ``messages`` have it
    (exchange, symbol, seq_id), as none of its levels was published. elsewhere: only ``other``, the rows of another
    collector, has it. unseen: nothing has it. A number counts once in a gap. Instruments without a symbol are left out.
    """
    l2, messages, other = (rows.filter(F.col("symbol").isNotNull()) for rows in (l2, messages, other))
    numbers = [rows.filter(F.col("seq_id").isNotNull()).select(*INSTRUMENT, F.col("seq_id").alias("number"), F.lit(i).alias("cause"))
               for i, rows in enumerate((l2, messages, other))]
    known = numbers[0].unionByName(numbers[1]).unionByName(numbers[2]).groupBy(*INSTRUMENT, "number").agg(F.min("cause").alias("cause"))
    gap = ["event_ts", "seq_id", "prev_seq_id"]
    ends = sequence_gaps(l2).select(*INSTRUMENT, *gap, F.explode(F.array(
        F.struct(F.col("prev_seq_id").alias("number"), F.lit(-1).alias("sign")),
        F.struct((F.col("seq_id") - 1).alias("number"), F.lit(1).alias("sign")))).alias("end")).select(*INSTRUMENT, *gap, "end.*")
    found = latest_at(ends, _running_counts(known), "number", _CELL, "count")
    missing = F.col("seq_id") - F.col("prev_seq_id") - 1
    sums = found.groupBy(*INSTRUMENT, *gap).agg(
        *[F.sum(F.col("sign") * F.coalesce(f"count.{c}", F.lit(0))).alias(c) for c in CAUSES])
    return sums.select(*INSTRUMENT, *gap, missing.alias("missing"), *CAUSES, (missing - sum(map(F.col, CAUSES))).alias("unseen"))
