"""The latest event of an instrument at or before given points, in time or in arrival order.

A plain window per instrument would put a busy one in a single task. Events and points are therefore windowed per
instrument and cell of the order; what a cell starts from is found in a table with one row for each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, instrument_join


def latest_at(points: DataFrame, events: DataFrame, at: str, width: int, name: str = "latest",
              newest: bool = False) -> DataFrame:
    """``points`` with a struct ``name``: the instrument's last event whose ``at`` does not exceed the point's.

    Both tables have exchange, symbol and the whole number ``at``; events have msg_id, which decides among equal
    ones, and the struct holds all their columns but the instrument. It is NULL where no event comes before. Cells
    are ``width`` wide. With ``newest`` it is the event of the greatest msg_id among those that do not exceed the point's.
    """
    cell = F.floor(F.col(at) / F.lit(width)).alias("cell")
    event = F.struct(*[F.col(c) for c in events.columns if c not in INSTRUMENT])
    point = F.struct(*[F.col(c) for c in points.columns if c not in INSTRUMENT])
    e = events.select(*INSTRUMENT, cell, F.col(at).alias("at"), event.alias("event"))
    p = points.select(*INSTRUMENT, cell, F.col(at).alias("at"), point.alias("point"))
    both = e.unionByName(p, allowMissingColumns=True)
    order = [F.col("at"), F.col("point").isNotNull(), F.col("event.msg_id")]
    inside = Window.partitionBy(*INSTRUMENT, "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    def last(column: str) -> Column:
        return F.max_by(column, f"{column}.msg_id") if newest else F.last(column, ignorenulls=True)

    found = both.withColumn("last", last("event").over(inside)).where("point is not null")
    cells = both.groupBy(*INSTRUMENT, "cell").agg(
        F.max_by("event", F.col("event.msg_id") if newest else F.when(F.col("event").isNotNull(), F.struct("at", "event.msg_id"))).alias("end"))
    earlier = Window.partitionBy(*INSTRUMENT).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(*INSTRUMENT, "cell", last("end").over(earlier).alias("start"))
    joined = instrument_join(found.select(*INSTRUMENT, "cell", "point", "last"), starts, "left", extra=["cell"])
    latest = F.coalesce("last", "start")
    if newest:
        latest = F.when(F.col("start.msg_id") > F.col("last.msg_id"), F.col("start")).otherwise(latest)
    return joined.select(*INSTRUMENT, *[F.col(f"point.{c}").alias(c) for c in points.columns if c not in INSTRUMENT],
                         latest.alias(name))
