"""Broadcasting a join side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.session import materialize

# Largest side broadcast to every executor, in rows of a narrow key table.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` as it is.

    The table is written to the shared folder, so that counting it and joining it run its lineage once and
    a long session doesn't fill up with cached tables and their plans. Above the bound the planner's shuffle
    join takes over, so a side that grows with the data never has to fit on every executor.
    """
    kept = materialize(df, "keys")
    return F.broadcast(kept) if kept.count() <= max_rows else kept
