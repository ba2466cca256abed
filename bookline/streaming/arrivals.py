"""The first arrival of every message in a stream, whatever micro-batch its copies come in.

A message is known by its arrival number, msg_id. What has been seen is one bit for each number, kept per block of
consecutive ones: a kilobyte of state for 8,192 numbers, instead of a state entry each. Only the blocks that a
micro-batch touches are read and written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Message numbers of a block, as a power of two.
BLOCK_BITS = 13


def keep_unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose msg_id comes for the first time; of copies, the first row."""
    size = 1 << BLOCK_BITS
    seen = np.zeros(size, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
    for pdf in batches:
        at = pdf["msg_id"].to_numpy("int64") - key[0] * size
        new = (seen[at] == 0) & ~pdf["msg_id"].duplicated().to_numpy()
        seen[at] = 1
        yield pdf.loc[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def first_arrivals(stream: DataFrame) -> DataFrame:
    """``stream`` with one row per msg_id over all its micro-batches. Copies are identical rows."""
    blocks = stream.withColumn("block", F.shiftright("msg_id", BLOCK_BITS))
    return blocks.groupBy("block").applyInPandasWithState(
        keep_unseen, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
