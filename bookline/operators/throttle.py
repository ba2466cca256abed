"""The factor throttle: sample at most one message per interval per instrument.

Rule: in msg_id order, a candidate is kept if nothing is kept yet or its receipt time is at least
``interval`` after the last *kept* candidate. Each decision depends on the previous one, so no
window function expresses it. A plain per-instrument scan would put a busy instrument in one task,
so the scan is split three ways:

1. **Summaries, per chunk (parallel).** Only a candidate received later than all before it can be
   kept, since none before it was received an interval after the last kept one. The others, which
   came late or out of order, are left out; receipt times then rise with msg_id, and whatever was
   kept before a chunk lies within one interval before the chunk's first candidate. The chunk's
   first kept candidate is therefore one of those in its first
   interval (or the first after it). For each such entry the chain of kept candidates through the
   chunk is fixed; its last kept time is the chunk's exit state. Entries whose chains end at the
   same exit are merged into one range, so a summary is a handful of rows.
2. **Stitch, per instrument (small).** Walk the chunk summaries in order: the exit of one chunk
   picks the entry range of the next. Only summary rows travel here, never candidates.
3. **Emit, per chunk (parallel).** Replay the chosen chain through each chunk.

Only (msg_id, receipt time) of the candidates take part, so the grouped data stays narrow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, instrument_join

# Factor sampling interval of the collector, in microseconds (one second).
DEFAULT_INTERVAL_US = 1_000_000

_SUMMARY = ("exchange string, symbol string, chunk long, reach_us long, exit_us long")
_CHOICE = "exchange string, symbol string, chunk long, enter_from_us long"


def _rising(pdf: pd.DataFrame) -> pd.DataFrame:
    """The candidates received later than all before them, in msg_id order."""
    pdf = pdf.sort_values("msg_id", kind="stable", ignore_index=True)
    t = pdf["receipt_us"].to_numpy(dtype=np.int64)
    return pdf[np.append(True, t[1:] > np.maximum.accumulate(t)[:-1])]


def _chain_ends(t: np.ndarray, interval: int) -> tuple[np.ndarray, np.ndarray]:
    """next[i]: first candidate at least ``interval`` after i (len(t) if none); end[i]: the last
    candidate of the chain of kept candidates starting at i."""
    m = len(t)
    nxt = np.searchsorted(t, t + interval, side="left")
    step = np.where(nxt < m, nxt, np.arange(m))
    while True:
        jumped = step[step]
        if np.array_equal(jumped, step):
            return nxt, step
        step = jumped


def summarize_chunk(pdf: pd.DataFrame, interval: int) -> pd.DataFrame:
    """Entry ranges of one chunk: an entry state whose next allowed time is at most ``reach_us``
    (and above the previous range's) leads to last-kept time ``exit_us``."""
    t = _rising(pdf)["receipt_us"].to_numpy(dtype=np.int64)
    _, end = _chain_ends(t, interval)
    # Possible first kept candidates: those in the first interval, and the first after it.
    entries = np.arange(min(np.searchsorted(t, t[0] + interval, side="left") + 1, len(t)))
    exits = t[end[entries]]
    # Consecutive entries with equal exits form one range; keep the last entry of each range.
    last_of_run = np.append(exits[1:] != exits[:-1], True)
    res = pd.DataFrame({"reach_us": t[entries][last_of_run], "exit_us": exits[last_of_run]})
    res.insert(0, "chunk", int(pdf["chunk"].iloc[0]))
    res.insert(0, "symbol", pdf["symbol"].iloc[0])
    res.insert(0, "exchange", pdf["exchange"].iloc[0])
    return res


def stitch_chunks(pdf: pd.DataFrame, interval: int) -> pd.DataFrame:
    """Chosen entry of every chunk of one instrument, from the chunk summaries alone.

    ``enter_from_us`` is the earliest receipt time the chunk's first kept candidate may have; NULL
    means nothing was kept before, so the chunk's first candidate is kept.
    """
    pdf = pdf.sort_values(["chunk", "reach_us"], kind="stable")
    chunks = pdf["chunk"].to_numpy()
    reach = pdf["reach_us"].to_numpy(dtype=np.int64)
    exits = pdf["exit_us"].to_numpy(dtype=np.int64)
    bounds = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1]))
    ends = np.append(bounds[1:], len(chunks))
    out_chunk, out_from = [], []
    state = None  # receipt time of the last kept candidate
    for a, b in zip(bounds.tolist(), ends.tolist()):
        if state is None:
            out_chunk.append(int(chunks[a]))
            out_from.append(None)
            state = int(exits[a])
            continue
        need = state + interval
        k = a + int(np.searchsorted(reach[a:b], need, side="left"))
        if k < b:
            out_chunk.append(int(chunks[a]))
            out_from.append(need)
            state = int(exits[k])
    res = pd.DataFrame({"chunk": pd.array(out_chunk, dtype="Int64"),
                        "enter_from_us": pd.array(out_from, dtype="Int64")})
    res.insert(0, "symbol", pdf["symbol"].iloc[0])
    res.insert(0, "exchange", pdf["exchange"].iloc[0])
    return res


def emit_chunk(pdf: pd.DataFrame, interval: int) -> pd.DataFrame:
    """Kept candidates of one chunk (all their columns), walking the chain from the chosen entry."""
    pdf = _rising(pdf)
    t = pdf["receipt_us"].to_numpy(dtype=np.int64)
    enter = pdf["enter_from_us"].iloc[0]
    i = 0 if pd.isna(enter) else int(np.searchsorted(t, int(enter), side="left"))
    kept = []
    m = len(t)
    nxt = np.searchsorted(t, t + interval, side="left")
    while i < m:
        kept.append(i)
        i = int(nxt[i])
    return pdf.iloc[kept].drop(columns=["enter_from_us"])


def throttle(candidates: DataFrame, interval_us: int = DEFAULT_INTERVAL_US) -> DataFrame:
    """The kept rows of ``candidates``, all columns unchanged.

    ``candidates`` has exchange, symbol, chunk, msg_id and receipt_us (plus anything to carry);
    chunks must follow msg_id order within an instrument, as the book replay assigns them. Receipt
    times may come in any order. Only the last step sees the carried columns. The candidates are
    read several times, so they should be stored.
    """
    if interval_us <= 0:
        raise ValueError("interval must be positive")
    latest = candidates.groupBy(*INSTRUMENT, "chunk").agg(F.max("receipt_us").alias("latest_us"))
    before = Window.partitionBy(*INSTRUMENT).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seen = latest.select(*INSTRUMENT, "chunk", F.max("latest_us").over(before).alias("seen_us"))
    rising = instrument_join(candidates, seen, "inner", extra=["chunk"]).filter(
        F.col("seen_us").isNull() | (F.col("receipt_us") > F.col("seen_us"))).drop("seen_us")
    narrow = rising.select(*INSTRUMENT, "chunk", "msg_id", "receipt_us")
    summaries = narrow.groupBy(*INSTRUMENT, "chunk").applyInPandas(
        lambda p: summarize_chunk(p, interval_us), _SUMMARY)
    choices = summaries.groupBy(*INSTRUMENT).applyInPandas(
        lambda p: stitch_chunks(p, interval_us), _CHOICE)
    chosen = instrument_join(rising, choices, "inner", extra=["chunk"])
    out_schema = candidates.schema
    return chosen.groupBy(*INSTRUMENT, "chunk").applyInPandas(
        lambda p: emit_chunk(p, interval_us)[out_schema.fieldNames()], out_schema)
