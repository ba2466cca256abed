"""Removing long passages that occur more than once, as bytes, anywhere in the corpus.

This is bucket-pointer refinement, as used to build suffix arrays, stopped at the depth that matters. Places
start out in buckets by the 200 bytes that follow. A bucket is refined by the bucket identifiers of later
offsets: two strings of up to 600 bytes are equal if the 200-byte strings at their start, their end and in
between have the same identifiers, and those are reused at every depth. An identifier is a hash of the string,
so all tasks agree on it without ranking the corpus, and a place alone in its bucket drops out.

To keep buckets few, places are taken together. Each 400-byte string has one anchor, its 200-byte part with
the smallest hash, so equal strings have equal anchors at equal distances. Starts with a common anchor form a
cell. If the string that spans a whole cell is repeated, all its starts are; if the part common to all of them
is not, none is; only what lies between is cut into smaller cells, down to single starts. Buckets are only
counted, never gathered, so a passage shared by a third of all documents is as cheap as any other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.hashing import SubstringHash, mixed, text_slices
from bookline.llm.tables import map_batches, read_table
from bookline.session import materialize

LENGTH = 400
_GRAM = LENGTH // 2
# Starts per cell: as many as one anchor can have, then fewer, then single ones.
_WIDTHS = (LENGTH - _GRAM + 1, 16, 1)
# Tasks over which the cells of a very common passage are dealt.
_SPREAD = 256
_KEY = ["key", "more_key"]
_CELLS = "key long, more_key long, anchor long, low long, high long, core long, hull long, place long"


def _with_keys(docs: DataFrame) -> DataFrame:
    """Texts as ``text`` with a 128-bit key of their bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.md5(text.cast("binary"))
    return docs.select("doc_id", text.alias("text"), *(
        F.conv(F.substring(digest, at, 16), 16, -10).cast("long").alias(name) for at, name in ((1, "key"), (17, "more_key"))))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _anchored(grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of each run of starts with one anchor. Of equal hashes the first counts."""
    bits = np.uint64(int(len(grams)).bit_length())
    marked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_smallest(marked, _WIDTHS[0]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Only starts whose 400 bytes lie in one text count.
    valid = np.zeros(len(anchors) + 1, np.int64)
    fits = np.diff(offsets) >= LENGTH
    np.add.at(valid, offsets[:-1][fits], 1)
    np.add.at(valid, offsets[1:][fits] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(starts):
        return starts, starts, starts
    new = np.flatnonzero((np.diff(anchors[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return anchors[starts[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _described(grams: np.ndarray, begin: np.ndarray, end: np.ndarray, text_key: np.ndarray, anchor: np.ndarray,
               low: np.ndarray, high: np.ndarray, width: int) -> list[np.ndarray]:
    """Anchor, first and last start relative to the text, and the identifiers of each cell.

    Cells lie on a grid of ``width`` starts counted back from the anchor. The core is what all starts of the
    grid cell share, the hull what they span; a hull that leaves the text is like no other.
    """
    step = (anchor - low) // width
    last = anchor - step * width
    first = last - width + 1

    def identifier(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        middle = np.minimum(a + _GRAM, b - _GRAM)
        out = grams[a] * np.uint64(0x9FB21C651E98DF25) + grams[middle]
        return mixed(mixed(out) + grams[b - _GRAM] + step.astype(np.uint64))

    place = mixed(text_key + mixed((anchor - begin).astype(np.uint64) << np.uint64(24)) + step.astype(np.uint64))
    whole = (first >= begin) & (last + LENGTH <= end)
    core_end = np.minimum(first + LENGTH, end)
    # Where a text starts inside a grid cell, the core still has the same bytes, as it starts at the last start.
    core = np.where(last + LENGTH <= end, identifier(np.minimum(last, end - LENGTH), core_end), 0)
    cut = last + LENGTH > end
    if cut.any():  # the text ends inside the cell, but not inside its core
        core[cut] = identifier(last, core_end)[cut]
    hull = np.where(whole, identifier(np.maximum(first, begin), np.minimum(last + LENGTH, end)), place)
    return [x.view(np.int64) for x in (anchor - begin, low - begin, high - begin, core, hull, place)]


def _cells(texts: DataFrame, width: int) -> DataFrame:
    """Cells of ``width`` starts: of whole texts for the widest, else of their ``cells`` still open."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        out = []
        for row, data, offsets in text_slices(batch.column("text")):
            if len(data) < LENGTH:
                continue
            at = np.arange(len(data) - _GRAM + 1)
            grams = SubstringHash(data)(at, at + _GRAM)
            if width == _WIDTHS[0]:
                anchor, low, high = _anchored(grams, offsets)
            else:
                found = [(c["anchor"] + offsets[i], c["low"] + offsets[i], c["high"] + offsets[i])
                         for i in range(len(offsets) - 1) for c in batch.column("cells")[row + i].as_py()]
                if not found:
                    continue
                anchor, low, high = np.array(found, np.int64).T
                # Cut at the grid, counted back from the anchor.
                n = (anchor - low) // width - (anchor - high) // width + 1
                which = np.repeat(np.arange(len(n)), n)
                step = (anchor - high)[which] // width + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                anchor, low, high = anchor[which], low[which], high[which]
                low, high = np.maximum(low, anchor - step * width - width + 1), np.minimum(high, anchor - step * width)
            if not len(low):
                continue
            text = np.searchsorted(offsets, low, "right") - 1
            cells = _described(grams, offsets[text], offsets[text + 1], keys[row + text].view(np.uint64),
                               anchor, low, high, width)
            out.append([row + text, *cells])
        if not out:
            return None
        rows, *columns = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.RecordBatch.from_arrays(
            [batch.column(k).take(pa.array(rows)) for k in _KEY] + [pa.array(c) for c in columns],
            [*_KEY, "anchor", "low", "high", "core", "hull", "place"])

    return map_batches(texts, cut, _CELLS)


def _most_frequent(counts: DataFrame, key: str) -> list[int]:
    """The _SPREAD keys with the largest ``n``: every key that has over one in _SPREAD of all rows is among them."""
    return [r[0] for r in counts.orderBy(F.desc("n")).limit(_SPREAD).select(key).collect()]


def _join_spread(cells: DataFrame, facts: DataFrame, on: list[str], frequent: list[int]) -> DataFrame:
    """Inner join with ``facts``, one row for each value of ``on``. Cells whose last key is ``frequent`` are dealt
    over _SPREAD tasks, and their fact is repeated for each."""
    is_frequent = F.col(on[-1]).isin(frequent)
    part = F.when(is_frequent, F.pmod(F.col("place"), F.lit(_SPREAD)).cast("int")).otherwise(0)
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return cells.withColumn("part", part).join(facts.withColumn("part", F.explode(parts)), [*on, "part"]).drop("part")


def _refined(cells: DataFrame) -> DataFrame:
    """The cells that share their core, with ``repeated`` (all their starts are) and ``open`` (look closer).

    Copies of a text give the same place and count once. One cell of each repeated hull stays open as long as
    other cells share its core, since they may share a part of it.
    """
    cores = materialize(cells.groupBy("core").agg(F.min("place").alias("a"), F.max("place").alias("b"), F.count("*").alias("n"))
                        .where("a < b").select("core", "n"), "shared-cores")
    common = _most_frequent(cores, "core")
    shared = materialize(_join_spread(cells, cores.select("core"), ["core"], common).distinct(), "shared-cells")
    hulls = shared.groupBy("core", "hull").agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    mixed_cores = hulls.groupBy("core").agg((F.min("hull") < F.max("hull")).alias("differ"))
    # A common hull has a common core.
    common_hulls = _most_frequent(shared.where(F.col("core").isin(common)).groupBy("hull").agg(F.count("*").alias("n")), "hull")
    judged = _join_spread(_join_spread(shared, hulls, ["core", "hull"], common_hulls), mixed_cores, ["core"], common)
    repeated = F.col("first_place") < F.col("last_place")
    return judged.select(*_KEY, "anchor", "low", "high", repeated.alias("repeated"),
                         (F.col("differ") & (~repeated | (F.col("place") == F.col("first_place")))).alias("open"))


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the bytes covered by the repeated ``runs`` of starts: key, n_removed, n_spans and what is kept."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, [r["low"] for r in runs], 1)
            np.add.at(depth, [r["high"] + LENGTH for r in runs], -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(data[~gone].tobytes())
        return pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in _KEY), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], [*_KEY, "n_removed", "n_spans", "kept"])

    return map_batches(texts, cut, "key long, more_key long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per distinct text with a repeated passage: key, more_key, n_removed, n_spans and kept (bytes).

    A byte goes if a 400-byte string that covers it also starts anywhere else, in the same text or another.
    A text that occurs several times and has 400 bytes goes as a whole. A NULL text counts as empty and has none.
    """
    keyed = _with_keys(docs)
    first = _refined(_cells(keyed, _WIDTHS[0]))
    levels = [materialize(first, "cells")]
    copies = keyed.where(F.octet_length("text") >= LENGTH).groupBy(*_KEY).agg(
        F.count("*").alias("n"), F.max(F.octet_length("text")).alias("n_bytes")).where("n > 1")
    texts = materialize(keyed.join(levels[0].select(*_KEY).distinct(), _KEY, "left_semi").select(*_KEY, "text")
                        .dropDuplicates(_KEY), "texts-with-repeats")
    for width in _WIDTHS[1:]:
        still_open = levels[-1].where("open").groupBy(*_KEY).agg(F.collect_list(F.struct("anchor", "low", "high")).alias("cells"))
        levels.append(materialize(_refined(_cells(texts.join(still_open, _KEY), width)), "cells"))
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.unionByName(level)
    runs = runs.where("repeated").join(copies, _KEY, "left_anti").groupBy(*_KEY).agg(
        F.collect_list(F.struct("low", "high")).alias("runs"))
    whole = copies.select(*_KEY, F.col("n_bytes").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                          F.lit(b"").alias("kept"))
    return _cut(texts.join(runs, _KEY)).unionByName(whole)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    docs = read_table(spark, data_dir, "documents")
    cut = remove_repeats(docs).select(*_KEY, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    rows = _with_keys(docs).select("doc_id", *_KEY, F.octet_length("text").cast("long").alias("n_bytes"),
                                   F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    return rows.join(cut, _KEY, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
