"""Finding documents that hold passages of benchmark items, also with some words replaced.

Fixed masks over a window of words say which places count and which are ignored, so a replaced word at an
ignored place leaves the hash as it is. Hashes of benchmark windows and of document windows are joined, and
around each hit the aligned words of item and document are compared.

Documents are read once. A Bloom filter of fixed size, whatever the size of the benchmark, drops the windows
that can't match before anything is shuffled; what is left are the stretches around hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.hashing import ALPHANUMERIC, text_slices, window_hashes, word_hashes
from bookline.llm.tables import map_batches, read_table
from bookline.session import materialize

# Places that count within a window, for items from so many words on. However the words that MIN_SHARE lets
# differ are spread over an item or passage, some mask still falls on equal words only.
MASKS = {
    13: ((0, 1, 2, 3, 4), (0, 1, 2, 3, 7), (0, 1, 2, 4, 5), (0, 2, 3, 4, 5)),
    8: ((0, 1, 2, 3), (0, 1, 3, 6), (0, 1, 4, 5)),
    5: ((0, 1, 2), (0, 2, 3)),
}
MIN_ITEM_WORDS = min(MASKS)
# An item leaks where this share of its words, or of MAX_WINDOW of them in a row, stand in the document, and
# also where this share of a passage of PASSAGE words does, however long the item is.
MIN_SHARE = 0.75
MAX_WINDOW = 50
PASSAGE = 13
_ALL_MASKS = [mask for masks in MASKS.values() for mask in masks]
_SPAN = 1 + max(map(max, _ALL_MASKS))
# The filter has 2**_FILTER_BITS bits (4 MB), and each hash sets two of them.
_FILTER_BITS = 25
_FILTER_SHIFTS = (64 - _FILTER_BITS, 64 - 2 * _FILTER_BITS)


def masks_for(n_words: int) -> list[int]:
    """Numbers of the masks by which an item of so many words is looked for."""
    group = max((n for n in MASKS if n <= n_words), default=None)
    return [_ALL_MASKS.index(mask) for mask in MASKS.get(group, ())]


def _benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, seeds``: word hashes of each item, and (seed, place) of its windows."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, seeds = [], []
        for _, data, offsets in text_slices(batch.column("text")):
            hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
            for a, b in zip(first[:-1], first[1:], strict=True):
                item = hashes[a:b]
                found = [(int(s), p) for i in masks_for(len(item))
                         for p, s in enumerate(window_hashes(item, _ALL_MASKS[i], i).view(np.int64))]
                words.append(item.view(np.int64))
                seeds.append([{"seed": s, "place": p} for s, p in found])
        kind = pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(words, pa.list_(pa.int64())),
                                           pa.array(seeds, kind)], ["item_id", "words", "seeds"])

    return map_batches(benchmark.select("item_id", "text"), hashed,
                       "item_id long, words array<long>, seeds array<struct<seed: long, place: long>>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """The filter over the column ``seed``, as 64-bit words that Spark combines."""
    bits = F.explode(F.array(*(F.shiftrightunsigned("seed", n).bitwiseAND((1 << _FILTER_BITS) - 1) for n in _FILTER_SHIFTS)))
    words = seeds.select(bits.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas()
    out = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _may_match(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    """Places of the seeds that the filter lets pass."""
    at = np.arange(len(seeds))
    for n in _FILTER_SHIFTS:
        bits = (seeds[at] >> np.uint64(n)) & np.uint64((1 << _FILTER_BITS) - 1)
        at = at[(seed_filter[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return at


def _stretches(docs: DataFrame, seed_filter: np.ndarray, masks: list[int]) -> DataFrame:
    """Parts of documents around windows that the filter lets pass: doc_id, first word, words and hits.

    The hits within each MAX_WINDOW words share a part, which reaches MAX_WINDOW words further on both sides: a
    passage that leaks holds a hit, so it lies inside. No part grows with the number of passages in a text.
    """
    kind = pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, offsets in text_slices(batch.column("text")):
                words, first = word_hashes(data, offsets, ALPHANUMERIC)
                hits = []
                for i in masks:
                    seeds = window_hashes(words, _ALL_MASKS[i], i)
                    at = _may_match(seeds, seed_filter)
                    whole = np.searchsorted(first, at, "right") == np.searchsorted(first, at + _ALL_MASKS[i][-1], "right")
                    hits += zip(at[whole].tolist(), seeds[at[whole]].view(np.int64).tolist(), strict=True)
                if not hits:
                    continue
                hits.sort()
                places = np.array([at for at, _ in hits])
                docs_of = np.searchsorted(first, places, "right") - 1
                cells = (places - first[docs_of]) // MAX_WINDOW
                groups = np.flatnonzero((np.diff(docs_of, prepend=-1) != 0) | (np.diff(cells, prepend=-1) != 0))
                for a, b in zip(groups.tolist(), [*groups[1:].tolist(), len(hits)], strict=True):
                    doc = int(docs_of[a])
                    start = max(int(first[doc]), hits[a][0] - MAX_WINDOW)
                    end = min(int(first[doc + 1]), hits[b - 1][0] + _SPAN + MAX_WINDOW)
                    out.append((row + doc, start - int(first[doc]), words[start:end].view(np.int64),
                                [{"seed": s, "place": at - start} for at, s in hits[a:b]]))
            if out:
                rows, starts, words, found = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()),
                     pa.array(words, pa.list_(pa.int64())), pa.array(found, kind)], ["doc_id", "start", "words", "hits"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, start long, words array<long>, "
                                                    "hits array<struct<seed: long, place: long>>")


def _verified(pairs: DataFrame) -> DataFrame:
    """Compare item and document word by word on the alignment of each hit."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        equal, shares, firsts = [], [], []
        for words, item, shift in zip(*(batch.column(c).to_pylist() for c in ("words", "item_words", "shift")), strict=True):
            item, words = np.array(item), np.array(words)
            a, b = max(0, -shift), min(len(item), len(words) - shift)
            same = np.zeros(len(item) + 1, int)
            same[1 + a:1 + b] = item[a:b] == words[a + shift:b + shift]
            sums = np.cumsum(same)
            for window in (min(len(item), MAX_WINDOW), min(len(item), PASSAGE)):
                found = sums[window:] - sums[:len(sums) - window]
                if found.max() >= MIN_SHARE * window:
                    break
            equal.append(int(found.max()))
            shares.append(float(found.max() / window))
            firsts.append(int(found.argmax()) + shift)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"),
             pa.compute.add(batch.column("start"), pa.array(firsts, pa.int64())), pa.array(shares, pa.float64()),
             pa.array(equal, pa.int64())], ["doc_id", "item_id", "first_word", "share", "equal"])

    return map_batches(pairs, compare, "doc_id long, item_id long, first_word long, share double, equal long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, item_id, first_word and share of equal words.

    One row per document and item, for the place with most equal words. Words are runs of letters and digits
    without regard to case. Items of fewer than MIN_ITEM_WORDS words never match, and neither do NULL texts; rows
    without a doc_id are reported with a NULL.
    """
    items = materialize(_benchmark_words(benchmark), "benchmark-words")
    seeds = items.select("item_id", F.explode("seeds").alias("hit")).select("item_id", "hit.*")
    lengths = items.select(F.least(F.size("words"), F.lit(max(MASKS))).alias("n")).distinct().collect()
    masks = sorted({i for r in lengths for i in masks_for(r.n)})
    stretches = materialize(_stretches(docs, _seed_filter(seeds), masks), "benchmark-hits").withColumn(
        "stretch", F.xxhash64("doc_id", "start", "words"))
    hits = stretches.select("stretch", F.explode("hits").alias("hit")).select("stretch", "hit.seed", "hit.place")
    aligned = hits.join(seeds.withColumnRenamed("place", "item_place"), "seed").select(
        "stretch", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    pairs = (aligned.join(stretches.select("stretch", "doc_id", "start", "words").dropDuplicates(["stretch"]), "stretch")
             .join(items.select("item_id", F.col("words").alias("item_words")), "item_id"))
    found = _verified(pairs).where(F.col("share") >= MIN_SHARE)
    best = F.max(F.struct("equal", "share", -F.col("first_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col3")).alias("first_word"), "best.share")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage. Rows without a doc_id can't be told apart, so
    each is judged by its text."""
    named = docs.where("doc_id is not null").join(find_leaks(docs, benchmark).select("doc_id"), "doc_id", "left_anti")
    nameless = docs.where("doc_id is null")
    key = F.xxhash64("text").alias("doc_id")
    leaked = find_leaks(nameless.select(key, "text"), benchmark).select(F.col("doc_id").alias("_key"))
    clean = nameless.join(leaked, F.xxhash64("text") == F.col("_key"), "left_anti")
    return named.select(docs.columns).unionByName(clean)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
