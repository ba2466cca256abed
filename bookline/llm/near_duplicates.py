"""Near-duplicate documents by circulant MinHash.

A document is its set of five-word shingles. One permutation scatters the shingles over a circle, a second
one gives each place of the circle a rank, and signature coordinate k is the smallest rank after turning the
circle by k places. So all coordinates come from two permutations, and those of one shingle lie side by side
in memory. Documents that agree in a whole band of coordinates are candidates; a candidate pair is linked only
if its full sets have a Jaccard similarity of at least 0.75.

Copies with equal sets become one node before anything is compared. In each band bucket, documents are first
compared with a hub, then with a second one, and afterwards only with those that are still in another
component, so a group of copies isn't expanded into all its pairs. A short bitmap of each set rules out most of
those that are not similar enough: two sets differ in at least as many shingles as their bitmaps do in bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.components import connected_components
from bookline.llm.hashing import mixed, text_slices, window_hashes, word_hashes
from bookline.llm.tables import map_batches, read_table
from bookline.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# A pair at the limit is missed with probability (1 - 0.75**6)**48, about 1 in 12,000.
BANDS, BAND_ROWS = 48, 6
_PLACES = 1 << 18
# 64-bit words in the bitmap of a set.
_MARKS = 16


@lru_cache(maxsize=1)
def _circle() -> np.ndarray:
    """Ranks of the places from each place on, one row of coordinates per place (a view, not a copy)."""
    ranks = np.argsort(np.random.RandomState(7).random_sample(_PLACES)).astype(np.uint32)
    size = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size - 1]]), size)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest rank at each turn of the circle."""
    places = (mixed(shingles) >> np.uint64(64 - 18)).astype(np.int64)
    out = None
    for at in range(0, len(places), 512):
        part = _circle()[places[at:at + 512]].min(axis=0)
        out = part if out is None else np.minimum(out, part)
    return out


def _shingle_sets(column: pa.Array):
    """(row, sorted distinct shingle hashes) of every text; a shorter text is one shingle, without words none."""
    for row, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        windows = window_hashes(words, tuple(range(SHINGLE_WORDS)))
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if b - a >= SHINGLE_WORDS:
                yield row + i, np.unique(windows[a:b - SHINGLE_WORDS + 1])
            else:
                yield row + i, window_hashes(words[a:b], tuple(range(b - a)), b - a) if b > a else np.empty(0, np.uint64)


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, and a hash of each band."""
    salt = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, keys, more, bands = [], [], [], []
        for _, shingles in _shingle_sets(batch.column("text")):
            n.append(len(shingles))
            keys.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            more.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
            if len(shingles):
                band = salt.copy()
                for row in _signature(shingles).reshape(BANDS, BAND_ROWS).T:
                    band = mixed(band * np.uint64(0x9FB21C651E98DF25) + row)
                bands.append(band.view(np.int64))
            else:
                bands.append(np.empty(0, np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(more, pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "more_key", "bands"])

    return map_batches(docs.select("doc_id", "text"), sign,
                       "doc_id long, n_shingles long, key long, more_key long, bands array<long>")


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """_MARKS words with one bit set for each shingle; several may share a bit."""
    marked = np.zeros(64 * _MARKS, bool)
    marked[shingles % np.uint64(64 * _MARKS)] = True
    return np.packbits(marked).view(np.int64)


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, shingles, marks (the bitmap) of the documents named by ``nodes``."""

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s for _, s in _shingle_sets(batch.column("text"))]
        columns = [[s.view(np.int64) for s in sets], [_bitmap(s) for s in sets]]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["node", "shingles", "marks"])

    chosen = docs.select("doc_id", "text").join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return materialize(map_batches(chosen, collect, "node long, shingles array<long>, marks array<long>"), "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(second, "b").join(first, "a").where(
        100 * shared >= MIN_PERCENT * (F.size("in_a") + F.size("in_b") - shared)).select("a", "b")


def _placed(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The bucket rows with the component that each node belongs to so far."""
    if groups is None:
        return buckets.withColumn("component", F.col("node"))
    return materialize(buckets.join(groups, "node", "left").select(
        "band", "node", "n_shingles", F.coalesce("component", "node").alias("component")), "placed")


def find_components(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links. Documents without words are linked with
    nothing. Rows without a doc_id take no part: they get no component_id and are kept. Rows that share a
    doc_id count as one document, linked with whatever either is linked with.
    """
    signed = materialize(_signatures(docs), "signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    key = ["n_shingles", "key", "more_key"]
    nodes = materialize(usable.groupBy(*key).agg(F.min("doc_id").alias("node")), "sets")
    bands = usable.join(nodes.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("band")
    buckets = materialize(bands.join(shared, "band", "left_semi").distinct(), "buckets")
    sets = _sets_of(docs, buckets.select("node").distinct())

    alike = f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {MIN_PERCENT}"  # smaller sets can't be similar enough
    links = groups = None
    # First one hub for all bands of a group; then another in each band, for what that hub didn't reach.
    for order in (F.col("node"), F.xxhash64("node", "band")):
        placed = _placed(buckets, groups)
        hubs = placed.groupBy("band").agg(F.min(F.struct(
            order.alias("order"), F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), "component")).alias("hub"))
        pairs = placed.join(hubs, "band").where("component <> hub.component").select(
            "hub.a", "hub.n_a", F.col("node").alias("b"), F.col("n_shingles").alias("n_b"))
        found = materialize(_linked(pairs.where(alike).select("a", "b").distinct(), sets), "links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links)

    # What shares a bucket but not yet a component is compared too, so no link between components is lost.
    placed = _placed(buckets, groups)
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = placed.join(split.select("band"), "band", "left_semi").join(sets.select("node", "marks"), "node")
    left, right = (open_rows.select("band", F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                    F.col("marks").alias(f"marks_{x}"), F.col("component").alias(f"of_{x}")) for x in "ab")
    differing = " + ".join(f"bit_count(marks_a[{i}] ^ marks_b[{i}])" for i in range(_MARKS))
    possible = f"(100 + {MIN_PERCENT}) * (n_a + n_b - ({differing})) >= 2 * {MIN_PERCENT} * (n_a + n_b)"
    rest = left.join(right, "band").where("of_a < of_b").where(alike).where(possible).select("a", "b").distinct()
    groups = connected_components(links.unionByName(_linked(rest, sets)))

    named = nodes.join(groups, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    joined = signed.drop("bands").join(named, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest doc_id.

    Of rows that repeat a kept doc_id one stays; all rows without a doc_id stay.
    """
    kept = find_components(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return find_components(read_table(spark, data_dir, "documents"))
