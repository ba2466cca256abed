"""Which tokens of one tokenizer stand for which tokens of another, for every document and over the corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text falls into groups, and
the two tokens that end there are linked. The question that the counts answer is which token of the first
vocabulary best stands for a token of the second.

Most groups are one token of each kind with the same bytes. A table made once from the vocabularies maps the first
id to the second, so such groups are counted in one vector as long as the vocabulary. Only the links of other
groups are counted as pairs, which takes a shuffle. Both kinds are counted over all documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.tables import map_batches, read_table, tokenizer_file
from bookline.session import materialize

# Pieces of text whose groups a worker remembers; a full store is emptied, which changes no result.
_KNOWN = 200_000
# Documents that a worker holds in aligned form at once.
_ROWS = 500
# Pairs with more than this share of all irregular links are sent to every task: fewer than this many. No task of
# the join then gets a key with more than this share.
_FREQUENT = 50_000

# A space or line end between two visible characters: no token of either kind goes on past it.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def _byte_level(token: str) -> bytes:
    """The bytes of an entry that shows them as characters: printable bytes as themselves, the rest from U+0100 on."""
    return bytes(_shown_bytes()[c] for c in token)


@lru_cache(maxsize=1)
def _shown_bytes() -> dict[str, int]:
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)} - {*printable})
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Cuts texts with a byte-level tokenizer (its JSON file) and a SentencePiece model, and groups their tokens.

    Both tokenizers cut the pieces of text between single spaces or line ends alike wherever they stand, so each
    distinct piece is worked out once. A piece is named without its space, unless white space follows that.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        added = self._a.get_added_tokens_decoder()
        self.a_bytes = [added[i].content.encode() if i in added else _byte_level(self._a.id_to_token(i))
                        for i in range(self._a.get_vocab_size())]
        self.b_bytes = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                        else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        # Whole pieces go before single bytes of the same content, as the model uses these only for want of a piece.
        ids = {data: i for is_byte in (True, False) for i, data in enumerate(self.b_bytes) if self._b.is_byte(i) == is_byte}
        self.same = np.array([ids.get(data, -1) for data in self.a_bytes])
        self._shown = [*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))]
        self._known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _encode_a(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():  # The steps before the model's own would leave such a word whole.
            return [token.id for token in self._a.model.tokenize("\u0120" + piece)]
        return self._a.encode(piece if piece[:1] in (" ", "\n") else " " + piece, add_special_tokens=False).ids

    def _learn(self, pieces: list[str]) -> None:
        """Work out pieces, each tokenizer at a time."""
        a_ids = [*map(self._encode_a, pieces)]
        # The model puts a space before every text. One before a line end is too many.
        b_ids = self._b.encode([p[1:] if p[:1] == " " else p for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, a_ids, b_ids):
            self._known[piece] = self._group(piece if piece[:1] in (" ", "\n") else " " + piece, a, b[piece[:1] == "\n":])

    def _group(self, text: str, a: list[int], b: list[int]) -> tuple[str, bytes, int, int] | None:
        """Groups as text, packed links and numbers of tokens, or None if the tokens of either don't spell the text."""
        a_bytes, b_bytes, names, data = self.a_bytes, self.b_bytes, self._shown, text.encode()
        if b"".join([a_bytes[i] for i in a]) != data or b"".join([b_bytes[i] for i in b]) != data:
            return None
        groups, links, end_a, end_b, from_a, from_b, j = [], array("q"), 0, 0, 0, 0, 0
        for i, token in enumerate(a, 1):
            end_a += len(a_bytes[token])
            while end_b < end_a:
                end_b += len(b_bytes[b[j]])
                j += 1
            if end_a == end_b:
                groups.append(",".join([names[x] for x in a[from_a:i]]) + "|" + ",".join([names[x] for x in b[from_b:j]]))
                links.append(token * len(b_bytes) + b[j - 1])
                from_a, from_b = i, j
        return ";".join(groups), links.tobytes(), len(a), len(b)

    def align(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int, int]]:
        """Per text: groups as text, links (first id times the size of the second vocabulary, plus second id), and the
        number of tokens of either kind. All are empty for an empty text, and for one that the tokens don't spell."""
        if len(self._known) > _KNOWN:
            self._known.clear()
        cut = [_pieces(text) if text else [] for text in texts]
        self._learn([*set().union(*cut).difference(self._known)])
        for pieces in cut:
            found = [*map(self._known.__getitem__, pieces)]
            if not found or None in found:
                yield "", np.empty(0, "i8"), 0, 0
            else:
                groups, links, n_a, n_b = zip(*found)
                yield ";".join(groups), np.frombuffer(b"".join(links), "i8"), sum(n_a), sum(n_b)


def _pieces(text: str) -> list[str]:
    if " ".join(text.split()) == text.replace("\n", " "):
        return text.replace("\n", " \n").split(" ")
    return [p if p[0] == "\n" or p[1:2].isspace() else p[1:] for p in _CUT.split(" " + text)]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of a Python worker, which lasts over its tasks."""
    return Aligner(tokenizer_json, piece_model)


def _lists(parts: list[np.ndarray], kind: str) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype("i4")
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, kind), *parts]).astype(kind))


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, groups, exact and pairs.

    ``groups`` shows the ids: those of a group separated by commas, the first tokenizer's before a bar, and groups
    separated by semicolons. ``exact`` has the first id of each group of two equal tokens, and ``pairs`` the link of
    every other group, as ``Aligner.align`` gives it. A NULL or empty text, and one that the tokens of either don't
    spell, has no tokens.
    """

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligner = _aligner(tokenizer_json, piece_model)
        size = len(aligner.b_bytes)
        groups, exact, pairs, counts = [], [], [], []
        for shown, links, n_a, n_b in aligner.align(batch.column("text").fill_null("").to_pylist()):
            a, b = np.divmod(links, size)
            same = aligner.same[a] == b
            groups.append(shown)
            exact.append(a[same])
            pairs.append(links[~same])
            counts.append((n_a, n_b, len(links)))
        n = np.array(counts, "i8").reshape(-1, 3)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(n[:, i]) for i in range(3)], pa.array(groups, pa.string()), _lists(exact, "i4"),
             _lists(pairs, "i8")], ["doc_id", "n_a", "n_b", "n_groups", "groups", "exact", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (align(batch.slice(at, _ROWS)) for at in range(0, len(batch), _ROWS))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, exact array<int>, pairs array<long>")


def count_exact(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each first id stands in a group of two equal tokens: one vector a task, then their sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "i8")
        for batch in batches:
            total += np.bincount(batch.column("exact").flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([_lists([total], "i8")], ["counts"])

    vectors = aligned.select("exact").mapInArrow(count, "counts array<long>")
    out = np.zeros(size, "i8")
    for r in vectors.select(F.posexplode("counts")).where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).collect():
        out[r.pos] = r.n
    return out


def score_links(aligned: DataFrame, same: np.ndarray, size: int) -> DataFrame:
    """Adds n_best and count_sum to rows of ``align_documents``.

    The count of a link is how often its two ids are linked in all rows. count_sum adds up the counts of a row's
    links, and n_best counts those that no other link with the same second id exceeds. ``same`` maps first ids to
    second ids with the same bytes, and ``size`` is the size of the second vocabulary.
    """
    spark = aligned.sparkSession
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment")
    exact = count_exact(aligned, len(same))
    pairs = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pairs")
    best = np.zeros(size, "i8")
    np.maximum.at(best, same[same >= 0], exact[same >= 0])
    for r in pairs.groupBy((F.col("pair") % size).alias("b")).agg(F.max("n").alias("n")).collect():
        best[r.b] = max(best[r.b], r.n)
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.where(F.col("n") * _FREQUENT > total).orderBy("pair").toPandas()
    known, known_n = frequent["pair"].to_numpy("i8"), frequent["n"].to_numpy("i8")
    exact_best = exact == np.where(same >= 0, best[same], -1)
    known_best = known_n == best[known % size]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums, rare = [], []
        for a, links in zip(batch.column("exact"), batch.column("pairs")):
            a, links = a.values.to_numpy(), links.values.to_numpy()
            at = np.searchsorted(known, links)
            found = at < len(known)
            found[found] = known[at[found]] == links[found]
            at = at[found]
            sums.append((exact_best[a].sum() + known_best[at].sum(), exact[a].sum() + known_n[at].sum()))
            rare.append(links[~found])
        n = np.array(sums, "i8").reshape(-1, 2)
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n[:, 0]), pa.array(n[:, 1]), _lists(rare, "i8")],
                                          ["row", "n_best", "count_sum", "rare"])

    scored = materialize(map_batches(aligned.select("row", "exact", "pairs"), score,
                                     "row long, n_best long, count_sum long, rare array<long>"), "links")
    highest = spark.createDataFrame([(i, n) for i, n in enumerate(best.tolist()) if n], "b long, best long")
    others = pairs.where(F.col("n") * _FREQUENT <= total).join(F.broadcast(highest), F.col("pair") % size == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("best")).cast("long").alias("is_best"))
    rest = scored.select("row", F.explode("rare").alias("pair")).join(others, "pair").groupBy("row").agg(
        F.sum("is_best").alias("more_best"), F.sum("n").alias("more"))
    sums = scored.drop("rare").join(rest, "row", "left").select(
        "row", *[(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more"))])
    return aligned.join(sums, "row").drop("row")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document between the byte-level vocabulary and the piece vocabulary."""
    tokenizer_json = tokenizer_file("byte_bpe_50k.json")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    aligner = Aligner(tokenizer_json, piece_model)
    aligned = align_documents(read_table(spark, data_dir, "documents"), tokenizer_json, piece_model).withColumn(
        "groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return score_links(aligned, aligner.same, len(aligner.b_bytes)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
