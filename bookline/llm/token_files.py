"""Token ids of documents in bit-packed files.

Each id takes the fewest bits that hold the vocabulary's largest id. Ids are packed in blocks of
``BLOCK`` ids, each starting at a byte of its own, so any block is found by its offset and unpacked
with numpy alone. One file is one range of doc_ids:

    8 bytes   magic "TOKBITS1"
    4 x int64 bits per id, ids per block, number of documents, number of ids
    int64[]   doc_ids, with -2**63 for NULL
    int64[]   first id of each document, and the number of ids
    int64[]   byte offset of each block behind the header, and the end
    bytes     packed blocks
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from bookline.llm.files import committed_file, open_store
from bookline.llm.tables import read_table, tokenizer_file
from bookline.session import materialize, work_dir

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16
END_OF_TEXT = 1
SUFFIX = ".tokens"
_NULL_ID = np.iinfo(np.int64).min
# Encodings of chunks kept by a Python worker; a full store is emptied, which changes no result.
_KNOWN_CHUNKS = 1_500_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian fields of ``bits`` bits."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = (ids.astype("<u4").view(np.uint8).reshape(-1, 4))
    return np.packbits(np.unpackbits(fields, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = fields
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Random access to one packed file."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self._file = store.open_input_file(path)
        head = self._file.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{uri} is not a packed token file")
        self.bits, self.block, n_docs, self.n_ids = (int(x) for x in np.frombuffer(head, "<i8", 4, 8))
        n_blocks = -(-self.n_ids // self.block)
        size = 8 * (2 * n_docs + n_blocks + 2)
        index = np.frombuffer(self._file.read_at(size, 40), "<i8")
        self.doc_ids, self.starts, self.offsets = np.split(index, [n_docs, 2 * n_docs + 1])
        self._data = 40 + size

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids start to end, reading only the blocks that hold them."""
        if end <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block + 1
        at = int(self.offsets[first])
        data = self._file.read_at(int(self.offsets[last]) - at, self._data + at)
        parts = [unpack(data[int(self.offsets[b]) - at:int(self.offsets[b + 1]) - at], self.bits,
                        min(self.block, self.n_ids - b * self.block)) for b in range(first, last)]
        return np.concatenate(parts)[start - first * self.block:end - first * self.block]


class ChunkEncoder(dict):
    """Packed ids of chunks between spaces, each distinct chunk encoded once by the tokenizer.

    For tokenizers that ignore case, drop white space and split off letters, as word_bpe_49k.json
    does. A Latin word, with or without a full stop or comma, goes straight to the tokenizer's BPE
    model, since the steps before it would leave the word whole; all else takes those steps.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self.kind = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # The model reads bytes as printable characters: printable ones stand for themselves, the
        # others for 256, 257 and so on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self._shown = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, chunk: str) -> bytes:
        mark = chunk[-1:] if chunk[-1:] in (",", ".") else ""
        word = chunk[:len(chunk) - len(mark)].lower()
        if word.isalpha() and max(word) < "\u0250":
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._shown)
            ids = [token.id for token in self._model.tokenize(shown)]
            packed = np.array(ids, self.kind).tobytes() + (self[mark] if mark else b"")
        else:
            packed = np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, self.kind).tobytes()
        self[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Markers such as <|endoftext|> count only in lower case, so texts that may
        hold one keep their case."""
        if text.isascii() and "<|" not in text:
            text = text.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), self.kind)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of a Python worker, which lasts over its tasks."""
    return ChunkEncoder(tokenizer_json)


def encode_texts(texts: list[str], tokenizer_json: str) -> Iterator[np.ndarray]:
    """Ids of each text."""
    encoder = _encoder(tokenizer_json)
    for text in texts:
        if len(encoder) > _KNOWN_CHUNKS:
            encoder.clear()
        yield encoder.encode(text)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str) -> DataFrame:
    """Encode ``docs`` and write them to ``folder`` in ascending doc_id order, NULL ids first.

    Returns one row per file: ``part, name, n_docs, n_ids``. Each document ends with END_OF_TEXT; a
    NULL or empty text has that id alone. Rows that repeat a doc_id are all written.
    """
    from tokenizers import Tokenizer

    bits = max(1, (Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, packed, rest, offsets = [], [], [], np.empty(0, np.uint32), [0]

        def add(ids: np.ndarray) -> None:
            packed.append(pack(ids, bits))
            offsets.append(offsets[-1] + len(packed[-1]))

        for batch in batches:
            doc_ids.append(batch.column("doc_id").fill_null(_NULL_ID).to_numpy(zero_copy_only=False))
            waiting = [rest]
            for ids in encode_texts(batch.column("text").fill_null("").to_pylist(), tokenizer_json):
                waiting += [ids, np.array([END_OF_TEXT], np.uint32)]
                lengths.append(len(ids) + 1)
            rest = np.concatenate(waiting)
            while len(rest) >= BLOCK:
                add(rest[:BLOCK])
                rest = rest[BLOCK:]
        if not lengths:
            return
        if len(rest):
            add(rest)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}{SUFFIX}"
        with committed_file(folder, name) as out:
            out.write(MAGIC + np.array([bits, BLOCK, len(lengths), starts[-1]], "<i8").tobytes())
            out.write(np.concatenate([*doc_ids, starts, offsets]).astype("<i8").tobytes())
            for block in packed:
                out.write(block)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [len(lengths)],
                                          "n_ids": [int(starts[-1])]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, name string, n_docs long, n_ids long")
    return materialize(written, "token-files")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start among all ids, n_tokens and a checksum of the ids."""
    listed = files.orderBy("part").select("name", "n_ids").collect()  # one short row per file
    starts = accumulate((r.n_ids for r in listed), initial=0)
    rows = [(r.name, start) for r, start in zip(listed, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(f"{folder}/{row['name']}")
                # Documents are read in runs of about a block, so a task holds little at a time.
                n, at = len(file.doc_ids), 0
                while at < n:
                    end = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + 16 * BLOCK)) - 1)
                    end = min(end, n)
                    base = int(file.starts[at])
                    ids = file.ids(base, int(file.starts[end]))
                    cuts = (file.starts[at:end + 1] - base).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[at:end], mask=file.doc_ids[at:end] == _NULL_ID),
                        "start": file.starts[at:end] + row["start"],
                        "n_tokens": np.diff(file.starts[at:end + 1]),
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]})
                    at = end

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not rows:
        return spark.createDataFrame([], schema)
    tasks = spark.createDataFrame(rows, "name string, start long").repartition(len(rows), "name")
    return tasks.mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files in the shared folder and read them back."""
    folder = work_dir(spark, "token_files", fresh=True)
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder, files)
