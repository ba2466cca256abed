"""Byte-level BPE encoding and decoding by prefix-sharing traversal of the distinct words.

The encoding of a word is settled by one state per prefix: the last token of the prefix's own encoding.
The last token of a prefix is the one token that ends there and stays apart from the last token of what
precedes it. Distinct words are visited in sorted order, which is a depth-first walk of their trie: the
states of the shared prefix stay on the stack, and only the new letters of each word are worked out.

Rows are independent, so there is no shuffle; each Python worker keeps the words it has seen.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from bookline.llm.tables import map_batches, read_table, tokenizer_file

# How byte-level BPE cuts text into words before encoding.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words and pieces kept by a worker; a full store is emptied, which changes no result.
_KNOWN = 1_000_000
_NEVER = 1 << 60


class PrefixEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        # Files show bytes as printable characters: themselves, or 256, 257 and so on for the others.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        plain = {b: b for b in printable} | {256 + i: b for i, b in enumerate(others)}
        # Inside, a word is a string of characters below 256, one for each byte.
        self._ids = {token.translate(plain): i for token, i in spec["model"]["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self._special:
            self._ids.pop(content, None)
        self._bytes = [b""] * (1 + max(*self._ids.values(), *self._special.values()))
        for token, i in self._ids.items():
            self._bytes[i] = token.encode("latin-1")
        for content, i in self._special.items():
            self._bytes[i] = content.encode()
        self._rank, self._parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = left.translate(plain), right.translate(plain)
            pair = self._ids[left], self._ids[right]
            self._rank[pair] = rank
            self._parts.setdefault(self._ids[left + right], (rank, *pair))
        self._longest: dict[str, int] = {}
        for token in self._ids:
            self._longest[token[-2:]] = max(len(token), self._longest.get(token[-2:], 0))
        self._apart: dict[int, bool] = {}
        self._kind = "<u2" if len(self._bytes) <= 1 << 16 else "<u4"
        self._known_words: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge (1 left, 2 right) as merging builds ``token``, each with the rank of
        the merge that ends it."""
        out, ends = [], _NEVER
        while True:
            out.append((token, ends))
            if token not in self._parts:
                return out[::-1]
            ends, token = self._parts[token][0], self._parts[token][side]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens in order of rank leaves these two tokens.

        Merges happen in order of rank, the leftmost first among equal ones. The tokens on both sides
        of the border grow until one merge reaches across it, or none does.
        """
        a, b = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self._rank.get((x, y), _NEVER)
            if across < x_ends and across <= y_ends and across != _NEVER:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct words."""
        find, longest, apart = self._ids.get, self._longest, self._apart
        out, before, last = {}, "", [-1]
        for letters, word in sorted((w if w.isascii() else w.encode().decode("latin-1"), w) for w in words):
            shared = 0
            for x, y in zip(before, letters, strict=False):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(letters) + 1):
                start = end - longest.get(letters[end - 2:end] if end > 1 else letters[0], 1)
                start = max(start, 0)
                while True:
                    token = find(letters[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start] << 32 | token
                        stays = apart.get(pair)
                        if stays is None:
                            stays = apart[pair] = self.stays_apart(last[start], token)
                        if stays:
                            break
                    start += 1
                last.append(token)
            before, end, found = letters, len(letters), []
            while end:
                found.append(last[end])
                end -= len(self._bytes[last[end]])
            out[word] = np.array(found[::-1], self._kind).tobytes()
        if len(apart) > 4 * _KNOWN:
            apart.clear()
        return out

    def _learn(self, words: set[str]) -> None:
        self._known_words.update(self.encode_words(words.difference(self._known_words)))

    def _simple_pieces(self, text: str) -> list[str] | None:
        """The text cut before every space and line end, if these stand alone between words.

        A space is then left off its piece. The first piece gets a line end, which is always one token.
        """
        if not text or " ".join(text.split()) != text.replace("\n", " "):
            return None
        return ("\n" + text).replace("\n", " \n").split(" ")[1:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the tokenizers library gives them without adding special tokens."""
        if len(self._known_words) > _KNOWN or len(self._known_pieces) > _KNOWN:
            self._known_words.clear()
            self._known_pieces.clear()
        pieces = [None if any(s in t for s in self._special) else self._simple_pieces(t) for t in texts]
        new = set(filterfalse(self._known_pieces.__contains__, chain.from_iterable(filter(None, pieces))))
        cut = {p: _WORDS.findall(p if p[0] == "\n" else " " + p) for p in new}
        self._learn(set().union(*cut.values()))
        words = self._known_words
        self._known_pieces.update((p, b"".join([words[w] for w in found])) for p, found in cut.items())
        known, size = self._known_pieces, np.dtype(self._kind).itemsize
        return [np.frombuffer(b"".join(map(known.__getitem__, p))[size:] if p else self._encode_any(t), self._kind)
                for t, p in zip(texts, pieces, strict=True)]

    def _encode_any(self, text: str) -> bytes:
        """Packed ids of a text with any white space or special tokens."""
        out, special = [], "|".join(map(regex.escape, self._special))
        for part in regex.split(f"({special})", text) if special else [text]:
            if part in self._special:
                out.append(np.array([self._special[part]], self._kind).tobytes())
            else:
                found = _WORDS.findall(part)
                self._learn(set(found))
                out += [self._known_words[w] for w in found]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PrefixEncoder:
    """The encoder of a Python worker, which lasts over its tasks."""
    return PrefixEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, token_ids`` of every row; a NULL or empty text has no ids."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, encoder = batch.column("text").fill_null("").to_pylist(), _encoder(tokenizer_json)
        ids = [x.astype("i4") for at in range(0, len(texts), 1000) for x in encoder.encode(texts[at:at + 1000])]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("i4")
        values = np.concatenate([np.empty(0, "i4"), *ids])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "token_ids"])

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, token_ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every row: doc_id, number of ids, and digests of the ids and the decoded text."""

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, encoder, rows = batch.column("text").fill_null("").to_pylist(), _encoder(tokenizer_json), []
        for at in range(0, len(texts), 1000):
            rows += [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                      hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                     for ids in encoder.encode(texts[at:at + 1000])]
        n, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
