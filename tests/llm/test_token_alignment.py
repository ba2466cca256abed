"""Alignment of two tokenizers against a plain version that encodes whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from bookline.llm import token_alignment as A
from bookline.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return tokenizer_file("byte_bpe_50k.json"), f.read()


@pytest.fixture(scope="module")
def aligner(files) -> A.Aligner:
    return A.Aligner(*files)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    odd = [None, "", " ", "\n", "  a", "a  b ", "\n\tx  y", "a ▁b", "ﬁ <s>a <|endoftext|> b", "a\u0000b 日本語 \U0001f600 é",
           "it's don't 12,345.6", "a\x1c b", "word \r\n word", "x" * 3000, "　a b", "\n\nab\nab", "\nab ab", " \nab", "ab \n\nab\n"]
    parts = ["the", "th", " ", "\n", "tion", "ü", "'s", " a", "9", "--", "\t", "ß", "The", "  "]
    return odd + ["".join(rng.choice(parts) + " " * rng.randrange(2) for _ in range(rng.randrange(1, 60))) for _ in range(300)]


def plain_groups(aligner: A.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of the whole text, from the sets of ends."""
    if not text:
        return []
    a, b = aligner._a.encode(" " + text, add_special_tokens=False).ids, aligner._b.encode(text)
    data = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if any(b"".join(d) != (" " + text).encode() for d in data):
        return []
    ends = [np.cumsum([len(x) for x in d]).tolist() for d in data]
    cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
    return [([i for i, e in zip(a, ends[0]) if lo < e <= hi], [i for i, e in zip(b, ends[1]) if lo < e <= hi])
            for lo, hi in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("frequent", [A._FREQUENT, 20])
def test_equals_a_plain_version(spark, files, aligner, texts, monkeypatch, frequent):
    monkeypatch.setattr(A, "_FREQUENT", frequent)
    groups = [plain_groups(aligner, t) for t in texts]
    assert sum(map(bool, groups)) > 300
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = A.score_links(A.align_documents(docs, *files), aligner.same, len(aligner.b_bytes)).collect()
    assert len(found) == len(texts)
    for r in found:
        g = groups[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in g]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g), texts[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert (r.n_best, r.count_sum) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))


def test_equal_tokens_are_counted_apart_from_pairs(spark, files, aligner):
    docs = spark.createDataFrame([(1, "the the"), (1, "the the"), (2, None)], "doc_id long, text string")
    aligned = A.align_documents(docs, *files)
    assert A.count_exact(aligned, len(aligner.same)).sum() == 4
    assert sorted((r.doc_id, r.count_sum) for r in A.score_links(aligned, aligner.same, len(aligner.b_bytes)).collect()) == [(1, 8), (1, 8), (2, 0)]


def test_no_documents(spark, files, aligner):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert A.score_links(A.align_documents(docs, *files), aligner.same, len(aligner.b_bytes)).count() == 0
