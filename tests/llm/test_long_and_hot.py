"""Texts with very many findings, and keys that most rows share, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from bookline.llm import decontamination, pii, quality, repeats


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n))


def test_every_passage_of_a_text_that_quotes_many_is_found(spark):
    rng = random.Random(1)
    items = [_words(rng, rng.randrange(15, 70)) for _ in range(300)]
    docs = spark.createDataFrame([(1, " ".join(items)), (2, _words(rng, 300))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {r.item_id: (r.doc_id, r.first_word, r.share) for r in decontamination.find_leaks(docs, benchmark).collect()}
    starts = np.cumsum([0] + [len(t.split()) for t in items])
    assert found == {i: (1, starts[i], 1.0) for i in range(len(items))}


def test_parts_around_hits_stay_short(spark):
    rng = random.Random(2)
    item = _words(rng, 40)
    docs = spark.createDataFrame([(1, " ".join([item] * 50))], "doc_id long, text string")
    everything = np.full(1 << (decontamination._FILTER_BITS - 6), -1, np.int64).view(np.uint64)
    parts = decontamination._stretches(docs, everything, [0]).collect()
    assert max(len(r.words) for r in parts) <= 3 * decontamination.MAX_WINDOW + decontamination._SPAN


def test_addresses_in_a_long_text(spark):
    rng = random.Random(3)
    text = "".join(f"{_words(rng, rng.randrange(3))} \U0001f600 user{i}@example.org, " for i in range(1500)) + "end"
    docs = spark.createDataFrame([(1, text, "kept", 7)], "doc_id long, text string, _email string, spans int")
    row = pii.find_personal_data(docs).collect()[0]
    expected = [m.span() for m in re.finditer(r"user[0-9]+@example\.org", text)]
    assert [(s.start, s.end) for s in row.spans] == expected and row._email == "kept"
    masked = pii.mask_personal_data(docs).collect()[0]
    assert masked.text == re.sub(r"user[0-9]+@example\.org", "[EMAIL]", text) and masked.spans == 7


def test_words_before_a_number_count_up_to_forty_characters(spark):
    key = "a1" * 10
    texts = {1: f"token {'x ' * 17}{key}", 2: f"token {'x ' * 18}{key}", 3: f"{key} token {key}", 4: key}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: [s.start for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {1: [40], 2: [], 3: [27], 4: []}


def test_a_passage_that_most_documents_share(spark):
    rng = random.Random(4)
    passage = _words(rng, 110)
    before, after = ([_words(rng, 90) for _ in range(200)] for _ in range(2))
    rows = [(i, f"{x} {passage} {y}") for i, (x, y) in enumerate(zip(before, after, strict=True))]
    docs = spark.createDataFrame([*rows, (300, _words(rng, 300)), (301, None)], "doc_id long, text string")
    cut = {bytes(r.kept).decode(): (r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect()}

    def shared(parts: list[str], i: int) -> int:
        """Characters that the part has in common with the start of another."""
        return max(len(os.path.commonprefix([parts[i], other])) for k, other in enumerate(parts) if k != i)

    expected = {}
    for i, (x, y) in enumerate(zip(before, after, strict=True)):
        left, right = shared([t[::-1] for t in before], i), shared(after, i)
        expected[x[:len(x) - left] + y[right:]] = (left + right + len(passage) + 2, 1)
    assert cut == expected


def test_frequent_lines_with_other_line_ends_and_names(spark):
    rng = random.Random(5)
    notice = "shared notice of this source"
    rows = [(i, "s", f"{_words(rng, 60)}\n{notice}{end}", "mine", -1)
            for i, end in enumerate(["", "\r", "\t", " \r"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _text string, n_words long")
    judged = quality.judge_documents(docs, quality.frequent_lines(docs))
    assert judged.columns.count("n_words") == 1
    assert all(r._text == "mine" and r.n_words == 65 and r.n_frequent_words == 5 and notice not in r.clean_text
               for r in judged.collect())
