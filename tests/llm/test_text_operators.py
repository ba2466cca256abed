"""The text operators against plain versions, on small rows made up for the tests: NULLs, empty and long
texts, repeated rows and further columns."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookline.llm import bpe, decontamination, licenses, near_duplicates, pii, quality, repeats, token_files, toxicity, warc
from bookline.llm.tables import tokenizer_file
from bookline.session import work_dir


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = _words(rng, 120)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \n ", "one two", base, base, " ".join(near), base[:500] + _words(rng, 80), _words(rng, 9000),
            "the cat sat\n" * 30, "É\tü  x\r\n 日本語 😀", "<|endoftext|>A b", "ab" * 600]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", 0, "kept as it is") for i, t in enumerate(texts)] + [(4, texts[4], "s", 0, "kept as it is")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, spans string")


def test_quality_counts(docs, texts):
    for r in quality.judge_documents(docs, quality.frequent_lines(docs)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 999 else None
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert repeated is None or r.n_repeat_words == len(repeated)
        assert r.kept <= (not r.base_failed)


def test_frequent_lines_go_and_depleted_documents_fail(spark):
    rng = random.Random(2)
    notice = "shared notice of this source " * 3
    rows = [(i, "s", f"{_words(rng, 60)}\n{notice}") for i in range(40)] + [(40, "s", "\n".join([notice] * 9 + ["own"]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = quality.keep_good_documents(docs).collect()
    assert {r.doc_id for r in kept} == set(range(40)) and not any(notice in r.text for r in kept)


def test_a_notice_on_few_documents_of_a_large_source_goes(spark):
    rng = random.Random(9)
    notice = "shared notice of this source " * 3
    rows = [(i, "s", _words(rng, 60) + (f"\n{notice}" if i < 30 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, "s", "\n".join([notice] * 9 + ["own"]))], "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i: text.split("\n")[0] for i, _, text in rows}


def test_rare_lines_are_dropped_before_lines_are_collected(spark):
    rows = [(source, f"{i}\nnotice" + "\nrare" * (i < 30)) for source in ("s", None) for i in range(400)]
    frequent = quality.frequent_lines(spark.createDataFrame(rows, "source string, text string"), max_share=0.1)
    assert {r.source: len(r.frequent_lines) for r in frequent.collect()} == {"s": 1, None: 1}
    plan = frequent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("Join")


def test_personal_data(spark):
    rows = [(0, "é a@b.co 1.2.3.4, 4111 1111 1111 1111"), (1, "1.2.3.999 4111 1111 1111 1112 +1 23"), (2, None),
            (3, "call +1 (988) 555-2485 DE89370400440532013000"), (4, "7" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: [("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")], 1: [], 2: [],
                     3: [("phone", "+1 (988) 555-2485"), ("iban", "DE89370400440532013000")], 4: []}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "é [EMAIL] [IP], [CARD]" and masked[2] is None and masked[1] == rows[1][1]


def test_account_numbers_before_words_and_each_other(spark):
    # Made up for the test from published sample numbers.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947",
                "SE45 5000 0000 0583 9825 7466", "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606"]
    rows = [(i, f"{a} EUR") for i, a in enumerate(accounts)] + [(90, " ".join(accounts)), (91, "BE68 5390 0754 7035 EUR")]
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "iban"]
             for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**{i: [a] for i, a in enumerate(accounts)}, 90: accounts, 91: []}


def test_byte_level_encoding(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    for r in bpe.encoding_digests(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 31])
def test_packing(bits):
    ids = np.random.RandomState(bits).randint(0, 2 ** bits, 999)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, 999) == ids).all()


def test_token_files(spark, docs, texts):
    from tokenizers import Tokenizer

    spec = tokenizer_file("word_bpe_49k.json")
    folder = work_dir(spark, "token-test", fresh=True)
    rows = token_files.read_token_files(spark, folder, token_files.write_token_files(docs, spec, folder)).orderBy("start").collect()
    start, order = 0, sorted(r.doc_id for r in docs.select("doc_id").collect())
    for r, doc_id in zip(rows, order, strict=True):
        ids = [*Tokenizer.from_str(spec).encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("range_bytes", [701, 1 << 30])
def test_archives_are_read_once_however_cut(spark, range_bytes):
    rng = random.Random(1)
    pages = [(i, "u", _words(rng, 300) + "\x1f\x8b\x08") for i in range(40)] + [(40, None, None), (41, "u", None)]
    pages += [(50, "u", pages[3][2]), (51, "u", "short"), (52, "u", "short")]
    folder = work_dir(spark, "warc-test", fresh=True)
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_warc(spark, folder, range_bytes).collect()}
    assert len(found) == len(pages)
    assert (found[50].record_type, found[50].refers_to, found[52].record_type) == ("revisit", 3, "response")
    assert all(found[i].payload.decode() == (html or "") for i, _, html in pages if i != 50)


def test_licence_wordings(spark):
    rows = [(0, "Licensed under CC BY-NC 4.0. cc-by"), (1, "under the apache software license, version 2.0 licensed"), (2, None),
            (3, "Licensed under the new Apache License, Version 2.0"), (4, "licensed to drive under the bridge")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 2, 7, "cc-by,cc-by-nc-4.0")
    assert found[3].labels == "apache-2.0" and found[4].labels == "" and found[2].n_words == 0


def test_licences_are_told_apart():
    scanner = licenses.LicenseScanner()

    def labels(text: str) -> set[str]:
        return {scanner.labels[i] for i, *_ in scanner.scan(licenses.words_of(text))[1]}

    for label, text in licenses.TEMPLATES:
        assert labels(f"Some words before. {text} And some behind.") == {label}
    assert labels("Licensed under CC BY-ND 4.0") == {"cc-by-nd-4.0"} and not labels("Licensed under CC BY-ND 3.0")
    assert labels("licensed under the GNU Lesser General Public License, version 3") == {"lgpl-3.0"}
    assert not labels("licensed under the GNU Library General Public License, version 3")


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(3)
    texts = [". ".join(_words(rng, 8) + (" vile" if i % 4 == 0 and k == 2 else "") for k in range(5)) for i in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)], int)
    rates, leak = toxicity.fit_rates(texts[:300], labels[:300])
    held = spark.createDataFrame([*enumerate(texts[300:]), (999, None)], "doc_id long, text string")
    for r in toxicity.score_documents(held, rates, leak).collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 400)
        assert all("vile" in s.sentence for s in r.offending_sentences)


def test_leaks_with_a_replaced_word(spark):
    rng = random.Random(4)
    item, own = _words(rng, 30), _words(rng, 200)
    changed = item.split()
    changed[14] = "other"
    docs = spark.createDataFrame([(0, own + " " + item), (1, " ".join(changed) + " " + own), (2, own), (3, None),
                                  (4, own + " " + " ".join(item.split()[:9]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 7, 200), (1, 7, 0)}


@pytest.mark.parametrize("toxic_of_ten", [5, 8])
def test_toxicity_where_half_or_most_labels_are_toxic(spark, toxic_of_ten):
    rng = random.Random(8)
    labels = np.array([i % 10 < toxic_of_ten for i in range(400)], int)
    texts = [". ".join(_words(rng, 8) + (" vile" if toxic and k == 2 else "") for k in range(5)) for toxic in labels]
    rates, leak = toxicity.fit_rates(texts[:300], labels[:300])
    held = spark.createDataFrame([*enumerate(texts[300:])], "doc_id long, text string")
    assert all((r.score >= 0.5) == labels[300 + r.doc_id] for r in toxicity.score_documents(held, rates, leak).collect())


def test_half_an_item_quoted_verbatim_leaks(spark):
    rng = random.Random(6)
    items = [_words(rng, n) for n in (30, 40, 59)]
    own = _words(rng, 100)
    docs = spark.createDataFrame([(i, f"{own} {' '.join(t.split()[5:5 + len(t.split()) // 2])} {own}") for i, t in enumerate(items)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}


def _fewest_replaced(n_words: int) -> int:
    """Fewest replaced words with which no mask falls on equal words only, over all ways to replace them."""
    masks = [decontamination._ALL_MASKS[i] for i in decontamination.masks_for(n_words)]
    fewest = {(False,) * 12: 0}  # By which of the last words are equal
    for _ in range(n_words):
        after = {}
        for last, n in fewest.items():
            for equal in (False, True):
                now = (*last[1:], equal)
                if not any(all(now[p - m[-1] - 1] for p in m) for m in masks):
                    after[now] = min(after.get(now, n_words), n + (not equal))
        fewest = after
    return min(fewest.values())


@pytest.mark.parametrize("n_words", [*range(5, 27), 50])
def test_every_accepted_replacement_leaves_a_seed(n_words):
    assert _fewest_replaced(n_words) > int((1 - decontamination.MIN_SHARE) * n_words)


def test_short_items_with_replaced_words_leak(spark):
    rng = random.Random(7)
    items = {n: _words(rng, n).split() for n in (5, 8, 11, 12, 15)}
    own, rows = _words(rng, 60), []
    for n, item in items.items():
        changed = [("other" if i in (2, 5, 8)[:n // 4] else w) for i, w in enumerate(item)]
        rows.append((n, f"{own} {' '.join(changed)} {own}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(n, n) for n in items}


def test_near_duplicates(docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.find_components(docs).collect()}
    assert found[5] == (4, False) and found[6] == (4, False) and found[4] == (4, True)
    assert all(found[i] == (i, True) for i in (0, 1, 2, 3, 7, 8))


def test_repeated_passages(docs, texts):
    rows = [r.doc_id for r in docs.select("doc_id").collect()]
    data = [(texts[i] or "").encode() for i in rows]
    seen: dict[bytes, int] = {}
    for d in data:
        for p in range(len(d) - 399):
            seen[d[p:p + 400]] = seen.get(d[p:p + 400], 0) + 1
    cut = {tuple(r[k] for k in ("key", "more_key")): r for r in repeats.remove_repeats(docs).collect()}
    keys = {r.doc_id: (r.key, r.more_key) for r in repeats._with_keys(docs).collect()}
    for i, d in zip(rows, data, strict=True):
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 399):
            if seen[d[p:p + 400]] > 1:
                gone[p:p + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found = cut.get(keys[i])
        assert (found.n_removed, found.n_spans) == (gone.sum(), runs) if found else not runs
        assert (bytes(found.kept) if found else d) == np.frombuffer(d, np.uint8)[~gone].tobytes()


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert near_duplicates.find_components(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert quality.keep_good_documents(none).count() == 0
    assert pii.mask_personal_data(none).count() == 0
