"""Toxic words that stand in several sentences, and assigned secrets. All texts, labels and secrets are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from bookline.llm import pii, toxicity


def test_a_mild_word_in_several_sentences_is_scored_as_it_was_learned(spark):
    """Each sentence with the word offends in a third of the cases, so three of them do in about 70%."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(6000):
        n = rng.choice([0, 0, 0, 1, 2, 3])
        texts.append(". ".join([f"plain words number {i}"] + ["mild words"] * n))
        labels.append(int(any(rng.random() < 0.33 for _ in range(n))))
    rates, leak = toxicity.fit_rates(texts, np.array(labels))
    rows = [(n, ". ".join(["plain words"] + ["mild words"] * n)) for n in range(4)]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), rates, leak).collect()}
    assert scores[0] < 0.05
    for n in (1, 2, 3):
        assert abs(scores[n] - (1 - 0.67 ** n)) < 0.06


def test_assigned_secrets_are_masked_whatever_their_characters(spark):
    secrets = {
        "secret: aB3/xY7+kLmN/pQrS9tUvWxYz0123456789AbCdE, next": "secret: [CREDENTIAL], next",
        "Password: pl@in-w0rd!x\nnext": "Password: [CREDENTIAL]\nnext",
        "set api_key=ab12-cd34-ef56-gh78; done": "set api_key=[CREDENTIAL]; done",
        "{'token': 'ab_cd.ef'}": "{'token': '[CREDENTIAL]'}",
        "the password is long, and a token gesture": "the password is long, and a token gesture",
        "secret: abc": "secret: abc",
        "password:\nnext line stays": "password:\nnext line stays",
        "password=" + "x/" * 20_000: "password=[CREDENTIAL]",
    }
    docs = spark.createDataFrame([*enumerate(secrets)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    expected = dict(enumerate(secrets.values()))
    assert {i: found[i][:99] for i in found} == {i: expected[i][:99] for i in expected}
