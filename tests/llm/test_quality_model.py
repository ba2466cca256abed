"""The quality classifier: its sums against numpy, accuracy on documents it has not seen, and odd rows.
All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bookline.llm import quality_model as Q


def _good(rng: random.Random) -> str:
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 300))]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9))


def _poor(rng: random.Random) -> str:
    text = _good(rng)
    return rng.choice([text.upper() + "!!!", text.replace(" ", " ### "), " ".join(["buy"] * 90), (text[:60] + "\n") * 9])


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str, int]]:
    rng = random.Random(3)
    return [(i, (_poor if i % 4 == 0 else _good)(rng), int(i % 4 != 0)) for i in range(600)]


def _fit(spark, rows):
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, statistics double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    return Q.class_sums(Q.measure(docs), labels)


def test_sums_equal_those_of_numpy(spark, rows):
    sums = _fit(spark, [*rows, *[(1000 + i, rows[1][1], 1) for i in range(50)]])  # copies count once
    for k in (0, 1):
        x = np.unique([[1, *Q.text_statistics(t)] for _, t, y in rows if y == k], axis=0)
        np.testing.assert_allclose(sums[k], x.T @ x, rtol=1e-9)


def test_unseen_documents_are_told_apart(spark, rows):
    classes = Q.fit_classes(_fit(spark, rows[:400]))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[400:]], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in Q.score_documents(Q.measure(docs), classes).collect()}
    assert len(scores) == 200 and np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[400:]]) > 0.97


def test_density_is_that_of_the_shrunk_covariance():
    rng = np.random.default_rng(1)
    p = len(Q.STATISTICS)
    data = {k: rng.normal(k, 1 + k, (300, p)) for k in (0, 1)}
    sums = {k: np.column_stack([np.ones(300), x]).T @ np.column_stack([np.ones(300), x]) for k, x in data.items()}
    for k, c in enumerate(Q.fit_classes(sums)):
        covariance = np.linalg.inv(c.whiten.T @ c.whiten)
        x = data[k][:5]
        z = x - data[k].mean(0)
        expected = np.log(0.5) - 0.5 * np.linalg.slogdet(covariance)[1] - 0.5 * np.sum(z @ np.linalg.inv(covariance) * z, axis=1)
        np.testing.assert_allclose(c.log_density(x), expected)
        np.testing.assert_allclose(np.diag(covariance), data[k].var(0), rtol=0.2)


def test_odd_rows_and_labels(spark, rows):
    odd = [(None, "a b"), (1, None), (2, ""), (3, " \n\t"), (4, "x " * 200_000), (4, "x " * 200_000), (5, "� 日本 ß" * 9)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in odd], "doc_id long, text string, score string")
    scored = Q.score_documents(Q.measure(docs), Q.fit_classes(_fit(spark, rows))).collect()
    assert len(scored) == len(odd) and all(0 <= r.score <= 1 for r in scored)
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id[1] == by_id[2]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, None), (2, 0), (2, 1)], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)])
def test_labels_of_one_kind_give_their_share(spark, labels, score):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    sums = Q.class_sums(Q.measure(docs), spark.createDataFrame(labels, "doc_id long, label int"))
    assert {r.score for r in Q.score_documents(Q.measure(docs), Q.fit_classes(sums)).collect()} == {score}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert Q.score_documents(Q.measure(docs), Q.fit_classes(_fit(spark, [(1, "a", 1), (2, "b c", 0)]))).count() == 0
