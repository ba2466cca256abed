"""Quality of documents, learned from labels by regularised quadratic discriminant analysis.

Every text becomes a dozen statistics, such as the shares of symbols and of repeated words, transformed so
that each class of documents is roughly normal in them. Each class has its own mean and covariance. The
covariance is shrunk towards a multiple of the identity, the more so the fewer documents there are, which keeps
it invertible. A score compares the two normal densities at a document: squared Mahalanobis distances, from
Cholesky factors inverted once, and the log-determinants.

Means and covariances come from sums over all labelled documents, so nothing is sampled, and the driver sees
only these sums.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.tables import map_batches, read_table
from bookline.session import materialize

# What text_statistics measures, in its order.
STATISTICS = ("words", "word length", "symbols", "upper case", "digits", "repeated words", "commonest word",
              "repeated pairs", "words a line", "repeated lines", "compression")
# Added to the size of every share's whole, so that a few words don't make an extreme share.
PRIOR = 10
# Variance added to every standardised statistic, for those that are constant in a class.
FLOOR = 1e-3

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def _share(part: float, whole: float) -> float:
    return (part / (whole + PRIOR)) ** 0.5


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of a text: logarithms of sizes and square roots of shares.

    An empty text has finite values too, mostly zeros.
    """
    words = text.split()
    count = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    visible = sum(map(len, words))
    letters = "".join(_LETTERS.findall(text))
    data = text.encode("utf-8", "replace")
    return [
        np.log1p(len(words)),
        np.log1p(visible / max(len(words), 1)),
        _share(visible - len(letters), visible),
        _share(sum(map(str.isupper, letters)), len(letters)),
        _share(sum(map(len, _DIGITS.findall(text))), visible),
        _share(len(words) - len(count), len(words)),
        _share(max(count.values(), default=0), len(words)),
        _share(max(len(words) - 1, 0) - len(set(pairwise(words))), len(words)),
        np.log1p(len(words) / max(len(lines), 1)),
        _share(len(lines) - len(set(lines)), len(lines)),
        np.log((len(data) + PRIOR) / (len(zlib.compress(data, 1)) + PRIOR)),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every row's whole text; a NULL text counts as empty. Other columns are left out."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_statistics(text) for text in batch.column("text").fill_null("").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                          ["doc_id", "statistics"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class NormalClass:
    """One class: log-share of the training documents, mean, inverted Cholesky factor of the covariance, and
    the log-determinant of that inverse."""

    prior: float
    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.prior + self.log_det - 0.5 * np.einsum("ij,ij->i", z, z)


def class_sums(measured: DataFrame, labels: DataFrame) -> dict[int, np.ndarray]:
    """Per label 0 and 1: the sum over its documents of the outer product of (1, statistics) with itself.

    Equal documents of a label count once, so a much copied text doesn't outweigh the others. Labels that are
    NULL, or that contradict each other for one doc_id, are left out.
    """
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other and label in (0, 1)"))
    rows = measured.join(known.select("doc_id", "label"), "doc_id").select("label", "statistics").distinct()
    size = len(STATISTICS) + 1

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.column_stack([np.ones(len(batch)), batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)])
        y = batch.column("label").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], size * size)), pa.array(np.tile(np.arange(size * size), 2)),
             pa.array(np.concatenate([(x[y == k].T @ x[y == k]).ravel() for k in (0, 1)]))], ["label", "cell", "value"])

    sums = map_batches(rows.select(F.col("label").cast("long"), "statistics"), add, "label long, cell long, value double")
    out = {k: np.zeros(size * size) for k in (0, 1)}
    for r in sums.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():
        out[r.label][r.cell] = r.value
    return {k: v.reshape(size, size) for k, v in out.items()}


def shrinkage(covariance: np.ndarray, n: float) -> float:
    """How far to move the covariance of ``n`` normal rows towards a multiple of the identity, from 0 to 1:
    the oracle approximating shrinkage estimate (Chen, Wiesel, Eldar and Hero, 2010)."""
    p = len(covariance)
    square, trace2 = np.sum(covariance ** 2), np.trace(covariance) ** 2
    spread = (n + 1 - 2 / p) * (square - trace2 / p)
    return 1.0 if spread <= 0 else min(1.0, ((1 - 2 / p) * square + trace2) / spread)


def fit_classes(sums: dict[int, np.ndarray]) -> tuple[NormalClass, NormalClass] | float:
    """The two classes from ``class_sums``. Without documents of both, the one score that all get: the share of
    label 1, or 0.5 without any."""
    n = {k: s[0, 0] for k, s in sums.items()}
    total = n[0] + n[1]
    if not n[0] or not n[1]:
        return float(n[1] / total) if total else 0.5
    mean = {k: s[0, 1:] / n[k] for k, s in sums.items()}
    covariance = {k: s[1:, 1:] / n[k] - np.outer(mean[k], mean[k]) for k, s in sums.items()}
    # One scale for both classes makes the statistics comparable before they are shrunk together.
    scale = np.sqrt(sum(n[k] * np.diag(covariance[k]).clip(0) for k in (0, 1)) / total + 1e-9)
    classes = []
    for k in (0, 1):
        c = covariance[k] / np.outer(scale, scale)
        rho = shrinkage(c, n[k])
        c = (1 - rho) * c + (rho * np.trace(c) / len(c) + FLOOR) * np.eye(len(c))
        whiten = np.linalg.inv(np.linalg.cholesky(c)) / scale
        classes.append(NormalClass(float(np.log(n[k] / total)), mean[k], whiten, float(np.log(np.diag(whiten)).sum())))
    return classes[0], classes[1]


def score_documents(measured: DataFrame, classes: tuple[NormalClass, NormalClass] | float) -> DataFrame:
    """doc_id and score, the probability of label 1, of every measured row."""
    if isinstance(classes, float):
        return measured.select("doc_id", F.lit(classes).alias("score"))
    poor, good = classes

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
        odds = np.clip(good.log_density(x) - poor.log_density(x), -700, 700)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return map_batches(measured, run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """The third of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out third."""
    measured = materialize(measure(read_table(spark, data_dir, "documents")), "text-statistics")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    classes = fit_classes(class_sums(measured, labels.select("doc_id", F.col("quality").alias("label"))))
    return score_documents(measured, classes).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
