"""Toxicity of documents, learned from document labels, and the sentences that cause it.

Labels say only that a document offends, not where. Each word w has a rate u(w) >= 0, a sentence offends
with probability 1 - exp(-sum of its rates), and a document offends unless none of its sentences does (a
noisy-or), with a constant leak for labels that no word explains. Rates are fitted to the document labels,
and the same rates then point out the offending sentences.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.tables import map_batches, read_table

# Labelled documents used for fitting, the first by hash of their id; the driver holds only these.
MAX_TRAINING_DOCUMENTS = 8000
# Words in fewer training documents than this get no rate.
MIN_DOCUMENTS = 5
# Words get a rate only if their share of the offending documents is more than this many times that of the clean ones.
MIN_RATIO = 2.0
# Pull of the rates towards zero, in sentences without the offence.
PULL = 2.0
# Rates below this are dropped, so that long clean documents don't add up to an offence.
MIN_RATE = 0.2
_ROUNDS = 200

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def fit_rates(texts: list[str], labels: np.ndarray) -> tuple[dict[str, float], float]:
    """Word rates and leak from texts and 0/1 labels. Repeated texts count once.

    Fitted by expectation-maximisation: a rate becomes the offences expected of its word, given the labels,
    per sentence that holds it, which never lowers the likelihood. Without both labels
    there are no rates, and the leak is the share of label 1.
    """
    unique = {}
    for text, label in zip(texts, labels.tolist(), strict=True):
        unique.setdefault(text, label)
    y = np.array([*unique.values()], bool)
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.001
    if y.all() or not y.any():
        return {}, -np.log1p(-share)
    words, docs, first, names = [], [], [], {}
    for i, text in enumerate(unique):
        seen = set()
        for sentence in _SENTENCE_END.split(text.lower()):
            found = set(_WORD.findall(sentence))
            words += [names.setdefault(w, len(names)) for w in found]
            docs += [i] * len(found)
            first += [w not in seen for w in found]
            seen |= found
    w, d, first = np.array(words, int), np.array(docs, int), np.array(first, bool)
    # A word that offends is commoner among offending documents than among clean ones, so the others can be left out.
    n, n_bad = np.bincount(w[first], minlength=len(names)), np.bincount(w[first], y[d[first]], minlength=len(names))
    usable = (n >= MIN_DOCUMENTS) & (n_bad * (~y).sum() > MIN_RATIO * (n - n_bad) * y.sum())
    keep = usable[w]
    w, d = w[keep], d[keep]
    # Scores add a word's rate for each sentence that holds it, and so does the fit.
    n = np.bincount(w, minlength=len(names))
    rate, leak = np.where(usable, 0.5, 0.0), share
    for _ in range(_ROUNDS):
        total = leak + np.bincount(d, rate[w], minlength=len(y))
        expected = np.where(y, -1 / np.expm1(-np.maximum(total, 1e-9)), 0)
        rate *= np.bincount(w, expected[d], minlength=len(names)) / (n + PULL)
        leak *= expected.sum() / len(y)
    return {name: float(rate[i]) for name, i in names.items() if rate[i] >= MIN_RATE}, float(leak)


def _sentence_rates(text: str, rates: dict[str, float]) -> list[tuple[str, float]]:
    """The sentences with a rated word, and the sum of their distinct words' rates."""
    out = []
    for sentence in _SENTENCE_END.split(text):
        found = rates.keys() & _WORD.findall(sentence.lower())
        if found:
            out.append((sentence, sum(rates[w] for w in found)))
    return out


def score_documents(docs: DataFrame, rates: dict[str, float], leak: float) -> DataFrame:
    """Per row: doc_id, score, and offending_sentences (sentence, probability) with probability >= 0.5.

    A NULL or empty text gets the leak alone. Only the text enters the score.
    """
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("probability", pa.float64())]))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, offending = [], []
        for text in batch.column("text").fill_null("").to_pylist():
            # Most documents hold no rated word, and their sentences need not be told apart.
            rated = _sentence_rates(text, rates) if rates.keys() & _WORD.findall(text.lower()) else []
            scores.append(-np.expm1(-leak - sum(rate for _, rate in rated)))
            found = [(sentence, float(-np.expm1(-rate))) for sentence, rate in rated]
            offending.append([{"sentence": s.strip(), "probability": p} for s, p in found if p >= 0.5])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(offending, kind)],
            ["doc_id", "score", "offending_sentences"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double, "
                       "offending_sentences array<struct<sentence: string, probability: double>>")


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``limit`` labelled texts, spread over the ids by hash. Rows without text or label are left out."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").limit(2 * limit)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    sample = training_sample(docs, labels).toPandas()
    rates, leak = fit_rates(sample["text"].tolist(), sample["toxic"].to_numpy())
    scored = score_documents(docs, rates, leak)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending_sentences")
