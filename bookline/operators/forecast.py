"""Whether the mid price will next rise or fall, learned from earlier factor samples.

A logistic regression reads two values that are known at a sample: the imbalance of the book, and whether the mid
price rose or fell since the instrument's previous sample. Both lie between -1 and 1, so an odd price can't throw a
forecast far off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT
from bookline.operators.asof import latest_at
from bookline.operators.factors import factor_rows
from bookline.operators.throttle import DEFAULT_INTERVAL_US, throttle
from bookline.session import materialize

FEATURES = ("imbalance_5", "last_move")
# Weight of the assumption that the features tell nothing, in samples; it decides when few moves are known.
PRIOR_SAMPLES = 10
_CELL = 1 << 16
_DAY_US = 86_400_000_000


def _before(rows: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """``rows`` with the instrument's last event of a smaller msg_id."""
    return latest_at(rows.withColumn("at", F.col("msg_id") - 1), events.withColumn("at", F.col("msg_id")), "at", _CELL, name)


def _after(rows: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """``rows`` with the instrument's first event of a greater msg_id: the last one, counted backwards."""
    return latest_at(rows.withColumn("at", -F.col("msg_id") - 1), events.withColumn("at", -F.col("msg_id")), "at", _CELL, name)


def resolved_samples(quotes: DataFrame, interval_us: int = DEFAULT_INTERVAL_US) -> DataFrame:
    """The factor samples with ``up``, whether the next different mid price of a two-sided book is higher, and
    ``resolved_us``, when it was received. Samples after the last move are left out.

    ``quotes`` are those after every message. last_move is 1, 0 or -1: how the mid price changed since the
    instrument's previous sample, 0 for the first.
    """
    mids = quotes.where("best_bid is not null and best_ask is not null").withColumn(
        "mid_price", (F.col("best_bid") + F.col("best_ask")) / 2)
    narrow = mids.select(*INSTRUMENT, "msg_id", "receipt_us", "mid_price")
    # The first different price after a sample is the first one that differs from the price just before it.
    moves = _before(narrow, narrow, "previous").where("mid_price <> previous.mid_price").select(narrow.columns)
    sampled = materialize(factor_rows(throttle(mids.drop("mid_price"), interval_us)).select(
        "msg_id", *INSTRUMENT, "receipt_ts", "mid_price", "imbalance_5"), "samples")
    known = _before(sampled, sampled.select(*INSTRUMENT, "msg_id", "mid_price"), "previous").withColumn(
        "last_move", F.coalesce(F.signum(F.col("mid_price") - F.col("previous.mid_price")), F.lit(0.0)))
    return _after(known.drop("previous", "at"), moves, "move").where("move is not null").select(
        *sampled.columns, "last_move", (F.col("move.mid_price") > F.col("mid_price")).alias("up"),
        F.col("move.receipt_us").alias("resolved_us"))


def fit_rise(train: DataFrame) -> Column | None:
    """The probability of a rise as an expression over FEATURES, or None unless ``train`` has both rises and falls."""
    rises, total = train.agg(F.count_if("up"), F.count(F.lit(1))).first()
    if rises in (0, total):
        return None
    rows = train.select(F.col("up").cast("double").alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"))
    model = LogisticRegression(regParam=PRIOR_SAMPLES / total, standardization=False).fit(rows)
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        odds += F.lit(weight) * F.col(name)
    return 1 / (1 + F.exp(-odds))


def mid_move_forecast(quotes: DataFrame, split: dt.datetime | None = None) -> DataFrame:
    """Samples with the probability that the next move of the mid price is a rise, learned from those resolved before
    ``split``: by default the start of the UTC day of the latest receipt.

    phase is train for the samples learned from and test for those received at or after the split; a sample that
    was open at the split is left out. p_up is NULL if there are not both rises and falls to learn from.
    """
    if split is None:
        latest = F.floor(F.max("receipt_us") / F.lit(_DAY_US)) * _DAY_US
        split_us = quotes.agg(latest.cast("long")).first()[0] or 0
    else:
        split_us = quotes.sparkSession.range(1).select(F.unix_micros(F.lit(split))).first()[0]
    phase = F.when(F.col("resolved_us") < split_us, "train").when(F.unix_micros("receipt_ts") >= split_us, "test")
    rows = materialize(resolved_samples(quotes).withColumn("phase", phase).where("phase is not null"), "resolved")
    p_up = fit_rise(rows.where("phase = 'train'"))
    return rows.select("msg_id", *INSTRUMENT, "receipt_ts", "phase", "up",
                       (F.lit(None).cast("double") if p_up is None else p_up).alias("p_up"))
