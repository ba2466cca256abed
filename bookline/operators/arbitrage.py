"""Periods in which a symbol could be bought on one exchange and sold higher on another.

A quote is an interval of time: from its message until the next one of its instrument, or until it is too old. The
intervals of all exchanges are cut at fixed times, and each symbol is swept once per cut stretch, so a busy symbol is
spread over many tasks. Periods that reach a cut are joined with their continuation afterwards.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline import schemas
from bookline.functions import INSTRUMENT
from bookline.operators.stalls import previous_in_stream

# Seconds for which a quote holds at most.
DEFAULT_MAX_AGE = 5
# Width of the stretches, in microseconds.
DEFAULT_STRETCH = 60_000_000

_PAIR = ["symbol", "buy_exchange", "sell_exchange"]


def quote_intervals(quotes: DataFrame, max_age_s: float = DEFAULT_MAX_AGE) -> DataFrame:
    """exchange, symbol, from_us, to_us, bid and ask of every quote that holds for some time; to_us is exclusive.

    ``quotes`` are the best prices after every L2 message.
    """
    carried = ["receipt_us", "best_bid", "best_ask"]
    paired = previous_in_stream(quotes.select(*INSTRUMENT, "msg_id", *carried), INSTRUMENT, "msg_id", carried)
    ended = paired.where("prev_receipt_us is not null").select(
        *INSTRUMENT, *[F.col(f"prev_{c}").alias(c) for c in carried], F.col("receipt_us").alias("next_us"))
    last = quotes.groupBy(*INSTRUMENT).agg(F.max_by(F.struct(*carried), "msg_id").alias("q")).select(
        *INSTRUMENT, "q.*", F.lit(None).cast("long").alias("next_us"))
    oldest = F.col("receipt_us") + F.lit(round(max_age_s * 1_000_000))
    return ended.unionByName(last).select(
        *INSTRUMENT, F.col("receipt_us").alias("from_us"), F.least("next_us", oldest).alias("to_us"),
        F.col("best_bid").alias("bid"), F.col("best_ask").alias("ask")).where("from_us < to_us")


def _edges(intervals: DataFrame, exchanges: tuple[str, ...], stretch: int) -> DataFrame:
    """Every stretch of time with a gain between two exchanges, as far as both quotes stay the same."""
    cells = F.sequence(F.floor(F.col("from_us") / stretch), F.floor((F.col("to_us") - 1) / stretch))
    cut = intervals.select("*", F.explode(cells).alias("cell")).withColumn("cell_us", F.col("cell") * stretch)
    cut = cut.withColumn("from_us", F.greatest("from_us", "cell_us")).withColumn(
        "to_us", F.least("to_us", F.col("cell_us") + stretch))
    # A quote starts at from_us and is gone at to_us, unless the instrument's next one starts there.
    start = F.struct(F.col("from_us").alias("at_us"), F.lit(True).alias("holds"), "bid", "ask")
    end = F.struct(F.col("to_us").alias("at_us"), F.lit(False).alias("holds"), F.lit(None).cast("double").alias("bid"),
                   F.lit(None).cast("double").alias("ask"))
    changes = cut.select("exchange", "symbol", "cell_us", F.explode(F.array(start, end)).alias("c")).select(
        "exchange", "symbol", "cell_us", "c.*").where(F.col("at_us") < F.col("cell_us") + stretch)
    at = [F.max_by(F.when(F.col("exchange") == e, F.struct("bid", "ask")),
                   F.when(F.col("exchange") == e, F.col("holds"))).alias(f"at_{i}") for i, e in enumerate(exchanges)]
    moments = changes.groupBy("symbol", "cell_us", "at_us").agg(*at)
    swept = Window.partitionBy("symbol", "cell_us").orderBy("at_us")
    state = moments.select(
        "symbol", "cell_us", "at_us", F.coalesce(F.lead("at_us").over(swept), F.col("cell_us") + stretch).alias("to_us"),
        *[F.last(f"at_{i}", ignorenulls=True).over(swept).alias(f"q_{i}") for i in range(len(exchanges))])
    pairs = [F.struct(F.lit(exchanges[b]).alias("buy_exchange"), F.lit(exchanges[s]).alias("sell_exchange"),
                      (F.col(f"q_{s}.bid") - F.col(f"q_{b}.ask")).alias("edge"),
                      (F.col(f"q_{s}.bid") > F.col(f"q_{b}.ask")).alias("gain"))
             for b, s in permutations(range(len(exchanges)), 2)]
    return state.select("symbol", "cell_us", "at_us", "to_us", F.explode(F.array(*pairs)).alias("p")).where("p.gain").select(
        "symbol", "p.buy_exchange", "p.sell_exchange", "cell_us", F.col("at_us").alias("from_us"), "to_us", F.col("p.edge").alias("max_edge"))


def _join_touching(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods of equal ``keys`` joined where one starts at the end of another; they don't overlap."""
    order = Window.partitionBy(*keys).orderBy("from_us")
    new = F.coalesce((F.col("from_us") != F.lag("to_us").over(order)).cast("int"), F.lit(1))
    run = periods.withColumn("new", new).withColumn("run", F.sum("new").over(order))
    return run.groupBy(*keys, "run").agg(F.min("from_us").alias("from_us"), F.max("to_us").alias("to_us"),
                                         F.max("max_edge").alias("max_edge")).drop("run")


def arbitrage_periods(quotes: DataFrame, max_age_s: float = DEFAULT_MAX_AGE, exchanges: tuple[str, ...] = schemas.EXCHANGES,
                      stretch: int = DEFAULT_STRETCH) -> DataFrame:
    """The longest unbroken periods in which sell_exchange's bid lies above buy_exchange's ask.

    ``quotes`` are the best prices after every L2 message. Other exchanges and rows without a symbol are left out, and
    an empty side offers nothing. max_edge is the greatest difference within the period.
    """
    known = quotes.where(F.col("exchange").isin(*exchanges) & F.col("symbol").isNotNull())
    parts = _join_touching(_edges(quote_intervals(known, max_age_s), exchanges, stretch), [*_PAIR, "cell_us"])
    # Only periods at a cut can go on: at most two for each stretch and pair.
    at_cut = (F.col("from_us") == F.col("cell_us")) | (F.col("to_us") == F.col("cell_us") + stretch)
    whole = parts.where(~at_cut).drop("cell_us").unionByName(_join_touching(parts.where(at_cut), _PAIR))
    return whole.select(*_PAIR, F.timestamp_micros("from_us").alias("start_ts"), F.timestamp_micros("to_us").alias("end_ts"), "max_edge")
