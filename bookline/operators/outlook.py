"""What the mid price did after a sample or a trade: how well the book's imbalance foretells it, and what takers paid.

Both reports look forward by receipt time in one table of quotes, the best prices after every L2 message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, broadcast_if_small, instrument_join
from bookline.operators import book as B
from bookline.operators.asof import latest_at
from bookline.operators.factors import factor_rows
from bookline.operators.throttle import DEFAULT_INTERVAL_US, throttle
from bookline.session import materialize

# Seconds after a sample at which its forecast is judged.
HORIZONS = (1, 10, 60)
# Seconds after a trade at which its price impact is measured.
DEFAULT_IMPACT_SECONDS = 60
# Cells of the search by receipt time (one minute) and by msg_id.
_TIME_CELL = 60_000_000
_ID_CELL = 1 << 16


def _mid(quote: str = "") -> Column:
    return (F.col(f"{quote}best_bid") + F.col(f"{quote}best_ask")) / 2


def quotes_after_every_message(msgs: DataFrame, chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Best prices and volumes after every L2 message, written once; NULL is the best price of an empty side."""
    return materialize(B.quotes_per_message(msgs, chunk_messages=chunk_messages, one_sided=True), "quotes")


def with_later_mid(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """``rows`` (exchange, symbol, receipt_us, target_us and more) with ``later_mid``: the mid price after the
    instrument's last L2 message, by msg_id, received by target_us.

    Rows are left out if that book has an empty side, or if no L2 message of the instrument was received at or after
    target_us, since nothing then shows that the book still stood.
    """
    ends = quotes.groupBy(*INSTRUMENT).agg(F.max("receipt_us").alias("last_receipt_us"))
    within = instrument_join(rows, broadcast_if_small(ends)).where("target_us <= last_receipt_us").drop("last_receipt_us")
    events = quotes.select(*INSTRUMENT, F.col("receipt_us").alias("target_us"), "msg_id", "best_bid", "best_ask")
    found = latest_at(within, events, "target_us", _TIME_CELL, "later", newest=True)
    return found.withColumn("later_mid", _mid("later.")).drop("later").where("later_mid is not null")


def signal_report(quotes: DataFrame, horizons: tuple[int, ...] = HORIZONS, interval_us: int = DEFAULT_INTERVAL_US) -> DataFrame:
    """How the imbalance at the factor samples relates to the change of the mid price, per instrument and horizon.

    ``quotes`` are those after every message. correlation is NULL where the imbalance or the change takes one value
    only. hit_rate is the share of samples with equal signs among those where neither is 0, NULL without any.
    """
    two_sided = quotes.where("best_bid is not null and best_ask is not null")
    samples = factor_rows(throttle(two_sided, interval_us)).select(
        *INSTRUMENT, F.unix_micros("receipt_ts").alias("receipt_us"), "mid_price", "imbalance_5",
        F.explode(F.array(*map(F.lit, horizons))).alias("horizon_s"))
    later = with_later_mid(samples.withColumn("target_us", F.col("receipt_us") + F.col("horizon_s").cast("long") * 1_000_000), quotes)
    moves = later.withColumn("change", F.col("later_mid") - F.col("mid_price"))
    varied = (F.min("imbalance_5") < F.max("imbalance_5")) & (F.min("change") < F.max("change"))
    correlation = F.try_divide(F.covar_pop("imbalance_5", "change"), F.stddev_pop("imbalance_5") * F.stddev_pop("change"))
    signs = F.signum("imbalance_5") * F.signum("change")
    return moves.groupBy(*INSTRUMENT, "horizon_s").agg(
        F.count(F.lit(1)).alias("samples"), F.when(varied, correlation).alias("correlation"),
        F.avg(F.when(signs != 0, (signs > 0).cast("double"))).alias("hit_rate"))


def tick_features(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Each trade with the mid price and spread of the book that it met, and its distance from the mid price.

    ``trades`` are rows of the trades table with msg_id, and ``book`` has best_bid and best_ask for each msg_id. All
    trades stay; what depends on a missing price is NULL.
    """
    joined = instrument_join(trades.select("msg_id", *INSTRUMENT, "side", "price", "amount"),
                             book.select("msg_id", *INSTRUMENT, "best_bid", "best_ask"), "left", extra=["msg_id"])
    priced = joined.withColumn("mid_price", _mid())
    return priced.select("msg_id", *INSTRUMENT, "side", "price", "amount", "best_bid", "best_ask", "mid_price",
                         (F.col("best_ask") - F.col("best_bid")).alias("spread"),
                         (F.col("price") - F.col("mid_price")).alias("mid_distance"))


def cost_report(trades: DataFrame, quotes: DataFrame, horizon_s: float = DEFAULT_IMPACT_SECONDS) -> DataFrame:
    """Per instrument, what takers paid against the mid price: the effective spread, the part that liquidity providers
    kept after ``horizon_s`` (realized spread) and the rest (price impact), weighted by amount.

    Counts trades with a side, an amount above 0 and a price, that met a two-sided book.
    """
    usable = trades.where(F.col("side").isin("buy", "sell") & (F.col("amount") > 0) & F.col("price").isNotNull()).select(
        *INSTRUMENT, "msg_id", "side", "price", "amount", F.unix_micros("receipt_ts").alias("receipt_us"))
    met = latest_at(usable, quotes.select(*INSTRUMENT, "msg_id", "best_bid", "best_ask"), "msg_id", _ID_CELL, "book")
    priced = met.withColumn("mid_price", _mid("book.")).drop("book").where("mid_price is not null")
    later = with_later_mid(priced.withColumn("target_us", F.col("receipt_us") + F.lit(round(horizon_s * 1_000_000))), quotes)
    sign = F.when(F.col("side") == "buy", 2.0).otherwise(-2.0)

    def mean(value: Column) -> Column:
        return F.sum(sign * value * F.col("amount")) / F.sum("amount")

    return later.groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("volume"),
        mean(F.col("price") - F.col("mid_price")).alias("effective_spread"),
        mean(F.col("price") - F.col("later_mid")).alias("realized_spread"),
        mean(F.col("later_mid") - F.col("mid_price")).alias("price_impact"))
