"""What a market order would cost against the mid price, and how often the book could fill it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT
from bookline.operators import book as B
from bookline.operators import replay as R

# Order values in the symbol's quote currency.
ORDER_VALUES = (1_000, 10_000, 100_000)
_HOUR_US = 3_600_000_000
_SUMS = ("exchange string, symbol string, chunk long, interval_us long, side string, order_value long, samples long, "
         "filled long, cost double")


def order_costs(msgs: DataFrame, samples: DataFrame, order_values: tuple[int, ...] = ORDER_VALUES,
                chunk_messages: int = B.DEFAULT_CHUNK_MESSAGES) -> DataFrame:
    """Per instrument, hour of receipt, side and order value: samples, how many books could fill the order, and its mean
    cost in basis points, NULL if none could.

    ``samples`` (exchange, symbol, msg_id) are L2 messages that leave two-sided books. A 'buy' takes asks from the lowest
    up and a 'sell' bids from the highest down, the last level in part. Crossed books can make the cost negative. Costs
    are added up during the replay, so no book leaves its task.
    """
    values = tuple(sorted(set(order_values)))
    sums = B.at_probes(msgs, samples, lambda p, book: R.order_costs_at_probes(p, book, values, _HOUR_US), _SUMS, chunk_messages)
    return sums.groupBy(*INSTRUMENT, "interval_us", "side", "order_value").agg(
        F.sum("samples").alias("samples"), F.sum("filled").alias("filled"), F.sum("cost").alias("cost")).select(
        *INSTRUMENT, F.timestamp_micros("interval_us").alias("hour"), "side", "order_value", "samples", "filled",
        F.try_divide("cost", "filled").alias("cost_bps"))
