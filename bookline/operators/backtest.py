"""Point-in-time rows for backtests: what was known of an instrument's trades and ticker at each factor sample.

Only messages that arrived before a sample count, so nothing from the future enters. Samples, trades and tickers are
laid on one line per instrument, in msg_id order, and the line is cut into cells, so a busy instrument spreads over
tasks. What a cell takes from those around it is found in a table with one row for each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import INSTRUMENT, instrument_join

# Seconds after which a trade or ticker price is stale.
DEFAULT_MAX_AGE_SECONDS = 5
# msg_ids in a cell.
DEFAULT_CELL = 1 << 16


def _price(price: str) -> Column:
    """Event time, msg_id and price in one value whose largest is the latest; NULL if time or price is missing."""
    known = F.col(price).isNotNull() & F.col("event_ts").isNotNull()
    return F.when(known, F.struct("event_ts", "msg_id", F.col(price).alias("price")))


def _volume(side: str) -> Column:
    return F.when(F.col("side") == side, F.col("amount"))


def backtest_rows(samples: DataFrame, trades: DataFrame, tickers: DataFrame,
                  max_age_s: float = DEFAULT_MAX_AGE_SECONDS, cell: int = DEFAULT_CELL) -> DataFrame:
    """``samples`` (rows of the factors table with msg_id) with the latest trade and ticker price before each, and the
    volumes bought and sold since the instrument's previous sample.

    The latest price is that with the greatest event time, then msg_id. If it is more than ``max_age_s`` older than
    the sample's receipt, it and its time are NULL, as if there were none. Volumes count trades with side buy or sell;
    NULL amounts add nothing, and the first sample takes all trades before it.
    """
    kept = ["msg_id", "receipt_ts", "mid_price", "spread", "imbalance_5"]
    line = (samples.select(*INSTRUMENT, "msg_id", F.struct(*kept).alias("sample"))
            .unionByName(trades.select(*INSTRUMENT, "msg_id", _price("price").alias("trade"), _volume("buy").alias("buy"),
                                       _volume("sell").alias("sell")), allowMissingColumns=True)
            .unionByName(tickers.select(*INSTRUMENT, "msg_id", _price("last").alias("ticker")), allowMissingColumns=True)
            .withColumn("cell", F.floor(F.col("msg_id") / F.lit(cell))))

    # What lies ahead is read backwards: a frame that grows from the start is kept up row by row, while one that shrinks
    # is worked out anew for each row.
    inside = Window.partitionBy(*INSTRUMENT, "cell")
    so_far = inside.orderBy("msg_id").rowsBetween(Window.unboundedPreceding, 0)
    onward = inside.orderBy(F.desc("msg_id")).rowsBetween(Window.unboundedPreceding, 0)
    placed = line.select("*", F.max("trade").over(so_far).alias("last_trade"), F.max("ticker").over(so_far).alias("last_ticker"),
                         F.min("sample.msg_id").over(onward).alias("next_sample"))

    cells = line.groupBy(*INSTRUMENT, "cell").agg(
        F.max("trade").alias("trade"), F.max("ticker").alias("ticker"), F.min("sample.msg_id").alias("sample"))
    before, after = (Window.partitionBy(*INSTRUMENT).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.asc("cell"), F.desc("cell")))
    around = cells.select(*INSTRUMENT, "cell", F.max("trade").over(before).alias("trade_before"),
                          F.max("ticker").over(before).alias("ticker_before"), F.min("sample").over(after).alias("sample_after"))

    # All messages since the previous sample meet in the group of the next one, which has seen the latest of them.
    joined = instrument_join(placed, around, "left", extra=["cell"]).withColumn(
        "next_sample", F.coalesce("next_sample", "sample_after")).where("next_sample is not null")
    found = joined.groupBy(*INSTRUMENT, "next_sample").agg(
        F.max("sample").alias("sample"),
        F.max(F.greatest("last_trade", "trade_before")).alias("trade"),
        F.max(F.greatest("last_ticker", "ticker_before")).alias("ticker"),
        *[F.coalesce(F.sum(side), F.lit(0.0)).alias(f"{side}_volume") for side in ("buy", "sell")])

    def fresh(kind: str, field: str) -> Column:
        age = F.unix_micros("sample.receipt_ts") - F.unix_micros(f"{kind}.event_ts")
        return F.when(age <= round(max_age_s * 1_000_000), F.col(f"{kind}.{field}"))

    return found.select(
        "sample.msg_id", *INSTRUMENT, *[f"sample.{c}" for c in kept[1:]],
        fresh("trade", "price").alias("trade_price"), fresh("trade", "event_ts").alias("trade_ts"),
        fresh("ticker", "price").alias("ticker_last"), fresh("ticker", "event_ts").alias("ticker_ts"),
        "buy_volume", "sell_volume")
