"""Column expressions shared by the operators; all are built-in Spark functions."""

from bookline.functions.columns import (
    INSTRUMENT,
    epoch_to_ts,
    epoch_to_micros,
    instrument_join,
    lower_exchange,
    ms_between,
    parse_double,
    utc_date,
)
from bookline.functions.sizing import broadcast_if_small

__all__ = [
    "broadcast_if_small",
    "INSTRUMENT",
    "epoch_to_ts",
    "epoch_to_micros",
    "instrument_join",
    "lower_exchange",
    "ms_between",
    "parse_double",
    "utc_date",
]
