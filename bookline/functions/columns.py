"""Time, text and key expressions.

All are JVM-side built-ins so they stay inside whole-stage code generation. None depends on the
session time zone: instants are built from epoch microseconds and days from whole UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns naming an instrument: exchange lower-cased, and symbol (NULL is a value of its own).
INSTRUMENT = ["exchange", "symbol"]

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_MICROS_PER_DAY = 86_400_000_000


def epoch_to_micros(seconds: Column | str) -> Column:
    """Epoch seconds (double) to epoch microseconds, rounding the fraction half to even.

    This is how a UTC datetime is built from a float timestamp: whole seconds stay exact and only
    the fraction is rounded to the microsecond. Multiplying the whole value by 1e6 first loses the
    last digit on current epochs.
    """
    x = F.col(seconds) if isinstance(seconds, str) else seconds
    whole = F.floor(x)
    frac = F.bround((x - whole) * F.lit(1_000_000.0)).cast("long")
    return whole.cast("long") * F.lit(1_000_000) + frac


def epoch_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds (double) to a UTC timestamp rounded to the nearest microsecond."""
    return F.timestamp_micros(epoch_to_micros(seconds))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def ms_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero; NULL if either is."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    # Casting the quotient truncates toward zero; doubles hold differences below 285 years exactly.
    return ((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1000)).cast("long")


def lower_exchange(col: Column | str = "exchange") -> Column:
    """Exchange lower-cased with nothing else changed (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def parse_double(col: Column | str) -> Column:
    """Decimal text to double; any other text gives NULL, also such as the cast would read (12d, NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def instrument_join(left: DataFrame, right: DataFrame, how: str = "inner",
                    extra: list[str] | None = None) -> DataFrame:
    """Join on the instrument columns (plus ``extra``) treating NULL symbols as equal.

    The key columns appear once in the result, taken from whichever side has them.
    """
    keys = INSTRUMENT + list(extra or [])
    # Every right column gets a fresh name, so inputs that share lineage never collide.
    r = right.select([F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    others_l = [c for c in left.columns if c not in keys]
    others_r = [c for c in right.columns if c not in keys]
    if how in ("inner", "left", "left_outer", "leftouter"):
        key_cols = [F.col(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys]
    return joined.select(key_cols + [F.col(c) for c in others_l]
                         + [F.col(f"__r_{c}").alias(c) for c in others_r])
