"""Publishing rules: route validation, topic names, the ingest stamp and the JSON encoding.

A route is an (exchange, kind) pair checked against the allow-lists, exchange first. The topic of
a valid route is ``crypto.{exchange}.{kind}``; the message key is the symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookline import schemas
from bookline.functions import lower_exchange
from bookline.sources.feed import dedup_messages

# JSON text options: nulls written out, UTC times with microseconds and an offset.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
# Reading keeps Spark's default time parsing, which accepts times with or without a fraction.
JSON_READ_OPTIONS = {"timeZone": "UTC"}


def route_reason(exchange: Column, kind: Column) -> Column:
    """NULL for a valid route, else 'exchange' or 'kind' (exchange checked first, exact match)."""
    ex_ok = exchange.isin(*schemas.EXCHANGES) & exchange.isNotNull()
    kind_ok = kind.isin(*schemas.KINDS) & kind.isNotNull()
    return (F.when(~F.coalesce(ex_ok, F.lit(False)), F.lit("exchange"))
            .when(~F.coalesce(kind_ok, F.lit(False)), F.lit("kind")))


def route_validate(feed: DataFrame, mode: str = "fail") -> DataFrame:
    """One row per msg_id: lower-cased exchange, kind (the channel), valid, reason.

    ``mode='fail'`` (the default) stops the job at the first invalid route it meets; ``'reject'``
    returns every verdict so the caller can divert the invalid rows.
    """
    if mode not in ("fail", "reject"):
        raise ValueError("mode must be 'fail' or 'reject'")
    rows = feed.select("msg_id", lower_exchange("exchange").alias("exchange"),
                       F.col("channel").alias("kind"))
    rows = dedup_messages(rows)
    if mode == "fail":
        rows = enforce_routes(rows)
    reason = route_reason(F.col("exchange"), F.col("kind"))
    return rows.select("msg_id", "exchange", "kind", reason.isNull().alias("valid"),
                       reason.alias("reason"))


def enforce_routes(rows: DataFrame, exchange: str = "exchange", kind: str | Column = "kind") -> DataFrame:
    """Fail the job on the first row with an invalid route; otherwise pass rows through."""
    k = F.col(kind) if isinstance(kind, str) else kind
    reason = route_reason(F.col(exchange), k)
    message = F.concat(F.lit("invalid route ("), reason, F.lit("): exchange="),
                       F.coalesce(F.col(exchange), F.lit("NULL")), F.lit(" kind="),
                       F.coalesce(k, F.lit("NULL")))
    guard = F.when(reason.isNotNull(), F.raise_error(message))
    return rows.filter(guard.isNull())


def split_routes(rows: DataFrame, kind: str, exchange: str = "exchange") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``) for rows of one kind."""
    reason = route_reason(F.col(exchange), F.lit(kind))
    tagged = rows.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(
        F.col("reason").isNotNull())


def topic(exchange: Column, kind: Column) -> Column:
    return F.concat(F.lit("crypto."), exchange, F.lit("."), kind)


def topic_route(feed: DataFrame, sampled: DataFrame) -> DataFrame:
    """Bus topic and key of every valid message, plus a factors topic for each sampled message.

    ``sampled`` holds the msg_ids (with exchange and symbol) at which factors are published.
    """
    rows = dedup_messages(feed.select("msg_id", lower_exchange("exchange").alias("exchange"),
                                      F.col("channel").alias("kind"), "symbol"))
    base = rows.filter(route_reason(F.col("exchange"), F.col("kind")).isNull()).select(
        "msg_id", topic(F.col("exchange"), F.col("kind")).alias("topic"), F.col("symbol").alias("key"))
    factors = sampled.filter(route_reason(F.col("exchange"), F.lit("factors")).isNull()).select(
        "msg_id", topic(F.col("exchange"), F.lit("factors")).alias("topic"),
        F.col("symbol").alias("key"))
    return base.unionByName(factors)


def job_instant() -> dt.datetime:
    """The current UTC instant, taken once on the driver so every row of a run agrees."""
    return dt.datetime.now(dt.timezone.utc)


def ingest_stamp(rows: DataFrame, ingest_ts: dt.datetime | None = None) -> DataFrame:
    """Adds ``ingest_ts``: one instant for the whole run (default: now)."""
    when = ingest_ts or job_instant()
    return rows.withColumn("ingest_ts", F.lit(when).cast(T.TimestampType()))


def json_value(columns: list[str]) -> Column:
    """A JSON object with one member per column, nulls explicit, times as ISO-8601 UTC."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_WRITE_OPTIONS)


def json_encode(rows: DataFrame, key: str = "msg_id") -> DataFrame:
    """(key, value): every other column encoded as one JSON object per row."""
    cols = [c for c in rows.columns if c != key]
    return rows.select(key, json_value(cols).alias("value"))


def json_decode(text: DataFrame, schema: T.StructType, value: str = "value",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Read JSON text by ``schema``: unknown members dropped, absent or mistyped members NULL.

    Only values that are JSON objects are parsed; the rest give no row (see ``json_is_object``).
    """
    return with_members(text.filter(json_is_object(F.col(value))), schema, value).select(*keep, "j.*")


def with_members(rows: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Add ``j``, the members of the JSON object in ``value`` by ``schema``; all NULL if it is no object."""
    read = rows.select("*", F.from_json(F.col(value), schema, JSON_READ_OPTIONS).alias("j"),
                       F.try_parse_json(F.col(value)).alias("members"))
    return read.select(*rows.columns, F.struct(*(_typed_member(f).alias(f.name) for f in schema.fields)).alias("j"))


def _typed_member(field: T.StructField) -> Column:
    """A member read as its column's type; text and times have to be JSON strings, all else must not be.

    Reading alone would turn a number into text or a time, and the text NaN into a number.
    """
    kind = F.schema_of_variant(F.try_variant_get("members", f"$.{field.name}", "variant"))
    is_text = isinstance(field.dataType, (T.StringType, T.TimestampType))
    return F.when((kind == "STRING") == F.lit(is_text), F.col("j")[field.name])


def json_is_object(value: Column) -> Column:
    """True when the whole text is one valid JSON object; NULL, cut-short and other text is not.

    The JSON functions stop reading after the first value. Inside a list and inside an object, text
    after it breaks one or the other.
    """
    return (F.json_object_keys(value).isNotNull()
            & F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNotNull())
