"""Results that must not depend on bursts in the feed, on session settings or on lenient parsing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bookline.functions import parse_double
from bookline.operators import book as B
from bookline.operators import normalize as N
from bookline.operators.routing import json_is_object


def test_burst_is_cut_into_bounded_chunks(spark):
    early = spark.range(1).select(F.lit(0).cast("long").alias("msg_id"))
    burst = spark.range(1_000_000, 1_020_000).select(F.col("id").alias("msg_id"))
    msgs = early.unionByName(burst).select("msg_id", F.lit("okx").alias("exchange"), F.lit("A-B").alias("symbol"))
    sizes = B.assign_chunks(msgs, 100).groupBy("chunk", "last_chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 200
    assert sum(r["count"] for r in sizes) == 20_001
    assert {r.chunk for r in sizes} == set(range(sizes[0].last_chunk + 1))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_snapshots_are_told_apart_in_both_ansi_modes(spark, small_feed, small_feed_pdf, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = N.l2_messages(small_feed).where("is_snapshot").count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    l2 = small_feed_pdf[small_feed_pdf.channel == "l2"].drop_duplicates("msg_id")
    assert found == sum(d is None or len(d) == 0 for d in l2.delta)


def test_only_decimal_text_is_a_number(spark):
    texts = [("12d", None), ("NaN", None), ("Infinity", None), ("", None), (None, None), ("1e3", 1000.0), ("-0.50", -0.5),
             (" 7 ", 7.0), (".5", 0.5), ("n/a", None)]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "i int, t string")
    assert [r.x for r in rows.orderBy("i").select(parse_double("t").alias("x")).collect()] == [x for _, x in texts]


def test_json_with_text_behind_it_is_no_object(spark):
    # Deliberately broken JSON, made up for this test.
    texts = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{"a":1} junk': False, '{"a":1}} {': False, '{"a":1},{"b":2}': False,
             '{"a":1}] [{"b":2}': False, '[1]': False, '{"a":': False, "": False, "5": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: bool(r.ok) for r in rows.select("t", json_is_object(F.col("t")).alias("ok")).collect()} == texts
