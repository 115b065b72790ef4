"""Properties: decoding undoes encoding; an upsert applied twice equals once; lines split
into bronze and quarantine lose none."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import invoices as I
from rillet.operators import messages as M
from rillet.plans.invoices import split_lines
from rillet.schemas import INVOICE_SCHEMA, LANDED_MESSAGE_SCHEMA

from tests.conftest import assert_same_rows

text = st.one_of(st.none(), st.text(max_size=6))
money = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32))
item = st.one_of(st.none(), st.tuples(text, text, money, st.one_of(st.none(), st.integers(-5, 5)), money))
address = st.one_of(st.none(), st.tuples(text, text, text, text, text))
invoice = st.tuples(text, st.one_of(st.none(), st.integers(0, 2**40)), st.sampled_from([None, "S1", "S2"]),
                    text, text, text, text, money, st.one_of(st.none(), st.integers(0, 9)), text, money, money,
                    money, money, text, address, st.one_of(st.none(), st.lists(item, max_size=3)))

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(invoice, min_size=1, max_size=25))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, INVOICE_SCHEMA)
    encoded = M.encode_messages(df, "StoreID").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(dt.datetime(2026, 3, 1)).cast("timestamp").alias("timestamp"))
    decoded = M.decode_messages(encoded).select("value.*")
    assert_same_rows(decoded.collect(), df.collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "S1", "S2"]), st.one_of(st.none(), invoice),
                          st.integers(0, 3)), min_size=1, max_size=20))
def test_upsert_twice_equals_once(spark, rows):
    base = dt.datetime(2026, 3, 1)
    msgs = [(k, v, "invoices", base + dt.timedelta(hours=h)) for k, v, h in rows]
    batch = spark.createDataFrame(msgs, LANDED_MESSAGE_SCHEMA)
    keyed = batch.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    empty = spark.createDataFrame([], LANDED_MESSAGE_SCHEMA)
    once = M.merge_messages(empty, keyed).checkpoint()
    twice = M.merge_messages(once, keyed)
    assert_same_rows(twice.collect(), once.collect())


def test_split_lines_loses_none(spark, workdir):
    # Made-up landed lines: good, malformed, mistyped and blank.
    lines = spark.createDataFrame(
        [(1, "f", 1, '{"InvoiceNumber":"1"}'), (2, "f", 2, '{"InvoiceNumber":'),
         (3, "f", 3, '{"NumberOfItems":"three"}'), (4, "f", 4, "  ")],
        "feed_id bigint, file_name string, line_no int, line string")
    for _ in range(2):
        split_lines(lines, f"{workdir}/bronze", f"{workdir}/quarantine")
    good = spark.read.parquet(f"{workdir}/bronze").collect()
    bad = {r.feed_id: r.reason for r in spark.read.parquet(f"{workdir}/quarantine").collect()}
    assert [r.InvoiceNumber for r in good] == ["1"]
    assert bad == {2: "malformed", 3: "type_mismatch"}
    assert len(I.parse_json_lines(lines).collect()) == 3
