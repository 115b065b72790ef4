"""Versions of invoices, and fields declared after ingestion has begun. All lines are made up unless read from the tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.added_fields import LINE, declare, parse_keeping_lines
from rillet.operators.invoices import invoice_versions, parse_json_lines
from rillet.plans import invoices
from rillet.schemas import INVOICE_FIELDS, INVOICE_SCHEMA

from tests.conftest import as_bag, assert_same_rows, tables

T0 = dt.datetime(2026, 3, 2)


def versions(rows):
    """(number, content, version, from, to) of (number, content, time, place) rows, one invoice after another."""
    out = []
    for number, lines in groupby(sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], *r[2:])), key=lambda r: r[0]):
        kept = []
        for line in lines:
            if not kept or kept[-1][1] != line[1]:
                kept.append(line)
        ends = [k[2] for k in kept[1:]] + [None]
        out += [(number, k[1], i + 1, k[2], end) for i, (k, end) in enumerate(zip(kept, ends))]
    return as_bag(out)


def test_each_change_starts_a_version(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "A", "b", None]), rnd.choice([None, "S1", "S2"]), T0 + dt.timedelta(minutes=20 * rnd.randrange(30)), i)
            for i in range(200)]
    df = spark.createDataFrame(rows, "InvoiceNumber string, StoreID string, at timestamp, place int")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in INVOICE_SCHEMA if f.name not in ("InvoiceNumber", "StoreID")]
    found = invoice_versions(df.select("InvoiceNumber", "StoreID", *others, F.struct("at", "place").alias("o")), "o", "at")
    assert as_bag(found.select("InvoiceNumber", "StoreID", "version", "valid_from", "valid_to").collect()) == versions(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_both_channels(spark, scale):
    rows = []
    for place, (table, line_id) in enumerate((("invoice_feed", "feed_id"), ("fallback_feed", "line_id"))):
        lines = spark.read.parquet(f"{tables(scale)}/{table}.parquet")
        rows += [(r.InvoiceNumber, repr(r[2:]), r.landed_at, place, r[1]) for r in parse_json_lines(lines, keep=["landed_at", line_id]).collect()]
    found = invoices.invoice_history(spark, tables(scale)).collect()
    assert as_bag((r.InvoiceNumber, repr(tuple(r)[:17]), r.version, r.valid_from, r.valid_to) for r in found) == versions(rows)


LINES = [
    {"InvoiceNumber": "a", "Channel": "web", "LoyaltyPoints": 5}, {"InvoiceNumber": "b", "Channel": 1.50, "LoyaltyPoints": "many"},
    {"InvoiceNumber": "c"}, {"InvoiceNumber": "d", "channel": "other case", "NumberOfItems": "three"},
    {"InvoiceNumber": "e", "DeliveryAddress": {"City": "X", "Door": 4}}, {"InvoiceNumber": "f", "Channel": {"x": [1]}, "Note": None},
    {"InvoiceNumber": "g", "InvoiceLineItems": [None, {"ItemCode": "I1", "Tags": ["t"]}, {"ItemCode": "I2"}]},
]
BROKEN = ['{"InvoiceNumber":"h","Channel":"cut', "", "  ", '{"Channel":"x"},{"Channel":"y"}', "[]", '{"Channel":"x","Channel":"last"}']


def wider_schema():
    address = T.StructType([*INVOICE_SCHEMA["DeliveryAddress"].dataType.fields, T.StructField("Door", T.IntegerType())])
    item = T.StructType([*INVOICE_SCHEMA["InvoiceLineItems"].dataType.elementType.fields, T.StructField("Tags", T.ArrayType(T.StringType()))])
    nested = {"DeliveryAddress": address, "InvoiceLineItems": T.ArrayType(item)}
    known = T.StructType([T.StructField(f.name, nested.get(f.name, f.dataType)) for f in INVOICE_SCHEMA])
    return declare(known, T.StructField("LoyaltyPoints", T.LongType()), T.StructField("Channel", T.StringType()))


def test_fields_declared_later_read_as_if_known_from_the_start(spark, workdir):
    landing, bronze = Path(workdir, "landing"), f"{workdir}/bronze"
    landing.mkdir()
    texts = [json.dumps(line) for line in LINES] + BROKEN
    wider = wider_schema()
    for wave, schema in enumerate((INVOICE_SCHEMA, wider)):
        (landing / f"{wave}.json").write_text("\n".join(texts))
        invoices.open_bronze_job(spark, str(landing), bronze, f"{workdir}/checkpoint", schema, mode="drain").awaitTermination()
    known = parse_json_lines(spark.createDataFrame([(t,) for t in texts * 2], "line string"), schema=wider)
    found = invoices.read_open_bronze(spark, bronze, wider)
    assert found.schema.names == [*INVOICE_FIELDS, "LoyaltyPoints", "Channel"]
    assert_same_rows(found.collect(), known.collect())


def test_only_lines_with_undeclared_fields_are_kept(spark):
    df = spark.createDataFrame([(json.dumps(line),) for line in LINES], "line string")
    kept = {r.InvoiceNumber for r in parse_keeping_lines(df, "line", INVOICE_SCHEMA).where(f"{LINE} IS NOT NULL").collect()}
    assert kept == set("abdefg")
    assert {r.InvoiceNumber for r in parse_keeping_lines(df, "line", wider_schema()).where(f"{LINE} IS NOT NULL").collect()} == set("df")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fields_of_landed_lines_can_be_declared_later(spark, workdir, scale):
    lines = spark.read.parquet(f"{tables(scale)}/invoice_feed.parquet").select("line")
    added = declare(INVOICE_SCHEMA, T.StructField("LoyaltyPoints", T.LongType()), T.StructField("Channel", T.StringType()))
    parse_keeping_lines(lines, "line", INVOICE_SCHEMA).write.parquet(f"{workdir}/bronze")
    found = invoices.read_open_bronze(spark, f"{workdir}/bronze", added)
    assert found.where("Channel IS NOT NULL OR LoyaltyPoints IS NOT NULL").count() > 0
    assert_same_rows(found.collect(), parse_json_lines(lines, schema=added).collect())


def test_a_name_is_declared_once():
    with pytest.raises(ValueError):
        declare(INVOICE_SCHEMA, T.StructField("storeid", T.StringType()))
