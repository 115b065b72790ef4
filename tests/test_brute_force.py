"""The distributed jobs against plain-Python statements of their rules, on whole small tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.plans import invoices, messages
from rillet.sources.tables import read_table

from tests import brute
from tests.conftest import assert_same_rows, tables

SCALES = ["sf0.001", "odd"]


def _invoice_records(spark, folder):
    rows = read_table(spark, folder, "topic_messages").where(F.col("topic") == "invoices").collect()
    return rows


def _to_python(row_value):
    if row_value is None:
        return None
    if hasattr(row_value, "asDict"):
        return tuple(_to_python(v) for v in row_value)
    if isinstance(row_value, list):
        return tuple(_to_python(v) for v in row_value)
    return row_value


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_json_scan_follows_parsing_rules(spark, scale):
    folder = tables(scale)
    lines = [r.line for r in read_table(spark, folder, "invoice_feed").select("line").collect()]
    expected = [p for p in map(brute.parse_invoice, lines) if p is not None]
    assert_same_rows(invoices.invoice_json_scan(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_message_decode_follows_decoding_rules(spark, scale):
    folder = tables(scale)
    recs = read_table(spark, folder, "topic_messages").collect()
    expected = [brute.flat_value(brute.decode_key(r.key), brute.decode_value(r.value), r.topic, r.timestamp)
                for r in recs]
    assert_same_rows(messages.message_decode(spark, folder).collect(), expected)


def _decoded_batch(spark, folder):
    return [(brute.decode_key(r.key), brute.decode_value(r.value), r.topic, r.timestamp)
            for r in _invoice_records(spark, folder)]


def _landed(spark, folder):
    rows = read_table(spark, folder, "landed_messages").collect()
    return [(r.key, _to_python(r.value), r.topic, r.timestamp) for r in rows]


@pytest.mark.parametrize("scale", SCALES)
def test_merge_batch_follows_merge_rules(spark, scale):
    folder = tables(scale)
    expected = [brute.flat_value(*r) for r in brute.merge(_landed(spark, folder), _decoded_batch(spark, folder))]
    assert_same_rows(messages.merge_batch(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_keeps_latest_per_identity(spark, scale):
    folder = tables(scale)
    expected = [brute.flat_value(*r) for r in brute.latest_per_identity(_decoded_batch(spark, folder))]
    assert_same_rows(messages.message_dedup_batch(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_by_number_keeps_greatest_delivery(spark, scale):
    folder = tables(scale)
    best = {}
    for r in _invoice_records(spark, folder):
        value = brute.decode_value(r.value)
        if value is None or value[0] is None:
            continue
        order = (r.timestamp, r.partition, r.offset)
        if value[0] not in best or order > best[value[0]][0]:
            best[value[0]] = (order, brute.decode_key(r.key), value, r.timestamp)
    expected = [(num, key) + value + (ts,) for num, (_, key, value, ts) in best.items()]
    assert_same_rows(messages.invoice_upsert_by_number(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_topic_from_latest_skips_records_before_start(spark, scale):
    import datetime as dt
    folder = tables(scale)
    t0 = dt.datetime(2026, 3, 16)
    recs = _invoice_records(spark, folder)
    start = {}
    for r in recs:
        if r.timestamp <= t0:
            start[r.partition] = max(start.get(r.partition, -1), r.offset)
    expected = [brute.flat_value(brute.decode_key(r.key), brute.decode_value(r.value), r.topic, r.timestamp)
                for r in recs if r.partition not in start or r.offset > start[r.partition]]
    assert_same_rows(messages.topic_from_latest(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_topic_to_silver_flattens_decoded_payloads(spark, scale):
    folder = tables(scale)
    expected = []
    for _, value, _, _ in _decoded_batch(spark, folder):
        if value is None or not value[16]:
            continue
        address = value[15] or (None,) * 5
        for item in value[16]:
            expected.append(value[:15] + address + (item or (None,) * 5))
    assert_same_rows(messages.topic_to_silver(spark, folder).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_encoded_messages_parse_back_to_their_rows(spark, scale):
    folder = tables(scale)
    bronze = read_table(spark, folder, "invoice_bronze").collect()
    encoded = invoices.message_encode(spark, folder).collect()

    def pruned(v):
        if hasattr(v, "asDict"):
            return {k: pruned(x) for k, x in v.asDict().items() if x is not None}
        if isinstance(v, list):
            return [pruned(x) for x in v]
        return v

    def canon(d):
        return json.dumps(d, sort_keys=True, default=str)

    expected = Counter((r.StoreID, canon(pruned(r))) for r in bronze)
    actual = Counter((m.key, canon(json.loads(m.value))) for m in encoded)
    assert actual == expected
