"""Edge cases of the operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators import invoices as I
from rillet.operators import messages as M
from rillet.operators import words as W
from rillet.operators.frequent import frequent_items
from rillet.operators.ranking import global_position
from rillet.schemas import INVOICE_SCHEMA, LANDED_MESSAGE_SCHEMA
from rillet.sources.kafka import SaslCredentials, source_options


def bodies(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "file_id bigint, body string")


def test_records_end_only_at_periods(spark):
    recs = W.records_from_bodies(bodies(spark, "x y..z\nq.\n", "", "a."), keep=["file_id"])
    got = sorted((r.file_id, r.value) for r in recs.collect())
    assert got == [(0, ""), (0, "\n"), (0, "x y"), (0, "z\nq"), (2, "a")]


def test_tokens_keep_empty_pieces(spark):
    toks = W.tokens(W.records_from_bodies(bodies(spark, "a  b. "), keep=["file_id"]), keep=["file_id"])
    assert [r.words for r in toks.collect()] == ["a", "", "b", "", ""]


def test_words_are_kept_or_dropped_whole(spark):
    counts = {r.words: r["count"] for r in
              W.count_words(W.kept_words(bodies(spark, "The  the.THE", "a, é ab\t \nab ab\n\n ab\n ab"))).collect()}
    assert counts == {"the": 3, "ab\n": 1, "ab": 1}


def test_total_of_no_words_is_null(spark):
    counts = W.count_words(W.kept_words(bodies(spark, "1 2 ,")))
    assert W.total_words(counts).first().total is None
    assert W.vocabulary_size(W.kept_words(bodies(spark, ""))).first().distinct_words == 0


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_parsing_is_permissive(spark):
    rows = I.parse_json_lines(lines(spark, "", "   ", '{"InvoiceNumber":"1","NumberOfItems":"three"', 
                                    '{"InvoiceNumber":"2","NumberOfItems":"three","storeID":"x","Extra":1}'), "line").collect()
    assert len(rows) == 2
    malformed = [r for r in rows if r.InvoiceNumber is None][0]
    assert all(v is None for v in malformed)
    mistyped = [r for r in rows if r.InvoiceNumber == "2"][0]
    assert mistyped.NumberOfItems is None and mistyped.StoreID is None


ONE_OBJECT = {  # made-up lines, and whether each is one JSON object
    '{"InvoiceNumber":"1"}': True, ' {"InvoiceNumber":"1"}\t': True, '{"InvoiceNumber":"0","InvoiceNumber":"1"}': True,
    '{"InvoiceNumber":"1"},{"InvoiceNumber":"2"}]': False, '{"InvoiceNumber":"1"}]': False, '{"InvoiceNumber":"1"},null]': False,
    '{"InvoiceNumber":"1"},{"_end":1}]': False, '{"InvoiceNumber":"1"}{"InvoiceNumber":"2"}': False, '{"InvoiceNumber":"1"} x': False,
    '[{"InvoiceNumber":"1"}]': False, '"InvoiceNumber"': False, "null": False, '{"InvoiceNumber":"1"': False}


def test_scan_decode_and_quarantine_agree_on_what_one_object_is(spark):
    texts = list(ONE_OBJECT)
    scanned = I.parse_json_lines(lines(spark, *texts), "line", keep=["line"]).collect()
    assert {r.line: r.InvoiceNumber for r in scanned} == {t: "1" if good else None for t, good in ONE_OBJECT.items()}
    records = spark.createDataFrame([(b"k", t.encode(), "t", 0, i, dt.datetime(2026, 1, 1)) for i, t in enumerate(texts)],
                                    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    decoded = {r.offset: r.value.InvoiceNumber for r in M.decode_messages(records, keep=["offset"]).collect()}
    assert decoded == {i: "1" if good else None for i, good in enumerate(ONE_OBJECT.values())}
    assert {r.offset: r.problem for r in M.decode_problems(records).collect()} == {
        i: "malformed" for i, good in enumerate(ONE_OBJECT.values()) if not good}
    assert {r.line for r in I.line_problems(lines(spark, *texts)).where("reason IS NULL").collect()} == {
        t for t, good in ONE_OBJECT.items() if good}


def test_blank_payloads_are_malformed_not_missing(spark):
    records = spark.createDataFrame([(i, v, "t", dt.datetime(2026, 1, 1)) for i, v in ((b"0", None), (b"1", b""), (b"2", b" \n"))],
                                    "key binary, value binary, topic string, timestamp timestamp")
    assert {r.key: r.value and set(r.value) for r in M.decode_messages(records).collect()} == {"0": None, "1": None, "2": {None}}


def test_fields_are_checked_although_a_name_repeats(spark):
    bad = '{"Else":1,"Else":2,"NumberOfItems":"three"}', '{"NumberOfItems":1,"NumberOfItems":"three"}'
    good = '{"Else":1,"Else":2,"NumberOfItems":3}', '{"NumberOfItems":"three","NumberOfItems":1}'
    got = {r.line: r.reason for r in I.line_problems(lines(spark, *bad, *good)).collect()}
    assert got == {**dict.fromkeys(bad, "type_mismatch"), **dict.fromkeys(good)}


def invoices(spark, records):
    return spark.createDataFrame(records, INVOICE_SCHEMA)


def invoice(number, address=None, items=None):
    row = [None] * 17
    row[0], row[15], row[16] = number, address, items
    return tuple(row)


def test_flatten_rules(spark):
    item = ("I1", "desc", 1.5, 2, 3.0)
    df = invoices(spark, [invoice("a", None, None), invoice("b", None, []), invoice("c", None, [None]),
                          invoice("d", ("l", "c", "s", "p", None), [item, item])])
    flat = I.flatten_invoices(df)
    assert len(flat.columns) == 25
    rows = flat.collect()
    assert sorted(r.InvoiceNumber for r in rows) == ["c", "d", "d"]
    c = [r for r in rows if r.InvoiceNumber == "c"][0]
    assert c.ItemCode is None and c.City is None
    assert I.line_item_total(df).first().line_items == 3


def test_flatten_rejects_clashing_names(spark):
    df = spark.createDataFrame([("x", [("y",)])], "ItemCode string, arr array<struct<ItemCode: string>>")
    with pytest.raises(ValueError):
        I.unnest(df, "arr", [])


def problems(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "feed_id bigint, line string")
    df = df.withColumn("file_name", F.lit("f")).withColumn("line_no", F.col("feed_id").cast("int"))
    return {r.feed_id: r.reason for r in I.quarantined_lines(df).collect()}


def test_line_kinds(spark):
    # Made up for the test: each line breaks one kind rule, or none.
    texts = ['{"InvoiceNumber":"1"}', '{"NumberOfItems":1.0}', '{"NumberOfItems":3000000000}',
             '{"CreatedTime":3000000000}', '{"TotalAmount":"NaN"}', '{"StoreID":{"a":1}}', '{"StoreID":12}',
             '{"storeID":{"a":1}}', '[1]', '{"InvoiceNumber":', '{"DeliveryAddress":"x"}',
             '{"InvoiceLineItems":[null,{"ItemQty":"2"}]}', '{"InvoiceLineItems":[{"ItemQty":2}]}', '   ']
    got = problems(spark, texts)
    assert got == {1: "type_mismatch", 2: "type_mismatch", 4: "type_mismatch", 5: "type_mismatch",
                   8: "malformed", 9: "malformed", 10: "type_mismatch", 11: "type_mismatch"}


def records(spark, rows):
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


T0 = dt.datetime(2026, 3, 1, 8)


def test_decoding_rules(spark):
    recs = records(spark, [(b"S1", None, "t", 0, 0, T0, 0), (b"S1", b"", "t", 0, 1, T0, 0),
                           (b"S1", b'{"InvoiceNumber":', "t", 0, 2, T0, 0),
                           (b"\xff", b'{"InvoiceNumber":"9"}', "t", 0, 3, T0, 0)])
    got = {r.offset: r for r in M.decode_messages(recs, keep=["offset"]).collect()}
    assert got[0].value is None and got[1].value is None
    assert got[2].value is not None and all(v is None for v in got[2].value)
    assert got[3].key == "�" and got[3].value.InvoiceNumber == "9"


def test_encoding_omits_nulls(spark):
    df = invoices(spark, [invoice("a", None, [None]), invoice(None)])
    out = {r.value: r.key for r in M.encode_messages(df, "StoreID").collect()}
    assert set(out) == {'{"InvoiceNumber":"a","InvoiceLineItems":[null]}', "{}"}
    assert json.loads('{"InvoiceNumber":"a","InvoiceLineItems":[null]}')["InvoiceLineItems"] == [None]


def payload(number, amount):
    row = list(invoice(number))
    row[7] = amount
    return tuple(row)


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_MESSAGE_SCHEMA)


def test_merge_rules(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    nan = payload("n", float("nan"))
    target = landed(spark, [("S1", payload("1", 5.0), "old", t1), ("S1", payload("1", 5.0), "old", t1),
                            ("S1", nan, "old", t1), (None, payload("2", 1.0), "old", t1)])
    batch = landed(spark, [("S1", payload("1", 5.0), "invoices", t2), ("S1", payload("1", 5.0), "invoices", t3),
                           ("S1", payload("1", 6.0), "invoices", t2), ("S1", nan, "invoices", t2),
                           (None, payload("2", 1.0), "invoices", t2), ("S2", None, "invoices", t2),
                           ("S2", None, "invoices", t3)])
    got = sorted(((r.key or ""), r.value.InvoiceNumber if r.value else "", str(r.value.TotalAmount) if r.value else "",
                  r.topic, r.timestamp) for r in M.merge_messages(target, batch).collect())
    assert got == sorted([
        ("S1", "1", "5.0", "invoices", t3), ("S1", "1", "5.0", "invoices", t3),
        ("S1", "n", "nan", "invoices", t2), ("", "2", "1.0", "old", t1),
        ("S1", "1", "6.0", "invoices", t2), ("", "2", "1.0", "invoices", t2),
        ("S2", "", "", "invoices", t2), ("S2", "", "", "invoices", t3)])


def test_newest_first_shares_positions(spark):
    rows = [("k", None, "t", T0 + dt.timedelta(minutes=m)) for m in (5, 5, 3, 9, 1, 9)]
    got = sorted((r.timestamp.minute, r.position) for r in M.newest_first(landed(spark, rows)).collect())
    assert got == [(1, 6), (3, 5), (5, 3), (5, 3), (9, 1), (9, 1)]


def test_global_position_matches_a_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(7)
    ours = global_position(df, [("a", False), ("b", True)])
    window = df.withColumn("position", F.row_number().over(Window.orderBy(F.desc("a"), "b")))
    assert sorted(ours.collect()) == sorted(window.collect())


def test_frequent_items_bounds(spark):
    # Made up for the test: a skewed stream of item names.
    n_heavy = {"w0": 3000, "w1": 800, "w2": 120}
    rows = [(w,) for w, n in n_heavy.items() for _ in range(n)] + [(f"r{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "words string").repartition(5)
    n = len(rows)
    got = {r.words: r.estimated_count for r in frequent_items(df, "words", 0.01, 0.001).collect()}
    assert {"w0", "w1"} <= set(got)
    assert all(abs(got[w] - n_heavy.get(w, 1)) <= 0.001 * n for w in got)
    assert all(n_heavy.get(w, 1) >= 0.009 * n for w in got)


def test_credentials_stay_out_of_repr():
    # Made-up credentials for the test.
    creds = SaslCredentials("someone", "not-a-real-secret")
    assert "not-a-real-secret" not in repr(creds)
    opts = source_options("broker:9092", "invoices", creds, "latest", max_offsets_per_trigger=100)
    assert opts["maxOffsetsPerTrigger"] == "100" and opts["startingOffsets"] == "latest"
    assert "not-a-real-secret" in opts["kafka.sasl.jaas.config"]
    assert opts["kafka.security.protocol"] == "SASL_SSL"
