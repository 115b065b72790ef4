"""Streaming jobs on small made-up files: waves, restarts, retirement and idempotence."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rillet.operators import invoices as I
from rillet.operators import messages as M
from rillet.plans import invoices as inv
from rillet.plans import messages as msg
from rillet.plans import words
from rillet.schemas import TOPIC_RECORD_SCHEMA
from rillet.sources.tables import stream_table

from tests.conftest import assert_same_rows


def drain(q):
    q.awaitTermination()
    assert q.exception() is None


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def invoice_line(number, store, items):
    # Made-up invoice for the test.
    return json.dumps({"InvoiceNumber": number, "StoreID": store, "InvoiceLineItems": items})


ITEM = {"ItemCode": "I1", "ItemDescription": "Tea", "ItemPrice": 1.5, "ItemQty": 2, "TotalValue": 3.0}
FILES = {
    "a.json": "\n".join([invoice_line("1", "S1", [ITEM, ITEM]), "", invoice_line("2", "S2", [])]),
    "b.json": "\n".join([invoice_line("3", "S1", [ITEM]), '{"InvoiceNumber":', "   "]),
    "c.json": invoice_line("4", "S3", [None, ITEM]),
}


def test_flatten_resumes_across_waves_and_modes(spark, workdir):
    landing, table, ckpt = f"{workdir}/landing", f"{workdir}/items", f"{workdir}/ckpt"
    write(landing, "a.json", FILES["a.json"])
    drain(inv.flatten_files_job(spark, landing, table, ckpt, mode="drain"))
    write(landing, "b.json", FILES["b.json"])
    write(landing, "c.json", FILES["c.json"])
    q = inv.flatten_files_job(spark, landing, table, ckpt, mode="continuous", interval="1 second")
    q.processAllAvailable()
    q.stop()
    before = spark.read.parquet(table).collect()
    drain(inv.flatten_files_job(spark, landing, table, ckpt, mode="drain"))
    after = spark.read.parquet(table).collect()
    all_lines = spark.createDataFrame([(ln,) for t in FILES.values() for ln in t.split("\n")], "line string")
    assert_same_rows(after, I.flatten_invoices(I.parse_json_lines(all_lines)).collect())
    assert_same_rows(before, after)
    assert len(after) == 5


def test_word_count_stream_equals_batch(spark, workdir):
    landing, table, ckpt = f"{workdir}/text", f"{workdir}/counts", f"{workdir}/ckpt"
    write(landing, "1.txt", "The cat.the DOG. a,b")
    drain(words.running_word_count_job(spark, landing, table, ckpt, mode="drain"))
    write(landing, "2.txt", "the end.\n")
    drain(words.running_word_count_job(spark, landing, table, ckpt, mode="drain"))
    got = {r.words: r["count"] for r in spark.read.parquet(table).collect()}
    batch = {r.words: r["count"] for r in words.word_count_files_job(
        spark, landing, f"{workdir}/batch").collect()}
    assert got == batch == {"the": 3, "cat": 1, "dog": 1, "end": 1}


def test_bronze_archives_read_files(spark, workdir):
    landing, archive = f"{workdir}/landing", f"{workdir}/archive"
    for name, text in FILES.items():
        write(landing, name, text)
    drain(inv.bronze_job(spark, landing, f"{workdir}/bronze", f"{workdir}/ckpt", retire="archive",
                         archive_dir=archive, mode="drain", max_files_per_trigger=1))
    archived = [f for _, _, fs in os.walk(archive) for f in fs]
    assert len(archived) == 2 and len(os.listdir(landing)) == 1
    assert spark.read.parquet(f"{workdir}/bronze").count() == 5


def test_silver_follows_bronze(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    write(landing, "a.json", FILES["a.json"])
    drain(inv.bronze_job(spark, landing, bronze, f"{workdir}/ckpt_b", mode="drain"))
    drain(inv.silver_job(spark, bronze, f"{workdir}/silver", f"{workdir}/ckpt_s", mode="drain"))
    write(landing, "b.json", FILES["b.json"])
    drain(inv.bronze_job(spark, landing, bronze, f"{workdir}/ckpt_b", mode="drain"))
    drain(inv.silver_job(spark, bronze, f"{workdir}/silver", f"{workdir}/ckpt_s", mode="drain"))
    assert spark.read.parquet(f"{workdir}/silver").count() == 3


T0 = dt.datetime(2026, 3, 1, 9)


def topic_files(spark, path, rows, name):
    (spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{path}"))


def test_default_mode_runs_until_stopped(spark, workdir):
    write(f"{workdir}/text", "1.txt", "The cat.")
    q = words.running_word_count_job(spark, f"{workdir}/text", f"{workdir}/counts", f"{workdir}/ckpt")
    q.processAllAvailable()
    assert q.isActive
    q.stop()
    assert spark.read.parquet(f"{workdir}/counts").count() == 2


def test_text_after_an_object_is_malformed(spark):
    # Made-up lines: joined objects, trailing words, a repeated name, and a good line.
    texts = ['{"InvoiceNumber":"1"}{"InvoiceNumber":"2"}', '{"InvoiceNumber":"1"} more', '{"InvoiceNumber":"1"},',
             '{"X":1,"X":2,"InvoiceNumber":"4"}', '{"InvoiceNumber":"5"} ']
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)],
                                  "feed_id bigint, file_name string, line_no int, line string")
    numbers = [r.InvoiceNumber for r in I.parse_json_lines(lines, keep=["feed_id"]).orderBy("feed_id").collect()]
    assert numbers == [None, None, None, "4", "5"]
    assert {r.feed_id: r.reason for r in I.quarantined_lines(lines).collect()} == dict.fromkeys(range(3), "malformed")


def test_flattening_parses_each_payload_once(spark):
    lines = spark.createDataFrame([(FILES["c.json"],)], "line string")
    flat = I.flatten_invoices(I.parse_json_lines(lines))
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_store_names_select_only_their_rows(spark, workdir):
    names = ["S'1", "S\\1", "x' OR '1'='1"]
    spark.createDataFrame([(n,) for n in names], "key string").createOrReplaceTempView("stores")
    for n in names:
        assert [r.key for r in spark.sql(msg.store_sql("stores"), args={"store": n}).collect()] == [n]


def test_sql_runs_in_each_batch(spark, workdir):
    topic = f"{workdir}/topic"
    topic_files(spark, topic, [(b"S00000", b'{"InvoiceNumber":"1"}', "invoices", 0, 0, T0, 0),
                               (b"S9", b'{"InvoiceNumber":"2"}', "invoices", 0, 1, T0, 0),
                               (None, b'{"InvoiceNumber":"3"}', "invoices", 0, 2, T0, 0)], "w1")
    stream = stream_table(spark, topic, TOPIC_RECORD_SCHEMA)
    drain(msg.sql_job(stream, msg.store_sql("batch_view"), "batch_view", f"{workdir}/out",
                      f"{workdir}/ckpt", mode="drain", args={"store": "S00000"}))
    out = spark.read.parquet(f"{workdir}/out").drop("batch_id")
    assert [(r.key, r.value.InvoiceNumber) for r in out.collect()] == [("S00000", "1")]
    assert M.payload_columns(out).columns[:2] == ["key", "InvoiceNumber"]
    assert F is not None
