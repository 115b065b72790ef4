"""Layers that know each other by table name, and a topic read from a start position."""

from __future__ import annotations

import datetime as dt
import os

from rillet.plans import invoices, layers, messages
from rillet.schemas import TOPIC_RECORD_SCHEMA
from rillet.sources.tables import stream_table

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def drained(query):
    query.awaitTermination()
    assert query.exception() is None


def test_silver_follows_bronze_by_name(spark, workdir):
    os.makedirs(f"{workdir}/landing")
    for run in range(2):
        # Made-up invoices, a file for each run.
        with open(f"{workdir}/landing/{run}.json", "w") as f:
            f.write(f'{{"InvoiceNumber":"{run}","InvoiceLineItems":[{{"ItemCode":"a"}},{{"ItemCode":"b"}}]}}\n')
        drained(invoices.bronze_job(spark, f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/c1", mode="drain",
                                    table="named_bronze"))
        drained(invoices.silver_job(spark, None, f"{workdir}/silver", f"{workdir}/c2", mode="drain",
                                    bronze_table="named_bronze", table="named_silver"))
    got = spark.table("named_silver").select("InvoiceNumber", "ItemCode").collect()
    assert sorted(map(tuple, got)) == [("0", "a"), ("0", "b"), ("1", "a"), ("1", "b")]


def test_layers_count_the_last_landed_version(spark, workdir):
    schema = "feed_id bigint, landed_at timestamp, line string"
    # Made-up lines: invoice 1 is reissued without item b, invoice 2 without any item.
    waves = [[(1, 0, '{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a","ItemQty":2},{"ItemCode":"b"}]}'),
              (2, 0, '{"InvoiceNumber":"2","InvoiceLineItems":[{"ItemCode":"b"}]}'), (3, 0, "{broken"), (4, 0, " ")],
             [(5, 1, '{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a","ItemQty":3},{"ItemCode":"a"}, null]}'),
              (6, 1, '{"InvoiceNumber":"2"}')], []]
    seen = []
    for wave in waves:
        rows = [(i, T0 + dt.timedelta(days=day), line) for i, day, line in wave]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{workdir}/landing")
        lines = stream_table(spark, f"{workdir}/landing", spark.createDataFrame([], schema).schema)
        gold = layers.run_layers(lines, "layered", workdir)
        seen.append(sorted(map(tuple, spark.table(gold).collect())))
    assert seen[0] == [("a", 1, 1, 2, None), ("b", 2, 2, None, None)]
    assert seen[1] == seen[2] == [("a", 1, 2, 3, None)]
    assert spark.table("layered_bronze").count() == 5


def test_start_offsets_hold_for_a_new_checkpoint_only(spark, workdir):
    def publish(offsets):
        rows = [(b"k", b"{}", "invoices", p, o, T0 + dt.timedelta(seconds=o), 0) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{workdir}/topic")

    def run(start):
        starts = spark.createDataFrame([("invoices", 0, start)], messages.STARTS)
        stream = stream_table(spark, f"{workdir}/topic", TOPIC_RECORD_SCHEMA)
        drained(messages.append_after_job(stream, starts, f"{workdir}/landed", f"{workdir}/checkpoint", mode="drain"))
        return spark.read.parquet(f"{workdir}/landed").count()

    publish(range(4))
    assert run(start=2) == 1 + 4  # partition 1 has no start offset
    publish(range(4, 6))
    assert run(start=100) == 5 + 4
