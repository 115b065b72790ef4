"""Totals kept up to date from changes, and gaps of a topic. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from rillet.operators import messages as M
from rillet.plans import layers, messages, words
from rillet.sources.tables import latest_rows, stream_table
from rillet.streaming.day_table import DayTable
from rillet.streaming.latest import CHANGE, latest_changes

from tests import brute
from tests.conftest import as_bag, tables

LINES = "feed_id bigint, landed_at timestamp, line string"
T0 = dt.datetime(2026, 3, 2)


def line(number, *items):
    return json.dumps({"InvoiceNumber": number, "InvoiceLineItems": [i and dict(zip(("ItemCode", "ItemQty", "TotalValue"), i)) for i in items]})


def test_reissued_invoices_take_back_what_they_added(spark, workdir):
    waves = [
        [(1, 0, line("a", ("x", 1, 1.5), ("x", 1, 1.5), ("y", None, None))), (2, 0, line("b", ("x", 5, 2.0), None)), (3, 0, "{")],
        [(5, 2, line("a", ("z", 1, 1.0))), (4, 2, line("a", ("q", 9, 9.0)))],      # x and y go, z comes; 4 is older than 5
        [(6, 1, line("a", ("late", 1, 1.0))), (7, 3, line("b")), (8, 3, line(None, ("x", 1, 1.0)))],  # b sells nothing now
        [], [(9, 4, line("b", ("y", None, 0.25)))]]
    expected = [{("x", 2, 3, 7, 5.0), ("y", 1, 1, None, None)}, {("x", 1, 1, 5, 2.0), ("z", 1, 1, 1, 1.0)}, {("z", 1, 1, 1, 1.0)},
                {("z", 1, 1, 1, 1.0)}, {("z", 1, 1, 1, 1.0), ("y", 1, 1, None, 0.25)}]
    name = "changes_" + workdir.rsplit("-", 1)[-1].lower()
    for rows, sales in zip(waves, expected):
        if rows:
            landed = [(i, T0 + dt.timedelta(hours=h), text) for i, h, text in rows]
            spark.createDataFrame(landed, LINES).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        gold = layers.run_layers(stream_table(spark, f"{workdir}/landing", spark.createDataFrame([], LINES).schema), name, workdir)
        assert {tuple(r) for r in spark.table(gold).collect()} == sales


def test_latest_versions_are_compared_without_python_workers(spark):
    earlier = spark.createDataFrame([("a", 1, 1, 1, "a1", 0), ("a", -1, 1, 1, "a1", 1), ("a", 1, 2, 1, "a2", 1), ("b", 1, 5, 0, "b5", 0),
                                     ("c", 1, 1, 0, "c1", 0)], CHANGE)
    rows = spark.createDataFrame([("a", 3, 1, "a3"), ("a", 2, 9, "late"), ("b", 4, 9, "b4"), ("d", 1, 1, ""), (None, 1, 1, "x")],
                                 "key string, major bigint, minor bigint, payload string")
    changes = latest_changes(rows, earlier)
    assert {tuple(r) for r in changes.collect()} == {("a", -1, 2, 1, "a2"), ("a", 1, 3, 1, "a3"), ("d", 1, 1, 1, "")}
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_only_changed_words_are_written(spark, workdir):
    def land(name, text):
        with open(f"{workdir}/landing/{name}", "w") as f:
            f.write(text)
        words.changed_word_count_job(spark, f"{workdir}/landing", f"{workdir}/counts", f"{workdir}/progress", "drain").awaitTermination()
        return {r.words: r["count"] for r in latest_rows(spark, f"{workdir}/counts", ["words"]).collect()}

    spark.createDataFrame([("the cat. the dog",)], "value string").coalesce(1).write.text(f"{workdir}/landing")
    assert land("b.txt", "a bird. the bird") == {"the": 3, "cat": 1, "a": 1, "bird": 2} | {"dog\n": 1}
    assert land("c.txt", "cat") == {"the": 3, "cat": 2, "a": 1, "bird": 2} | {"dog\n": 1}
    assert spark.read.parquet(f"{workdir}/counts").where("batch_id = 1").count() == 1


@pytest.mark.parametrize("block", [1 << 16, 7, 1])
def test_runs_of_missing_records(spark, block):
    rng = random.Random(4)
    rows = [("t", p, o, rng.random() < 0.7) for p in range(3) for o in sorted(rng.sample(range(200), 90))]
    expected = set()
    for p in range(3):
        for missing, run in groupby((r for r in rows if r[1] == p), key=lambda r: r[3]):
            offsets = [r[2] for r in run]
            if missing:
                expected.add(("t", p, offsets[0], offsets[-1], len(offsets)))
    marked = spark.createDataFrame(rows, "topic string, partition int, offset bigint, missing boolean").repartition(3)
    assert {tuple(r) for r in M.missing_runs(marked, block).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_missing_records_are_replayed(spark, workdir, scale):
    records = spark.read.parquet(f"{tables(scale)}/topic_messages.parquet")
    landed = spark.read.parquet(f"{tables(scale)}/landed_messages.parquet")
    table = DayTable(spark, f"{workdir}/landed")
    table.create(landed)
    runs = messages.replay_gaps(records, table).collect()
    decoded = M.decode_messages(M.subscribe(records, "invoices"), keep=["partition", "offset"]).collect()
    identity = lambda r: (r.key, None if r.value is None else brute.ident(brute.convert(r.value.asDict(True), landed.schema["value"].dataType)))
    known = {identity(r) for r in landed.collect()}
    missing = {(r.partition, r.offset) for r in decoded if identity(r) not in known}
    assert missing and sum(r.records for r in runs) == len(missing)
    assert all(any(r.partition == p and r.first_offset <= o <= r.last_offset for r in runs) for p, o in missing)
    ids = as_bag([x] for x in map(identity, table.read().collect()))
    assert not as_bag([identity(r)] for r in landed.collect()) - ids
    assert {x for (x,) in ids} == known | {identity(r) for r in decoded}
    assert messages.replay_gaps(records, table).count() == 0
