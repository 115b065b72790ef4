"""The landed-message table kept by day: merging, retries and its change feed. All messages are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from rillet.operators.messages import merge_messages
from rillet.plans import messages
from rillet.schemas import INVOICE_SCHEMA, LANDED_MESSAGE_SCHEMA
from rillet.streaming.day_table import DayTable

from tests.conftest import assert_same_rows, tables

DAY_MS = 86_400_000
FIRST = 20_500 * DAY_MS
ITEM = ("I1", None, 1.0, 1, 1.0)


def message(number, day, key="S1", hour=0, items=(ITEM,)):
    value = dict.fromkeys(INVOICE_SCHEMA.fieldNames())
    value |= {"InvoiceNumber": number, "CreatedTime": None if day is None else FIRST + day * DAY_MS, "InvoiceLineItems": list(items)}
    return key, value, "invoices", dt.datetime(2026, 3, 1, hour)


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_MESSAGE_SCHEMA)


@pytest.fixture()
def table(spark, workdir):
    made = DayTable(spark, f"{workdir}/landed")
    made.create(frame(spark, [message("a", 0), message("a", 0), message("b", 1), message("c", None), ("S1", None, "invoices", None)]))
    return made


BATCH = [message("a", 0, hour=5), message("a", 0, hour=7), message("d", 0, hour=5), message("e", 0, key=None), message("e", 0, key=None)]


def test_a_merge_reads_and_rewrites_only_its_days(spark, table):
    before = table.read()
    expected = merge_messages(before, frame(spark, BATCH)).collect()
    files = {f for f in table.read().inputFiles() if "day=2026-02-16" not in f}
    touched = table.touched(frame(spark, BATCH))
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan and touched.count() == 2
    table.merge(frame(spark, BATCH), "one")
    assert_same_rows(table.read().collect(), expected)
    assert {f for f in table.read().inputFiles() if "day=2026-02-16" not in f} == files


def test_silver_takes_up_insertions_once(spark, table, workdir):
    def follow():
        messages.changed_silver_job(table, f"{workdir}/silver", f"{workdir}/following", mode="drain").awaitTermination()
        return sorted(r.InvoiceNumber for r in spark.read.parquet(f"{workdir}/silver").collect())

    assert follow() == ["a", "a", "b", "c"]
    table.merge(frame(spark, BATCH), "one")
    assert follow() == ["a", "a", "b", "c", "d", "e", "e"]
    table.merge(frame(spark, [message("a", 0, hour=9), message("d", 0, hour=9)]), "two")
    assert follow() == ["a", "a", "b", "c", "d", "e", "e"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_merge_equals_the_batch_merge(spark, workdir, scale):
    table = DayTable(spark, f"{workdir}/landed")
    table.create(spark.read.parquet(f"{tables(scale)}/landed_messages.parquet"))
    table.merge(messages._decoded_invoices(spark, tables(scale)), "all")
    assert_same_rows(messages.M.payload_columns(table.read()).collect(), messages.merge_batch(spark, tables(scale)).collect())
