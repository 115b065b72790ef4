"""Messages that land once and are forgotten in time. All messages are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rillet.schemas import LANDED_MESSAGE_SCHEMA
from rillet.streaming.first_deliveries import FirstDeliveries

from tests.conftest import as_bag
from tests.test_day_table import message

T0 = dt.datetime(2026, 3, 1)
SIX_HOURS = dt.timedelta(hours=6)
SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LANDED_MESSAGE_SCHEMA)}, partition int"


def delivery(number, minutes, partition=0, key="S1"):
    value = message(number, 0)[1] if number else None
    return key, value, "invoices", T0 + dt.timedelta(minutes=minutes), partition


def landed(df):
    return as_bag((r.key, r.value and r.value.InvoiceNumber, r.timestamp) for r in df.collect())


def expected(rows):
    """Every delivery without an equal one in the six hours before it, compared one by one."""
    alone = [(k, v and v["InvoiceNumber"], t) for k, v, _, t, _ in rows if k is None or v is None]
    known = {(k, v["InvoiceNumber"], t) for k, v, _, t, _ in rows if k is not None and v is not None}
    first = [a for a in known if not any(a[:2] == b[:2] and b[2] < a[2] <= b[2] + SIX_HOURS for b in known)]
    return as_bag(alone + first)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_reading_order_lands_the_same_first_deliveries(spark, workdir, seed):
    rnd = random.Random(seed)
    rows = [delivery(rnd.choice("abcde"), rnd.choice([rnd.randrange(6000), 360 * rnd.randrange(16)]), rnd.randrange(3), rnd.choice(["S1", "S2"]))
            for _ in range(150)]
    rows += [delivery("a", 10, key=None)] * 2 + [delivery(None, 10)] * 2
    partitions = [sorted((r for r in rows if r[4] == p), key=lambda r: r[3]) for p in range(3)]
    table = FirstDeliveries(spark, f"{workdir}/landed", partitions=3, disorder_hours=1)
    read, batch_id = [], 0
    while any(partitions):
        # One partition may be read far ahead of the others.
        batch = [partitions[p].pop(0) for p in range(3) for _ in range(rnd.choice([0, 5, 40])) if partitions[p]]
        table.merge(spark.createDataFrame(batch, SCHEMA), batch_id)
        read, batch_id = read + batch, batch_id + 1
        assert landed(table.read()) == expected(read)


def test_old_messages_are_forgotten_and_late_ones_still_land(spark, workdir):
    table = FirstDeliveries(spark, f"{workdir}/landed", partitions=1, disorder_hours=1)
    for day in range(4):
        rows = [delivery(f"{day}-{i}", 1440 * day + i) for i in range(20)]
        table.merge(spark.createDataFrame(rows, SCHEMA), day)
        assert table.remembered().count() <= 40
    table.merge(spark.createDataFrame([delivery("late", 5)], SCHEMA), 4)
    assert table.read().count() == 81


def test_a_broken_batch_is_repeated_without_harm(spark, workdir, monkeypatch):
    first = [delivery("a", 0), delivery("b", 0), delivery("c", 0, key=None)]
    second = [delivery("a", 300), delivery("a", 700), delivery("b", 361), delivery("d", 9000), delivery("c", 300, key=None)]
    table = FirstDeliveries(spark, f"{workdir}/landed", partitions=1, disorder_hours=0)
    table.merge(spark.createDataFrame(first, SCHEMA), 0)
    before = landed(table.read())
    with monkeypatch.context() as broken:
        # The batch fails where its progress would be written.
        broken.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame(second, SCHEMA), 1)
    assert landed(table.read()) == before
    for _ in range(2):
        table.merge(spark.createDataFrame(second, SCHEMA), 1)
        assert landed(table.read()) == expected(first + second)
