"""Profiles of nested tables, compared with a walk over random rows of random schemas."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from rillet.operators.nested import profile_fields
from rillet.plans import invoices

from tests.conftest import tables

PLAIN = {T.StringType(): ["", "a", "A", "é", "é"], T.LongType(): [0, 1, 2], T.DoubleType(): [0.0, -0.0, 1.5, float("nan")],
         T.BooleanType(): [True, False], T.ArrayType(T.StringType()): [[], ["a, b"], ["a", "b"], [None]]}


def random_struct(rnd, depth=3):
    kinds = [random_type(rnd, depth) for _ in range(rnd.randint(1, 4))]
    return T.StructType([T.StructField(f"f{i}", t) for i, t in enumerate(kinds)])


def random_type(rnd, depth):
    kind = rnd.random() if depth else 1
    if kind < 0.25:
        return random_struct(rnd, depth - 1)
    if kind < 0.5:
        inner = T.ArrayType(random_struct(rnd, depth - 1))
        return T.ArrayType(inner) if rnd.random() < 0.2 else inner
    return rnd.choice(list(PLAIN))


def random_value(rnd, dtype, null=0.25):
    if rnd.random() < null:
        return None
    if dtype in PLAIN:
        return rnd.choice(PLAIN[dtype])
    if isinstance(dtype, T.ArrayType):
        return [random_value(rnd, dtype.elementType) for _ in range(rnd.randint(0, 3))]
    return tuple(random_value(rnd, f.dataType) for f in dtype.fields)


def walk(value, dtype, path, found):
    if isinstance(dtype, T.StructType):
        for i, f in enumerate(dtype.fields):
            walk(None if value is None else value[i], f.dataType, [*path, f.name], found)
    elif isinstance(dtype, T.ArrayType) and dtype not in PLAIN:
        found_below = value or []
        for e in found_below:
            walk(e, dtype.elementType, path, found)
        if not found_below:
            names(dtype, path, found)
    else:
        found.setdefault(".".join(path), []).append(value)


def names(dtype, path, found):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            names(f.dataType, [*path, f.name], found)
    elif isinstance(dtype, T.ArrayType) and dtype not in PLAIN:
        names(dtype.elementType, path, found)
    else:
        found.setdefault(".".join(path), [])


def profile(rows, schema):
    found = {}
    names(schema, [], found)
    for row in rows:
        walk(row, schema, [], found)
    real = {field: [v for v in values if v is not None] for field, values in found.items()}
    same = lambda v: 0.0 if v == 0 and isinstance(v, float) else v
    return {(f, len(found[f]), len(v), len({repr(same(x)) for x in v})) for f, v in real.items()}


@pytest.mark.parametrize("seed", range(6))
def test_profile_of_random_schemas(spark, seed):
    rnd = random.Random(seed)
    schema = random_struct(rnd)
    rows = [random_value(rnd, schema, null=0) for _ in range(rnd.choice([0, 30]))]
    assert {tuple(r) for r in profile_fields(spark.createDataFrame(rows, schema)).collect()} == profile(rows, schema)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_of_landed_invoices(spark, scale):
    bronze = spark.read.parquet(f"{tables(scale)}/invoice_bronze.parquet")
    found = {tuple(r) for r in invoices.nested_field_profile(spark, tables(scale)).collect()}
    assert found == profile([tuple(r) for r in bronze.collect()], bronze.schema)
