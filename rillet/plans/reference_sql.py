"""DuckDB reference SQL for the jobs whose result plain SQL can state exactly.

The statements live in ``sql/`` next to this module, one file per result,
and read the tables as views under their own names. Three placeholders are
expanded from the declared invoice schema: ``ALL_FIELDS`` (the 17 field
names), ``VALUE_FIELDS`` (the payload struct's fields as columns) and
``INVOICE_MISMATCH(x)`` (true when JSON text ``x`` has a declared field
holding a value of the wrong kind).
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import types as T

from rillet.schemas import INVOICE_SCHEMA

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file computing the same result.
JOB_SQL = {
    "text_records": "text_records.sql",
    "word_tokens": "word_tokens.sql",
    "clean_words": "clean_words.sql",
    "line_items_per_store": "store_line_items.sql",
    "bronze_duplicate_groups": "bronze_duplicate_groups.sql",
    "invoice_reissues": "invoice_reissues.sql",
    "line_item_count": "line_item_count.sql",
    "store_invoice_counts": "store_invoice_counts.sql",
    "invoice_feed_quarantine": "invoice_line_problems.sql",
    "message_decode_errors": "message_problems.sql",
    "message_newest_first": "newest_first.sql",
    "topic_offset_ranges": "topic_offset_ranges.sql",
    "topic_snapshot": "topic_snapshot.sql",
    "file_keywords": "file_keywords.sql",
}

_INT_RANGE = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}


def _kind_mismatch(doc: str, path: str, dtype: T.DataType) -> str:
    """DuckDB boolean: the value at ``path`` of JSON ``doc`` is present, non-null and of the wrong kind."""
    kind = f"json_type({doc}, '{path}')"
    if isinstance(dtype, T.StringType):
        bad = f"{kind} IN ('OBJECT', 'ARRAY')"
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        lo, hi = _INT_RANGE[type(dtype)]
        bad = (f"({kind} NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR NOT "
               f"coalesce(TRY_CAST(json_extract_string({doc}, '{path}') AS HUGEINT) BETWEEN {lo} AND {hi}, false))")
    elif isinstance(dtype, T.DoubleType):
        bad = f"{kind} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
    elif isinstance(dtype, T.StructType):
        inner = " OR ".join(_kind_mismatch(doc, f"{path}.{f.name}", f.dataType) for f in dtype.fields)
        bad = f"({kind} NOT IN ('NULL', 'OBJECT') OR ({kind} = 'OBJECT' AND ({inner})))"
    elif isinstance(dtype, T.ArrayType):
        element = _kind_mismatch("e", "$", dtype.elementType)
        bad = (f"({kind} NOT IN ('NULL', 'ARRAY') OR ({kind} = 'ARRAY' AND coalesce(list_bool_or("
               f"list_transform(json_extract({doc}, '{path}[*]'), lambda e: {element})), false)))")
    else:
        raise TypeError(dtype.simpleString())
    return f"coalesce({kind} IS NOT NULL AND {kind} <> 'NULL' AND {bad}, false)"


def invoice_mismatch(doc: str) -> str:
    return "(" + " OR ".join(
        _kind_mismatch(doc, f"$.{f.name}", f.dataType) for f in INVOICE_SCHEMA.fields) + ")"


def expand(sql: str) -> str:
    fields = INVOICE_SCHEMA.fieldNames()
    sql = sql.replace("ALL_FIELDS", ", ".join(fields))
    sql = sql.replace("VALUE_FIELDS", ", ".join(f"value.{f} AS {f}" for f in fields))
    return re.sub(r"INVOICE_MISMATCH\((\w+)\)", lambda m: invoice_mismatch(m.group(1)), sql)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the tables."""
    return {job: expand((SQL_DIR / name).read_text()) for job, name in JOB_SQL.items()}
