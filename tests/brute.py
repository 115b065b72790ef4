"""Plain-Python statements of the parsing, decoding and merging rules, row by row.

They are slow and single-threaded on purpose: an independent check of the
distributed jobs on small tables.
"""

from __future__ import annotations

import json
import math

from rillet.schemas import INVOICE_SCHEMA
from pyspark.sql import types as T

INT_RANGE = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}


def convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":")) if isinstance(value, (dict, list)) else str(value)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        lo, hi = INT_RANGE[type(dtype)]
        ok = isinstance(value, int) and not isinstance(value, bool) and lo <= value <= hi
        return value if ok else None
    if isinstance(dtype, T.DoubleType):
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(value)
        if isinstance(value, str) and value in ("NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF"):
            return float(value.replace("INF", "inf").replace("Infinity", "inf"))
        return None
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(convert(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None
        return tuple(convert(v, dtype.elementType) for v in value)
    raise TypeError(dtype)


NULL_INVOICE = tuple([None] * len(INVOICE_SCHEMA.fields))


def parse_invoice(text: str | None):
    """None for blank text, 17 nulls for text that is not one JSON object, else the fields."""
    if text is None or text.strip(" \t\r\n") == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return NULL_INVOICE
    if not isinstance(obj, dict):
        return NULL_INVOICE
    return convert(obj, INVOICE_SCHEMA)


def decode_value(raw: bytes | None):
    if raw is None or len(raw) == 0:
        return None
    return parse_invoice(bytes(raw).decode("utf-8", "replace")) or NULL_INVOICE


def decode_key(raw: bytes | None):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def ident(value):
    """Identity form of a payload: NaN made comparable (NaN equals NaN)."""
    if isinstance(value, tuple):
        return tuple(ident(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def latest_per_identity(rows):
    """rows: (key, value, topic, ts). Latest row per non-null identity; others unchanged."""
    best, rest = {}, []
    for key, value, topic, ts in rows:
        if key is None or value is None:
            rest.append((key, value, topic, ts))
            continue
        k = (key, ident(value))
        if k not in best or (ts, topic) > (best[k][3], best[k][2]):
            best[k] = (key, value, topic, ts)
    return list(best.values()) + rest


def merge(target, batch):
    batch = latest_per_identity(batch)
    by_id = {(k, ident(v)): (t, ts) for k, v, t, ts in batch if k is not None and v is not None}
    out, matched = [], set()
    for key, value, topic, ts in target:
        k = (key, ident(value)) if key is not None and value is not None else None
        if k is not None and k in by_id:
            matched.add(k)
            out.append((key, value) + by_id[k])
        else:
            out.append((key, value, topic, ts))
    for key, value, topic, ts in batch:
        if key is None or value is None or (key, ident(value)) not in matched:
            out.append((key, value, topic, ts))
    return out


def flat_value(key, value, topic, ts):
    """A decoded message shown with its 17 payload fields as columns."""
    return (key,) + (value if value is not None else NULL_INVOICE) + (topic, ts)
