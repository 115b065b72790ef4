"""Classify JSON text against a declared schema without parsing it row by row in Python.

The text is parsed once into a VARIANT. The kind of every declared scalar
field is read with ``schema_of_variant`` and containers are tested by casting,
each once per row, in staged projections. A field is mistyped when it holds a
non-null value of the wrong kind:

* string fields take any scalar (string, number, boolean);
* int and bigint fields take a JSON integer within the type's range;
* double fields take any JSON number;
* struct fields take an object, array fields an array.

Unknown fields, and names that differ only in case, are not errors.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_RANGES = {
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}
_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"
# Closes a text under test. No text can hold the number, as each process draws its own.
END_MARK = secrets.randbelow(1 << 53)


def _member(v: Column, name: str, at: str = "$") -> Column:
    # Exact, case-sensitive member lookup; SQL NULL when absent.
    return F.try_variant_get(v, f"{at}['{name}']", "variant")


def closed(text: Column) -> Column:
    """The text as the first element of a JSON array whose second is an end mark.

    JSON parsers stop after the first value. Here that is the array, so text after an object, even text that
    closes the array itself, moves the mark or makes the array malformed.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"_end":{END_MARK}}}]'))


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def _scalar_facts(v: Column, dtype: T.DataType) -> Column:
    """A struct of what the checks need to know about one scalar value, computed once."""
    kind = F.schema_of_variant(v)
    facts = [kind.alias("kind"), F.is_variant_null(v).alias("is_null")]
    if isinstance(dtype, T.IntegerType):
        facts.append(F.try_variant_get(v, "$", "bigint").alias("as_long"))
    return F.struct(*facts)


def _scalar_bad(facts: Column, dtype: T.DataType) -> Column:
    kind = facts["kind"]
    if isinstance(dtype, T.StringType):
        bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    elif isinstance(dtype, T.IntegerType):
        lo, hi = _INT_RANGES[T.IntegerType]
        bad = ~((kind == F.lit("BIGINT")) & facts["as_long"].between(lo, hi))
    elif isinstance(dtype, T.LongType):
        bad = kind != F.lit("BIGINT")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = ~(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"))
    else:
        raise TypeError(f"no JSON kind rule for {dtype.simpleString()}")
    return F.coalesce(~facts["is_null"] & bad, F.lit(False))


def _struct_mismatch(v: Column, schema: T.StructType) -> Column:
    """True when ``v`` (a variant, SQL NULL when absent) is a non-null non-object, or
    one of its declared members is mistyped. Used inside lambdas and for nested structs."""
    obj = F.try_variant_get(v, "$", _OBJECT)
    present = v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))
    member_bad = _any([_value_mismatch(_member(v, f.name), f.dataType) for f in schema.fields])
    return F.coalesce(present & (obj.isNull() | member_bad), F.lit(False))


def _value_mismatch(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return _struct_mismatch(v, dtype)
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(v, "$", _ARRAY)
        present = v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))
        inner = dtype.elementType
        if isinstance(inner, T.StructType):
            element_bad = F.exists(elements, lambda e: _struct_mismatch(e, inner))
        else:
            element_bad = F.exists(F.transform(elements, lambda e: _scalar_facts(e, inner)),
                                   lambda f: _scalar_bad(f, inner))
        return F.coalesce(present & (elements.isNull() | element_bad), F.lit(False))
    return F.coalesce(v.isNotNull() & _scalar_bad(_scalar_facts(v, dtype), dtype), F.lit(False))


def with_json_problem(df: DataFrame, text_col: str, schema: T.StructType, out_col: str = "problem") -> DataFrame:
    """Add ``out_col``: 'null', 'empty', 'malformed', 'type_mismatch', or null when the text fits.

    'malformed' means not one JSON object. The variant and the members of the
    top-level object are each extracted once, in their own projection, so no
    work repeats inside the classification.

    The variant parser rejects repeated names, which are legal JSON. Only then is the text parsed
    again, as a map, in which the last of equal names counts.
    """
    text = F.col(text_col)
    opens = text.rlike("^[ \\t\\r\\n]*\\{")
    parsed = df.withColumn("_jv", F.when(opens, F.try_parse_json(closed(text))))
    again = lambda kind: F.when(opens & F.col("_jv").isNull(), F.from_json(closed(text), f"array<map<string,{kind}>>"))
    parsed = parsed.select("*", again("variant").alias("_jr"), again("string").alias("_js"))
    ended = (F.try_variant_get("_jv", "$[1]._end", "bigint") == END_MARK) | (F.get("_js", 1)["_end"] == str(END_MARK))
    repeated = lambda name: F.try_element_at(F.filter(F.map_entries(F.get("_jr", 0)), lambda e: e["key"] == name), F.lit(-1))["value"]
    members = parsed.select(*df.columns, F.coalesce(ended, F.lit(False)).alias("_jobj"), *[
        F.coalesce(_member(F.col("_jv"), f.name, "$[0]"), repeated(f.name)).alias(f"_jm{i}") for i, f in enumerate(schema.fields)])
    facts = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (T.StructType, T.ArrayType)):
            facts.append(_value_mismatch(F.col(f"_jm{i}"), f.dataType).alias(f"_jb{i}"))
        else:
            facts.append(_scalar_facts(F.col(f"_jm{i}"), f.dataType).alias(f"_jf{i}"))
    staged = members.select(*df.columns, "_jobj", *facts)
    flags = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (T.StructType, T.ArrayType)):
            flags.append(F.col(f"_jb{i}"))
        else:
            flags.append(F.col(f"_jf{i}").isNotNull() & _scalar_bad(F.col(f"_jf{i}"), f.dataType))
    problem = (F.when(text.isNull(), F.lit("null"))
               .when(text == F.lit(""), F.lit("empty"))
               .when(~F.col("_jobj"), F.lit("malformed"))
               .when(_any(flags), F.lit("type_mismatch")))
    return staged.select(*df.columns, problem.alias(out_col))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse text that is one JSON object; anything else gives a struct of nulls, null or empty text null."""
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.LongType())]))
    nothing = F.lit(None).cast(schema)
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    fields = lambda r: F.when(r.isNotNull(), F.struct(*[r[f.name].alias(f.name) for f in schema.fields]))
    # A lambda names the parsed array, which is then worked out once.
    one = F.transform(F.array(F.from_json(closed(text), marked)), lambda a: F.when(F.get(a, 1)["_end"] == END_MARK, fields(F.get(a, 0))))
    return F.when(text.isNull() | (text == ""), nothing).otherwise(F.coalesce(F.get(one, 0), nulls))


def is_blank(text: Column) -> Column:
    """True for a line that holds only JSON white space (space, tab, CR, LF) or nothing."""
    return text.rlike("^[ \\t\\r\\n]*\\z")


def keep_flagged(df: DataFrame, flag_col: str) -> DataFrame:
    """Rows whose ``flag_col`` is not null.

    A plain filter on a computed column is pushed below the projection that
    computes it and inlined there, which would evaluate the whole
    classification twice per row. Emitting each row zero or one times from a
    generator keeps the classification computed once.
    """
    others = [c for c in df.columns if c != flag_col]
    once = F.when(F.col(flag_col).isNotNull(), F.array(F.col(flag_col))).otherwise(
        F.array().cast(T.ArrayType(df.schema[flag_col].dataType)))
    return df.select(*others, F.explode(once).alias(flag_col))
