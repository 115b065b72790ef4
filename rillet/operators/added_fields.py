"""Bronze rows that keep what the declared schema lacks, so that fields can be declared later.

A line that holds undeclared fields, at any level, lands with its own text beside the declared fields. When more fields are
declared, such rows are parsed again from that text by the same rule as new lines. They then read as if the
fields had been declared from the start, whether or not the source files still exist. All other rows are read as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.json_checks import is_blank, parse_object

LINE = "landed_line"


def declare(schema: T.StructType, *added: T.StructField) -> T.StructType:
    """``schema`` with further fields. Raises if a name is taken, in whatever case, as tables can't tell them apart."""
    wider = T.StructType([*schema.fields, *added])
    names = [f.name.lower() for f in wider.fields] + [LINE]
    taken = sorted({n for n in names if names.count(n) > 1})
    if taken:
        raise ValueError(f"fields declared twice: {taken}")
    return wider


def bronze_schema(schema: T.StructType) -> T.StructType:
    """The stored columns: the declared fields and the text of lines that hold others."""
    return T.StructType([*schema.fields, T.StructField(LINE, T.StringType())])


def has_undeclared(text: Column, schema: T.StructType) -> Column:
    """Whether a JSON object has a field that ``schema`` lacks, itself or in a declared struct or array of structs."""
    found = F.coalesce(F.exists(F.json_object_keys(text), lambda name: ~name.isin(schema.fieldNames())), F.lit(False))
    inner = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.StructType)}
    lists = {f.name: f.dataType.elementType for f in schema.fields
             if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)}
    if not inner and not lists:
        return found
    texts = F.from_json(text, T.StructType([T.StructField(n, T.StringType()) for n in inner]
                                           + [T.StructField(n, T.ArrayType(T.StringType())) for n in lists]))

    def any_of(parts: Column, below: T.StructType) -> Column:
        return F.coalesce(F.exists(parts, lambda part: has_undeclared(part, below)), F.lit(False))

    def below(parts: Column) -> Column:
        return reduce(or_, [any_of(F.array(parts[n]), s) for n, s in inner.items()] + [any_of(parts[n], s) for n, s in lists.items()])

    return found | F.exists(F.array(texts), below)  # a lambda names the parsed texts, which are then worked out once


def parse_keeping_lines(lines: DataFrame, line_col: str, schema: T.StructType) -> DataFrame:
    """Parse JSON lines into the stored columns; blank lines give no row. Works on a table and on a stream."""
    line = F.col(line_col)
    parsed = lines.where(~is_blank(line)).select(
        parse_object(line, schema).alias("_rec"), F.when(has_undeclared(line, schema), line).alias(LINE))
    return parsed.select(*[F.col("_rec")[f.name].alias(f.name) for f in schema.fields], LINE)


def as_declared(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored rows with all fields of ``schema``, those declared after a row had landed included."""
    again = stored.select("*", parse_object(F.col(LINE), schema).alias("_again"))
    return again.select(*[F.when(F.col(LINE).isNotNull(), F.col("_again")[n]).otherwise(F.col(n)).alias(n) for n in schema.fieldNames()])
