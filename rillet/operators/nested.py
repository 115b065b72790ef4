"""Work on tables of any nested schema by walking the schema, whatever its depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRY = "array<struct<field:string,value:string>>"


def _holds_structs(dtype: T.DataType) -> bool:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return isinstance(dtype, T.StructType)


def leaf_fields(dtype: T.DataType, path: str = "") -> list[str]:
    """Paths of all fields that are neither a struct nor an array of structs, names joined by periods."""
    if not _holds_structs(dtype):
        return [path]
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return [leaf for f in dtype.fields for leaf in leaf_fields(f.dataType, f"{path}.{f.name}" if path else f.name)]


def _as_text(value: Column, dtype: T.DataType) -> Column:
    """Text that is equal for equal values and differs for different ones."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(value == 0, "0.0").otherwise(value.cast("string"))  # 0.0 equals -0.0
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.when(value.isNotNull(), F.to_json(value))
    if isinstance(dtype, T.BinaryType):
        return F.hex(value)
    return value.cast("string")


def _entries(value: Column, dtype: T.DataType, path: str) -> Column:
    """Every place of every leaf below ``value``, as an array of its path and its value as text."""
    if not _holds_structs(dtype):
        return F.array(F.struct(F.lit(path).alias("field"), _as_text(value, dtype).alias("value")))
    if isinstance(dtype, T.ArrayType):
        below = F.flatten(F.transform(value, lambda e: _entries(e, dtype.elementType, path)))
        return F.coalesce(below, F.array().cast(ENTRY))
    return F.concat(*[_entries(value[f.name], f.dataType, f"{path}.{f.name}") for f in dtype.fields])


def profile_fields(df: DataFrame) -> DataFrame:
    """Per leaf field: ``places`` where it could stand, ``filled`` places and exact ``distinct_values``.

    Below an array there is a place for each element, null elements included. The table is read once, and equal values
    are counted together before they are shuffled, so a field that is nearly always alike costs little.
    """
    names = [name for f in df.schema.fields for name in leaf_fields(f.dataType, f.name)]
    places = df.select(F.explode(F.concat(*[_entries(F.col(f"`{f.name}`"), f.dataType, f.name) for f in df.schema.fields])).alias("e"))
    values = places.select("e.*").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    # A field below arrays that are all empty has no place, but a row all the same.
    unseen = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("field"),
                                             F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    return values.unionByName(unseen).groupBy("field").agg(
        F.sum("n").alias("places"), filled.alias("filled"), F.count("value").alias("distinct_values"))
