"""Invoice operators: parse landed JSON lines, validate, flatten, filter and summarise.

Parsing follows the JSON reader's permissive rules: a blank line gives no row,
a line that is not a JSON object gives a row of nulls, fields match by exact
name and unknown fields are ignored, and a value that does not convert to its
declared type becomes null on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.json_checks import is_blank, keep_flagged, parse_object, with_json_problem
from rillet.schemas import INVOICE_FIELDS, INVOICE_SCHEMA


def parse_json_lines(df: DataFrame, line_col: str = "line", schema: T.StructType = INVOICE_SCHEMA,
                     keep: list[str] | None = None) -> DataFrame:
    """Parse a column of JSON lines into the declared fields; blank lines give no row.

    Works on a table of landed lines and on ``spark.read.text`` /
    ``spark.readStream.text`` output alike (use ``line_col='value'``).
    """
    keep = keep or []
    # A blank line is one without any JSON token (only space, tab, CR, LF);
    # malformed text still parses, to a struct of nulls. Testing blankness
    # with a pattern keeps the parse out of the filter, so each line is
    # parsed once, and only for the fields the query reads.
    lines = df.where(~is_blank(F.col(line_col)))
    parsed = lines.select(*keep, parse_object(F.col(line_col), schema).alias("_rec"))
    return parsed.select(*keep, *[F.col("_rec")[f.name].alias(f.name) for f in schema.fields])


def unnest(df: DataFrame, array_col: str, lift: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``array_col``; lift the fields of the ``lift`` structs and of
    the element to top level, unprefixed.

    A null or empty array gives no row, a null element a row of null element
    fields, and a null struct null lifted fields. Raises when two lifted
    fields would share a name.
    """
    schema = df.schema
    keep = keep if keep is not None else [
        f.name for f in schema.fields if f.name != array_col and f.name not in lift]
    names = list(keep)
    lifted: list[Column] = [F.col(c) for c in keep]
    for s in lift:
        for f in schema[s].dataType.fields:
            names.append(f.name)
            lifted.append(F.col(f"{s}.{f.name}").alias(f.name))
    element = schema[array_col].dataType.elementType
    for f in element.fields:
        names.append(f.name)
        lifted.append(F.col(f"_element.{f.name}").alias(f.name))
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattening would repeat column names: {clashes}")
    # A plain explode makes Spark filter on the array first, which would parse its JSON twice.
    exploded = df.select(*keep, *lift, F.posexplode_outer(array_col).alias("_place", "_element"))
    return exploded.where(F.col("_place").isNotNull()).select(*lifted)


def flatten_invoices(invoices: DataFrame) -> DataFrame:
    """25 columns per line item: 15 header fields, 5 address fields, 5 item fields."""
    return unnest(invoices, "InvoiceLineItems", ["DeliveryAddress"])


def invoices_where(invoices: DataFrame, condition: Column | str) -> DataFrame:
    """Invoices matching a caller's condition (a Column or a SQL expression)."""
    return invoices.where(condition)


def store_condition(store: str) -> Column:
    """StoreID equal to ``store`` exactly; a null StoreID never matches."""
    return F.col("StoreID") == F.lit(store)


def line_problems(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Every non-blank line with ``reason``: 'malformed', 'type_mismatch' or null when good."""
    lines = feed.where(~is_blank(F.col(line_col)))
    return with_json_problem(lines, line_col, INVOICE_SCHEMA, "reason")


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Bad landed lines: feed_id, file_name, line_no, reason, line."""
    lines = feed.select("feed_id", "file_name", "line_no", "line")
    return keep_flagged(line_problems(lines), "reason").select("feed_id", "file_name", "line_no", "reason", "line")


def line_item_total(invoices: DataFrame) -> DataFrame:
    """One row: ``line_items``, the summed sizes of the non-null item arrays (0 if none)."""
    sizes = F.when(F.col("InvoiceLineItems").isNotNull(), F.size("InvoiceLineItems")).otherwise(0)
    return invoices.agg(F.coalesce(F.sum(sizes), F.lit(0)).cast("bigint").alias("line_items"))


def store_invoice_counts(invoices: DataFrame) -> DataFrame:
    """Per StoreID: ``lines`` (rows) and ``invoices`` (distinct non-null InvoiceNumber).

    Two aggregations instead of a count-distinct: first per (store, invoice)
    so the hot store spreads over many tasks, then per store with a map-side
    partial count, so no task ever holds one store's invoices.
    """
    # Null stores are dropped after aggregating (count(StoreID) is 0 only for
    # the null group): a filter on StoreID would be pushed into the JSON
    # parse of a lazily parsed input and run it twice.
    per_invoice = invoices.groupBy("StoreID", "InvoiceNumber").agg(F.count(F.lit(1)).alias("_lines"))
    per_store = per_invoice.groupBy("StoreID").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count("InvoiceNumber").cast("bigint").alias("invoices"),
        F.count("StoreID").alias("_present"))
    return per_store.where(F.col("_present") > 0).drop("_present")


def item_sum(field: str, dtype: str) -> Column:
    """Sum of a field's non-null values over an invoice's line items; null when there are none."""
    return F.aggregate("InvoiceLineItems", F.lit(None).cast(dtype),
                       lambda acc, x: F.when(x[field].isNull(), acc)
                       .otherwise(F.coalesce(acc, F.lit(0).cast(dtype)) + x[field]))


def line_items_per_store(invoices: DataFrame) -> DataFrame:
    """Per StoreID: line items, summed ItemQty and summed TotalValue of its invoices' items.

    Sums are taken over each invoice's array first, so no rows are exploded;
    the per-store aggregation is then partial on the map side. Sums of
    non-null values are null when there are none.
    """
    per_invoice = (invoices.where(F.col("StoreID").isNotNull() & (F.size("InvoiceLineItems") > 0))
                   .select("StoreID", F.size("InvoiceLineItems").alias("_n"),
                           item_sum("ItemQty", "bigint").alias("_qty"),
                           item_sum("TotalValue", "double").alias("_value")))
    return per_invoice.groupBy("StoreID").agg(
        F.sum("_n").cast("bigint").alias("line_items"),
        F.sum("_qty").cast("bigint").alias("quantity"),
        F.sum("_value").alias("total_value"))


def approx_distinct_cards(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per StoreID: ``cards_estimate``, a HyperLogLog++ estimate of distinct CustomerCardNo.

    Sketches are built per task and merged, so a hot store costs no more
    memory than any other.
    """
    return (invoices.where(F.col("StoreID").isNotNull()).groupBy("StoreID")
            .agg(F.approx_count_distinct("CustomerCardNo", rsd).cast("bigint").alias("cards_estimate")))


def _version_counts(invoices: DataFrame) -> DataFrame:
    """Rows per distinct content (all 17 fields; nulls equal, arrays in order)."""
    return (invoices.where(F.col("InvoiceNumber").isNotNull())
            .groupBy(*INVOICE_FIELDS).agg(F.count(F.lit(1)).alias("_copies")))


def duplicate_groups(invoices: DataFrame) -> DataFrame:
    """Groups of identical rows with at least two members: invoice_number, copies."""
    return (_version_counts(invoices).where(F.col("_copies") >= 2)
            .select(F.col("InvoiceNumber").alias("invoice_number"),
                    F.col("_copies").cast("bigint").alias("copies")))


def reissued_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice numbers landed with more than one distinct content: invoice_number, versions, rows."""
    return (_version_counts(invoices).groupBy("InvoiceNumber")
            .agg(F.count(F.lit(1)).cast("bigint").alias("versions"),
                 F.sum("_copies").cast("bigint").alias("rows"))
            .where(F.col("versions") >= 2)
            .select(F.col("InvoiceNumber").alias("invoice_number"), "versions", "rows"))


def invoice_versions(invoices: DataFrame, order_col: str, time_field: str) -> DataFrame:
    """Each invoice's successive contents: the 17 fields, ``version`` from 1, ``valid_from`` and ``valid_to``.

    ``order_col`` is a struct that puts an invoice's rows in order, and ``time_field`` its field with the time. Rows equal to
    the one before them are left out twice: first within each hour, which spreads an invoice that is resent very
    often over many tasks, then between the rows that remain.
    """
    content = F.struct(*INVOICE_FIELDS)
    # A filter on the number would parse lazily parsed lines twice.
    numbered = keep_flagged(invoices.select(F.col("InvoiceNumber").alias("_number"), content.alias("_content"), order_col), "_number")
    time = F.col(f"{order_col}.{time_field}")

    def changed(rows: DataFrame, *parts: Column) -> DataFrame:
        before = F.lag(F.struct("_content")).over(Window.partitionBy("_number", *parts).orderBy(order_col))
        return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct("_content"))).drop("_before")

    versions = changed(changed(numbered, F.date_trunc("hour", time)))
    each = Window.partitionBy("_number").orderBy(order_col)
    return versions.select("_content", F.row_number().over(each).cast("bigint").alias("version"), time.alias("valid_from"),
                           F.lead(time).over(each).alias("valid_to")).select("_content.*", "version", "valid_from", "valid_to")
