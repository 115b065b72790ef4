"""Declared schemas. Every source is read against one of these; none is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Point-of-sale invoice as landed JSON: 15 header fields, a delivery address
# struct and an array of line items. All fields nullable.
INVOICE_SCHEMA: T.StructType = _struct(
    ("InvoiceNumber", _S), ("CreatedTime", _L), ("StoreID", _S), ("PosID", _S),
    ("CashierID", _S), ("CustomerType", _S), ("CustomerCardNo", _S), ("TotalAmount", _D),
    ("NumberOfItems", _I), ("PaymentMethod", _S), ("TaxableAmount", _D), ("CGST", _D),
    ("SGST", _D), ("CESS", _D), ("DeliveryType", _S),
    ("DeliveryAddress", _struct(("AddressLine", _S), ("City", _S), ("State", _S),
                                ("PinCode", _S), ("ContactNumber", _S))),
    ("InvoiceLineItems", T.ArrayType(_struct(("ItemCode", _S), ("ItemDescription", _S),
                                             ("ItemPrice", _D), ("ItemQty", _L),
                                             ("TotalValue", _D)), True)),
)
INVOICE_FIELDS: list[str] = INVOICE_SCHEMA.fieldNames()
ADDRESS_SCHEMA: T.StructType = INVOICE_SCHEMA["DeliveryAddress"].dataType
ITEM_SCHEMA: T.StructType = INVOICE_SCHEMA["InvoiceLineItems"].dataType.elementType
HEADER_FIELDS: list[str] = [
    f.name for f in INVOICE_SCHEMA.fields
    if not isinstance(f.dataType, (T.StructType, T.ArrayType))
]
ADDRESS_FIELDS: list[str] = ADDRESS_SCHEMA.fieldNames()
ITEM_FIELDS: list[str] = ITEM_SCHEMA.fieldNames()

# A record as a Kafka reader returns it.
TOPIC_RECORD_SCHEMA: T.StructType = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S), ("partition", _I),
    ("offset", _L), ("timestamp", T.TimestampType()), ("timestampType", _I))

# A decoded message as landed in the message table.
LANDED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", INVOICE_SCHEMA),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
