"""Declared schemas of the purchasing extracts.

Money is DECIMAL(18,2), business dates are DATE and arrival times are
TIMESTAMP (instants).  Ids are kept as the integers the extracts carry.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money over many rows.
MONEY_TOTAL = T.DecimalType(38, 2)

PO_HEADER = T.StructType(
    [
        T.StructField("po_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("purch_org", T.StringType()),
        T.StructField("plant", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

PO_ITEM = T.StructType(
    [
        T.StructField("po_id", T.LongType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("plant", T.StringType()),
    ]
)

GOODS_RECEIPT = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("receipt_line", T.IntegerType()),
        T.StructField("po_id", T.LongType()),
        T.StructField("item_no", T.IntegerType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("movement_type", T.StringType()),
        T.StructField("receipt_date", T.DateType()),
        T.StructField("plant", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

INVOICE_HEADER = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("po_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("posting_date", T.DateType()),
        T.StructField("invoice_amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("invoice_status", T.StringType()),
        T.StructField("vendor_ref", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

PAYMENT = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("payment_line", T.IntegerType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

VENDOR_TERMS = T.StructType(
    [
        T.StructField("terms_id", T.LongType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("net_days", T.IntegerType()),
        T.StructField("discount_days", T.IntegerType()),
        T.StructField("discount_pct", MONEY),
    ]
)

VENDOR_MASTER = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_on", T.DateType()),
    ]
)

MATERIAL_MASTER = T.StructType(
    [
        T.StructField("material_id", T.StringType()),
        T.StructField("material_group", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("base_unit", T.StringType()),
        T.StructField("price_low", MONEY),
        T.StructField("price_high", MONEY),
    ]
)

EXTRACTS = {
    "po_header": PO_HEADER,
    "po_item": PO_ITEM,
    "goods_receipt": GOODS_RECEIPT,
    "invoice_header": INVOICE_HEADER,
    "payment": PAYMENT,
    "vendor_terms": VENDOR_TERMS,
    "vendor_master": VENDOR_MASTER,
    "material_master": MATERIAL_MASTER,
}


def ddl(schema: T.StructType) -> str:
    """The columns of ``schema`` as text, to which a table may add more."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
