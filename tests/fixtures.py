"""A six-order purchasing fixture with hand-checked answers.

Made up for the tests.  It covers both SLA zone limits (7/8 and 14/15 days),
a leap day inside a lead time, a month without orders, a parked invoice, an
order without lines and a vendor missing from the master.
"""

import datetime as dt
from decimal import Decimal

from procura.sources import schemas
from procura.sources.extracts import Extracts

D = dt.date


def ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, 8, 0, 0)


HEADERS = [
    # po_id, vendor, order date
    (1, 1, D(2024, 1, 5)),
    (2, 1, D(2024, 1, 20)),
    (3, 2, D(2024, 2, 25)),
    (4, 2, D(2024, 4, 10)),
    (5, 3, D(2024, 5, 1)),
    (6, 1, D(2024, 5, 2)),
]

ITEMS = [
    # po_id, item_no, material, quantity, unit price
    (1, 10, "RM-STEEL", 10, "80.00"),
    (1, 20, "MRO-SPARE", 2, "250.50"),
    (2, 10, "RM-STEEL", 5, "90.00"),
    (3, 10, "PKG-CARTON", 100, "12.25"),
    (3, 20, "ELE-MOTOR", 1, "4000.00"),
    (4, 10, "RM-COPPER", 3, "450.00"),
    (5, 10, "MRO-SPARE", 4, "200.00"),
]

RECEIPTS = [
    # po_id, item_no, receipt date
    (1, 10, D(2024, 1, 12)),
    (1, 20, D(2024, 1, 12)),
    (2, 10, D(2024, 1, 28)),
    (3, 10, D(2024, 3, 10)),
    (3, 20, D(2024, 3, 10)),
    (4, 10, D(2024, 4, 25)),
]

INVOICES = [
    # invoice_id, po_id, invoice date, amount, status
    (901, 1, D(2024, 1, 15), "1290.00", ""),
    (903, 3, D(2024, 3, 12), "5300.00", "A"),
]

VENDORS = [(1, "Acme Steel Works"), (2, "Borealis"), (4, "Unused Supplies")]


def header_rows(headers=HEADERS):
    return [(po, v, "PO01", "IN01", "NB", d, "INR", ts(d)) for po, v, d in headers]


def item_rows(items=ITEMS):
    return [(po, no, m, q, Decimal(p), "IN01") for po, no, m, q, p in items]


def receipt_rows(receipts=RECEIPTS, movement="101"):
    return [
        (7000 + i, 1, po, no, None, 1, movement, d, "IN01", ts(d))
        for i, (po, no, d) in enumerate(receipts)
    ]


def invoice_rows(invoices=INVOICES):
    return [
        (iid, d.year, po, None, d, d, Decimal(a), "INR", st, f"REF-{iid}", ts(d))
        for iid, po, d, a, st in invoices
    ]


def extracts(spark, headers=None, items=None, receipts=None, invoices=None, vendors=None) -> Extracts:
    """The fixture as extracts; pass row lists to replace a table."""
    return Extracts(
        spark,
        po_header=spark.createDataFrame(headers if headers is not None else header_rows(), schemas.PO_HEADER),
        po_item=spark.createDataFrame(items if items is not None else item_rows(), schemas.PO_ITEM),
        goods_receipt=spark.createDataFrame(receipts if receipts is not None else receipt_rows(), schemas.GOODS_RECEIPT),
        invoice_header=spark.createDataFrame(invoices if invoices is not None else invoice_rows(), schemas.INVOICE_HEADER),
        vendor_master=spark.createDataFrame(
            [(v, n, "IN", D(2020, 1, 1)) for v, n in (vendors if vendors is not None else VENDORS)],
            schemas.VENDOR_MASTER,
        ),
        material_master=spark.createDataFrame([], schemas.MATERIAL_MASTER),
    )
