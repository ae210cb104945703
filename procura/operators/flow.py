"""The item-level document flow.

One row per order line whose order has a current header: the header's
attributes, the line, the line's first receipt, the order's first invoice,
and the derived lead time, status flags and SLA zone.  The joins are a chain
of equi-joins on ``po_id`` (and ``item_no`` for receipts); every side is
reduced to at most one row per join key first, so the flow never multiplies
lines whatever the number of receipts or invoices.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.sources.extracts import Extracts

FLOW_COLUMNS = [
    "po_id", "item_no", "vendor_id", "purch_org", "plant_hdr", "doc_type", "order_date",
    "currency", "po_value", "material_id", "material_group", "unit", "quantity",
    "unit_price", "item_value", "plant_itm", "gr_date", "invoice_date", "invoice_amount",
    "invoice_status", "lead_time_days", "is_gr_posted", "is_invoiced", "is_sla_met", "sla_zone",
]


def build_flow(
    po_header: DataFrame,
    po_item: DataFrame,
    goods_receipt: DataFrame,
    invoice_header: DataFrame,
    sla_days: int = C.ON_TIME_DAYS,
    at_risk_days: int = C.AT_RISK_DAYS,
    bulk_prefix: str = "RM",
) -> DataFrame:
    """The document flow with the columns of :data:`FLOW_COLUMNS`."""
    return assemble_flow(
        D.current_headers(po_header),
        po_item,
        D.line_receipt_dates(goods_receipt),
        D.first_invoices(invoice_header),
        sla_days, at_risk_days, bulk_prefix,
    )


def order_lines(headers: DataFrame, po_item: DataFrame, bulk_prefix: str = "RM") -> DataFrame:
    """Current headers joined to their distinct valued lines, with order value.

    Header and line plants are kept apart as ``plant_hdr`` and ``plant_itm``;
    orders without lines and lines without a header are dropped.
    """
    hdr = headers.select(
        "po_id", "vendor_id", "purch_org", F.col("plant").alias("plant_hdr"),
        "doc_type", "order_date", "currency",
    )
    items = D.valued_items(po_item).withColumnRenamed("plant", "plant_itm").withColumns(
        {
            "material_group": C.material_group("material_id"),
            "unit": C.unit_of_measure("material_id", bulk_prefix),
        }
    )
    values = D.order_values(items).select("po_id", "po_value")
    return hdr.join(items, "po_id", "inner").join(values, "po_id", "left")


def attach_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the order's first invoice (date, amount, status) to every line."""
    first = invoices.select("po_id", "invoice_date", "invoice_amount", "invoice_status")
    return lines.join(first, "po_id", "left")


def attach_receipts(lines: DataFrame, receipt_dates: DataFrame) -> DataFrame:
    """Add each line's first receipt date ``gr_date``; open lines stay."""
    return lines.join(receipt_dates.select("po_id", "item_no", "gr_date"), ["po_id", "item_no"], "left")


def delivery_status(flow: DataFrame, sla_days: int = C.ON_TIME_DAYS) -> DataFrame:
    """Add lead time and the receipt, invoice and SLA flags (never null)."""
    lead = C.days_between("gr_date", "order_date")
    return flow.withColumns(
        {
            "lead_time_days": lead,
            "is_gr_posted": F.col("gr_date").isNotNull(),
            "is_invoiced": F.col("invoice_date").isNotNull(),
            "is_sla_met": C.sla_met(lead, sla_days),
        }
    )


def sla_zones(flow: DataFrame, on_time_days: int = C.ON_TIME_DAYS, at_risk_days: int = C.AT_RISK_DAYS) -> DataFrame:
    """Add ``sla_zone`` from ``lead_time_days``: open, on_time, at_risk or breach."""
    return flow.withColumn("sla_zone", C.sla_zone("lead_time_days", on_time_days, at_risk_days))


def assemble_flow(
    headers: DataFrame,
    po_item: DataFrame,
    receipt_dates: DataFrame,
    invoices: DataFrame,
    sla_days: int = C.ON_TIME_DAYS,
    at_risk_days: int = C.AT_RISK_DAYS,
    bulk_prefix: str = "RM",
) -> DataFrame:
    """The flow from prepared parts.

    ``headers`` holds one current header per order, ``receipt_dates`` one
    ``gr_date`` per line and ``invoices`` one first invoice per order, so the
    same code serves a full build and an incremental refresh of a few orders.
    All joins on ``po_id`` come first and share the lines' partitioning by
    order; the receipt join on (``po_id``, ``item_no``) comes last, so the
    lines are shuffled once more at most.
    """
    lines = order_lines(headers, po_item, bulk_prefix)
    flow = attach_receipts(attach_invoices(lines, invoices), receipt_dates)
    return sla_zones(delivery_status(flow, sla_days), sla_days, at_risk_days).select(*FLOW_COLUMNS)


def flow_of(ex: Extracts, **options) -> DataFrame:
    """:func:`build_flow` over a set of extracts."""
    return build_flow(ex.po_header, ex.po_item, ex.goods_receipt, ex.invoice_header, **options)


def extracts_as_of(ex: Extracts, moment) -> Extracts:
    """The extracts as known at ``moment``: later header versions, movements
    and invoices are left out.  Order lines carry no arrival time and stay.

    A text without a zone is in UTC, whatever the session's time zone.
    """
    if isinstance(moment, str) and not re.search(r"([+-]\d\d:?\d\d|[A-Za-z])$", moment):
        moment = f"{moment} UTC"
    t = F.lit(moment).cast("timestamp")
    return ex.replace(
        po_header=ex.po_header.filter(F.col("changed_at") <= t),
        goods_receipt=ex.goods_receipt.filter(F.col("entered_at") <= t),
        invoice_header=ex.invoice_header.filter(F.col("entered_at") <= t),
    )
