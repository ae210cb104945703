"""Document preparation: numbering, line enrichment, order totals.

These steps turn raw order extracts into display-ready documents: gap-free
order numbers, renumbered line positions, derived line attributes and order
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.operators.ranking import global_row_number
from procura.plans.common_sql import with_documents
from procura.sources.extracts import Extracts, load_extracts


def order_numbers(ex: Extracts, prefix: str = "45", width: int = 8) -> DataFrame:
    """Gap-free sequence by order date (ties by id) and the display number.

    The number is ``prefix`` followed by the sequence zero-padded to at least
    ``width`` digits; longer sequences are never truncated.
    """
    hdr = D.current_headers(ex.po_header).select("po_id", "order_date")
    ranked = global_row_number(hdr, [F.col("order_date").asc(), F.col("po_id").asc()], "seq")
    return ranked.select(
        "po_id", "order_date", F.col("seq").cast("long"),
        F.format_string(f"{prefix}%0{width}d", F.col("seq")).alias("po_number"),
    )


def number_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free display numbers '45' + zero-padded rank by order date."""
    return order_numbers(load_extracts(spark, folder))


NUMBER_ORDERS_SQL = with_documents(
    """
r AS (SELECT po_id, order_date, row_number() OVER (ORDER BY order_date, po_id) AS seq FROM hdr)
SELECT po_id, order_date, seq::BIGINT AS seq, '45' || lpad(seq::VARCHAR, greatest(8, length(seq::VARCHAR))::INTEGER, '0') AS po_number
FROM r
"""
)


def item_numbers(ex: Extracts, step: int = 10, width: int = 5) -> DataFrame:
    """Lines renumbered step, 2 x step, ... within each order, with padded code."""
    lines = ex.po_item.select("po_id", "item_no").distinct()
    # Windows per order see that order's lines only.
    position = F.row_number().over(Window.partitionBy("po_id").orderBy("item_no"))
    numbered = lines.withColumn("new_item_no", (position * step).cast("int"))
    return numbered.select(
        "po_id", "item_no", "new_item_no", F.format_string(f"%0{width}d", "new_item_no").alias("item_code")
    )


def number_items(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each order renumbered 10, 20, 30 ... with a five-digit code."""
    return item_numbers(load_extracts(spark, folder))


NUMBER_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT po_id, item_no FROM po_item),
n AS (SELECT po_id, item_no, (10 * row_number() OVER (PARTITION BY po_id ORDER BY item_no))::INTEGER AS new_item_no FROM l)
SELECT po_id, item_no, new_item_no, lpad(new_item_no::VARCHAR, greatest(5, length(new_item_no::VARCHAR))::INTEGER, '0') AS item_code
FROM n
"""


def enriched_items(ex: Extracts, bulk_prefix: str = "RM") -> DataFrame:
    """Distinct lines with material group, unit, line value and header plant."""
    hdr = D.current_headers(ex.po_header).select("po_id", F.col("plant").alias("header_plant"))
    items = D.valued_items(ex.po_item).join(hdr, "po_id", "left")
    return items.select(
        "po_id", "item_no", "material_id",
        C.material_group("material_id").alias("material_group"),
        C.unit_of_measure("material_id", bulk_prefix).alias("unit"),
        "quantity", "unit_price", "item_value", "header_plant",
    )


def enrich_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with material group, unit, line value and header plant."""
    return enriched_items(load_extracts(spark, folder))


ENRICH_ITEMS_SQL = with_documents(
    """
SELECT vitems.po_id, vitems.item_no, vitems.material_id,
  CASE WHEN vitems.material_id IS NULL THEN NULL WHEN strpos(vitems.material_id, '-') > 0
       THEN substr(vitems.material_id, 1, strpos(vitems.material_id, '-') - 1) ELSE vitems.material_id END AS material_group,
  CASE WHEN starts_with(vitems.material_id, 'RM') THEN 'KG' ELSE 'EA' END AS unit,
  vitems.quantity, vitems.unit_price, vitems.item_value, hdr.plant AS header_plant
FROM vitems LEFT JOIN hdr USING (po_id)
"""
)


def totals(ex: Extracts) -> DataFrame:
    """Per current header: distinct line count and order value."""
    hdr = D.current_headers(ex.po_header).select("po_id")
    values = D.order_values(D.valued_items(ex.po_item))
    out = hdr.join(values, "po_id", "left")
    return out.select(
        "po_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "po_value"
    )


def po_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net value of every order and its line count."""
    return totals(load_extracts(spark, folder))


PO_TOTALS_SQL = with_documents(
    """
SELECT hdr.po_id, coalesce(ovals.n_lines, 0)::BIGINT AS n_lines, ovals.po_value
FROM hdr LEFT JOIN ovals USING (po_id)
"""
)


def received_order_lines(ex: Extracts) -> DataFrame:
    """All distinct lines of orders with at least one goods movement."""
    received = ex.goods_receipt.select("po_id").filter(F.col("po_id").isNotNull())
    return D.unique_items(ex.po_item).join(received, "po_id", "left_semi").select(
        "po_id", "item_no", "material_id", "quantity", "unit_price", "plant"
    )


def received_po_items(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the orders that have at least one goods movement."""
    return received_order_lines(load_extracts(spark, folder))


RECEIVED_PO_ITEMS_SQL = """
SELECT DISTINCT po_id, item_no, material_id, quantity, unit_price, plant FROM po_item
WHERE po_id IN (SELECT po_id FROM goods_receipt WHERE po_id IS NOT NULL)
"""
