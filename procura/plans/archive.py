"""Archiving of finished orders together with all their documents.

An order is finished when its goods are received, invoiced and paid for.  Every
row of the five document tables then goes to the archive, by year of the order;
the rows of all other orders stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators import documents as D
from procura.plans.payments import paid_per_invoice
from procura.session import run_folder
from procura.sources.extracts import Extracts, load_extracts

TABLES = ("po_header", "po_item", "goods_receipt", "invoice_header", "payment")


def documents(ex: Extracts) -> dict[str, DataFrame]:
    """The rows of each document table, copies included; payments carry the ``po_id`` of their invoice."""
    of_invoice = D.unique_invoices(ex.invoice_header, "po_id").filter("po_id is not null")
    paying = ex.payment.filter("invoice_id is not null").join(of_invoice, "invoice_id", "left")
    payments = paying.unionByName(ex.payment.filter("invoice_id is null"), allowMissingColumns=True)
    return {name: getattr(ex, name) for name in TABLES} | {"payment": payments}


def holdups(ex: Extracts) -> DataFrame:
    """Per order what holds back its archiving (null when nothing does) and how many rows it has.

    Each table is shuffled by order once, for removing copies, counting and joining alike.
    """
    rows = {name: D.by_order(table).distinct() for name, table in documents(ex).items()}
    line = ["po_id", "item_no"]
    signed = F.when(F.col("movement_type") == "101", F.col("quantity")).when(F.col("movement_type") == "102", -F.col("quantity"))
    received = rows["goods_receipt"].groupBy(*line).agg(F.sum(signed).alias("received"))
    short = F.coalesce("received", F.lit(0)) < F.coalesce("quantity", F.lit(0))
    lines = rows["po_item"].join(received, line, "left").groupBy("po_id").agg(F.max(short).alias("short"))
    unpaid = F.coalesce("paid", F.lit(0)) != F.col("invoice_amount")
    bills = rows["invoice_header"].select("po_id", "invoice_id", "invoice_amount").join(paid_per_invoice(ex.payment), "invoice_id", "left").groupBy("po_id").agg(F.max(unpaid).alias("unpaid"))

    orders = D.current_headers(rows["po_header"]).select("po_id", "order_date").join(lines, "po_id", "left").join(bills, "po_id", "left")
    for name, table in rows.items():
        counted = table.groupBy("po_id").agg(F.count(F.lit(1)).alias(f"n_{name}"))
        orders = orders.join(counted, "po_id", "left")
    reason = F.when(F.col("short"), "not_received").when(F.col("unpaid").isNull(), "not_invoiced").when(F.col("unpaid"), "not_paid")
    n_rows = sum((F.coalesce(f"n_{name}", F.lit(0)) for name in TABLES), F.lit(0).cast("long"))
    return orders.select("po_id", "order_date", reason.alias("holdup"), n_rows.alias("n_rows"))


def write_archive(ex: Extracts, orders: DataFrame, root: str) -> None:
    """Write every row of the five tables once below ``root``: in ``place=archive`` by order year, or in ``place=remaining``."""
    finished = orders.filter("holdup is null").select("po_id", F.year("order_date").alias("order_year"))
    for name, rows in documents(ex).items():
        place = F.when(F.col("order_year").isNotNull(), "archive").otherwise("remaining")
        of_orders = D.by_order(rows).distinct().join(finished, "po_id", "left")
        others = rows.filter("po_id is null").distinct()
        placed = of_orders.unionByName(others, allowMissingColumns=True).withColumn("place", place)
        kept = placed.drop("po_id") if name == "payment" else placed
        kept.write.partitionBy("place", "order_year").parquet(f"{root}/{name}")


def order_archiving(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive finished orders and name what holds back each other order.

    Each run writes to a folder of its own, by default below the shared work
    folder, so a repeated run leaves no row twice.
    """
    ex = load_extracts(spark, folder)
    root = root or run_folder(spark, "order_archive")
    holdups(ex).write.parquet(f"{root}/orders")
    orders = spark.read.parquet(f"{root}/orders")
    write_archive(ex, orders, root)
    return orders


ORDER_ARCHIVING_SQL = """
WITH h AS (SELECT po_id, arg_max(order_date, changed_at) AS order_date FROM po_header GROUP BY po_id),
i AS (SELECT DISTINCT * FROM po_item), g AS (SELECT DISTINCT * FROM goods_receipt),
v AS (SELECT DISTINCT * FROM invoice_header), p AS (SELECT DISTINCT * FROM payment),
r AS (SELECT po_id, item_no, sum(CASE movement_type WHEN '101' THEN quantity WHEN '102' THEN -quantity END) AS q FROM g GROUP BY ALL),
short AS (SELECT DISTINCT po_id FROM i LEFT JOIN r USING (po_id, item_no) WHERE coalesce(q, 0) < coalesce(quantity, 0)),
paid AS (SELECT invoice_id, sum(amount + coalesce(discount, 0)) AS paid FROM p GROUP BY invoice_id),
unpaid AS (SELECT DISTINCT po_id FROM v LEFT JOIN paid USING (invoice_id) WHERE coalesce(paid, 0) <> invoice_amount),
n AS (
  SELECT po_id FROM (SELECT DISTINCT * FROM po_header) UNION ALL SELECT po_id FROM i UNION ALL SELECT po_id FROM g
  UNION ALL SELECT po_id FROM v UNION ALL SELECT v.po_id FROM p JOIN v USING (invoice_id)
),
c AS (SELECT po_id, count(*) AS n_rows FROM n WHERE po_id IS NOT NULL GROUP BY po_id)
SELECT po_id, order_date,
  CASE WHEN po_id IN (SELECT po_id FROM short) THEN 'not_received'
       WHEN po_id NOT IN (SELECT po_id FROM v WHERE po_id IS NOT NULL) THEN 'not_invoiced'
       WHEN po_id IN (SELECT po_id FROM unpaid WHERE po_id IS NOT NULL) THEN 'not_paid' END AS holdup, n_rows
FROM h JOIN c USING (po_id)
"""
