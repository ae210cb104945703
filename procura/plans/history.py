"""Reports on how documents unfold: routes of orders, and months restated by late documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.session import run_folder
from procura.sources.extracts import Extracts, load_extracts

# Events of an order, in the sequence in which those of one day are listed.
EVENTS = ["order", "change", "receipt", "reversal", "invoice", "credit", "payment"]


def order_events(ex: Extracts) -> DataFrame:
    """``po_id``, ``event`` and ``event_date``: what happened to each order, once per day."""
    versions = ex.po_header.select("po_id", "changed_at").distinct()
    created = versions.groupBy("po_id").agg(F.min("changed_at").alias("created_at"))
    changes = versions.join(created, "po_id").filter("changed_at > created_at")
    movement = F.when(F.col("movement_type") == "101", "receipt").when(F.col("movement_type") == "102", "reversal")
    billed = F.when(F.col("invoice_amount") < 0, "credit").otherwise("invoice")
    invoices = D.unique_invoices(ex.invoice_header, "po_id", "posting_date", "invoice_amount").filter("po_id is not null")
    payments = ex.payment.select("invoice_id", "payment_date").distinct().join(invoices, "invoice_id")

    def events(rows: DataFrame, name: Column, day: Column | str) -> DataFrame:
        return rows.select("po_id", name.alias("event"), C.col(day).alias("event_date"))

    return reduce(DataFrame.unionByName, [
        events(D.current_headers(ex.po_header), F.lit("order"), "order_date"),
        events(changes, F.lit("change"), C.utc_date("changed_at")),
        events(ex.goods_receipt, movement, "receipt_date").filter("event is not null"),
        events(invoices, billed, "posting_date"),
        events(payments, F.lit("payment"), "payment_date"),
    ]).distinct()


def variants(events: DataFrame) -> DataFrame:
    """How many orders took each route of events, and how long it lasts on average.

    Events of orders without a header are left out.
    """
    place = F.array_position(F.lit(EVENTS), F.col("event"))
    history = F.sort_array(F.collect_list(F.struct("event_date", place.alias("place"), "event")))
    orders = events.groupBy("po_id").agg(
        history.alias("history"), F.datediff(F.max("event_date"), F.min("event_date")).alias("days")
    ).filter(F.exists("history", lambda e: e["event"] == "order"))
    paths = orders.groupBy(F.array_join(F.col("history.event"), " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("n_pos"), F.avg("days").alias("avg_days")
    )
    total = events.filter("event = 'order'").count()
    return paths.select("path", "n_pos", C.percent("n_pos", F.lit(total)).alias("pct"), "avg_days")


def process_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct routes that orders take through their documents.

    The events are written to the shared work folder first.
    """
    table = f"{run_folder(spark, 'process_variants')}/events"
    order_events(load_extracts(spark, folder)).write.parquet(table)
    return variants(spark.read.parquet(table))


PROCESS_VARIANTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM po_header), i AS (SELECT DISTINCT * FROM invoice_header),
e AS (
  SELECT po_id, 1 AS k, 'order' AS n, arg_max(order_date, changed_at) AS d FROM h GROUP BY po_id
  UNION SELECT po_id, 2, 'change', changed_at::DATE FROM h
    WHERE changed_at > (SELECT min(changed_at) FROM po_header o WHERE o.po_id = h.po_id)
  UNION SELECT po_id, 3, 'receipt', receipt_date FROM goods_receipt WHERE movement_type = '101'
  UNION SELECT po_id, 4, 'reversal', receipt_date FROM goods_receipt WHERE movement_type = '102'
  UNION SELECT po_id, 5, 'invoice', posting_date FROM i WHERE invoice_amount >= 0
  UNION SELECT po_id, 6, 'credit', posting_date FROM i WHERE invoice_amount < 0
  UNION SELECT po_id, 7, 'payment', payment_date FROM payment JOIN i USING (invoice_id)
),
p AS (
  SELECT po_id, string_agg(n, ' > ' ORDER BY d, k) AS path, max(d) - min(d) AS days
  FROM e WHERE po_id IN (SELECT po_id FROM po_header) GROUP BY po_id
)
SELECT path, count(*) AS n_pos, 100.0 * count(*) / (SELECT count(*) FROM p) AS pct, avg(days) AS avg_days FROM p GROUP BY path
"""


def restated_months(ex: Extracts) -> DataFrame:
    """Received and invoiced value of each month as known at its end and now.

    A document was known if it had arrived before the next month began, in
    UTC.  Movements without a known line or price have no value, but count as
    late documents.
    """
    prices = ex.po_item.select("po_id", "item_no", "unit_price").distinct()
    moves = D.unique_movements(ex.goods_receipt, "po_id", "item_no", "quantity", "movement_type", "receipt_date", "entered_at")
    sign = F.when(F.col("movement_type") == "102", -1).otherwise(1)
    received = moves.join(prices, ["po_id", "item_no"], "left").select(
        F.col("receipt_date").alias("day"), "entered_at", C.line_value(sign * F.col("quantity")).alias("received")
    )
    invoiced = D.unique_invoices(ex.invoice_header, "posting_date", "invoice_amount", "entered_at").select(
        F.col("posting_date").alias("day"), "entered_at", F.col("invoice_amount").alias("invoiced")
    )
    known = C.utc_date("entered_at") <= F.last_day("day")
    at_close = lambda value: C.money_total(F.when(known, F.col(value)))
    return received.unionByName(invoiced, allowMissingColumns=True).groupBy(C.month_text("day").alias("month")).agg(
        at_close("received").alias("received_at_close"), C.money_total("received").alias("received_now"),
        at_close("invoiced").alias("invoiced_at_close"), C.money_total("invoiced").alias("invoiced_now"),
        F.count_if(~known).alias("n_late"),
    )


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How late documents restate the received and invoiced value of closed months."""
    return restated_months(load_extracts(spark, folder))


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH docs AS (
  SELECT receipt_date AS d, entered_at, CASE movement_type WHEN '102' THEN -1 ELSE 1 END * g.quantity * unit_price AS r, NULL AS i
  FROM (SELECT DISTINCT * FROM goods_receipt) g LEFT JOIN (SELECT DISTINCT po_id, item_no, unit_price FROM po_item) USING (po_id, item_no)
  UNION ALL SELECT posting_date, entered_at, NULL, invoice_amount FROM (SELECT DISTINCT * FROM invoice_header)
),
k AS (SELECT *, strftime(d, '%Y-%m') AS month, entered_at::TIMESTAMP < date_trunc('month', d) + INTERVAL 1 MONTH AS known FROM docs)
SELECT month, coalesce(sum(r) FILTER (known), 0)::DECIMAL(38,2) AS received_at_close, coalesce(sum(r), 0)::DECIMAL(38,2) AS received_now,
  coalesce(sum(i) FILTER (known), 0)::DECIMAL(38,2) AS invoiced_at_close, coalesce(sum(i), 0)::DECIMAL(38,2) AS invoiced_now,
  count(*) FILTER (NOT known) AS n_late
FROM k GROUP BY month
"""
