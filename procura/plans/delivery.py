"""Delivery reports over the document flow: lead times, SLA zones, aging.

The flow is one row per order line of a current header.  Reports that only
need delivery data use :func:`procura.operators.documents.flow_lines`, which
skips the invoice join.  Fixed-size outputs (zones, histogram days, SLA
candidates, age buckets) are produced by left-joining the aggregate onto a
literal key table, so empty groups still appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.operators.flow import extracts_as_of, flow_of
from procura.plans.common_sql import ZONE_SQL, with_documents
from procura.session import shared_folder
from procura.sources import tables
from procura.sources.extracts import Extracts, load_extracts

# -- document flow -----------------------------------------------------------


def document_flow(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Build the item-level document flow, write it and return the written rows.

    ``table_root`` defaults to ``tables/document_flow`` under the shared
    folder; each run has a folder of its own there.
    """
    root = table_root or f"{shared_folder(spark)}/procura/tables/document_flow"
    return tables.write_run(flow_of(load_extracts(spark, folder)), root)


DOCUMENT_FLOW_SQL = with_documents(
    f"""
SELECT hdr.po_id, vitems.item_no, hdr.vendor_id, hdr.purch_org, hdr.plant AS plant_hdr,
  hdr.doc_type, hdr.order_date, hdr.currency, ovals.po_value, vitems.material_id,
  CASE WHEN vitems.material_id IS NULL THEN NULL
       WHEN strpos(vitems.material_id, '-') > 0
       THEN substr(vitems.material_id, 1, strpos(vitems.material_id, '-') - 1)
       ELSE vitems.material_id END AS material_group,
  CASE WHEN starts_with(vitems.material_id, 'RM') THEN 'KG' ELSE 'EA' END AS unit,
  vitems.quantity, vitems.unit_price, vitems.item_value, vitems.plant AS plant_itm,
  grd.gr_date, finv.invoice_date, finv.invoice_amount, finv.invoice_status,
  CAST(date_diff('day', hdr.order_date, grd.gr_date) AS INTEGER) AS lead_time_days,
  grd.gr_date IS NOT NULL AS is_gr_posted,
  finv.invoice_date IS NOT NULL AS is_invoiced,
  coalesce(date_diff('day', hdr.order_date, grd.gr_date) <= 7, false) AS is_sla_met,
  {ZONE_SQL.replace('lead_time_days', "date_diff('day', hdr.order_date, grd.gr_date)")} AS sla_zone
FROM hdr JOIN vitems USING (po_id)
LEFT JOIN ovals USING (po_id)
LEFT JOIN grd ON grd.po_id = vitems.po_id AND grd.item_no = vitems.item_no
LEFT JOIN finv ON finv.po_id = hdr.po_id
"""
)


def flow_as_of(spark: SparkSession, folder: str, moment="2025-07-01 00:00:00") -> DataFrame:
    """The document flow as known at ``moment`` (a timestamp, UTC).

    Header versions changed, movements entered and invoices entered after
    the moment are left out; order lines are used whole.
    """
    return flow_of(extracts_as_of(load_extracts(spark, folder), moment))


def _as_of_views(moment: str) -> str:
    t = f"TIMESTAMPTZ '{moment}+00'"
    return f"""
po_header AS (SELECT * FROM po_header WHERE changed_at <= {t}),
goods_receipt AS (SELECT * FROM goods_receipt WHERE entered_at <= {t}),
invoice_header AS (SELECT * FROM invoice_header WHERE entered_at <= {t}),
"""


FLOW_AS_OF_SQL = "WITH " + _as_of_views("2025-07-01 00:00:00") + DOCUMENT_FLOW_SQL[len("WITH "):]

# -- delivered lines and zones ----------------------------------------------


def delivered(ex: Extracts) -> DataFrame:
    """Flow lines with a receipt date, with lead time and SLA zone."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("gr_date").isNotNull()
    )
    return lines.select(
        "po_id", "item_no", "vendor_id", "order_date", "gr_date", "lead_time_days",
        C.sla_met("lead_time_days").alias("is_sla_met"),
        C.sla_zone("lead_time_days").alias("sla_zone"),
    )


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The flow lines that have a goods receipt."""
    return delivered(load_extracts(spark, folder))


DELIVERED_LINES_SQL = with_documents(
    f"""
SELECT po_id, item_no, vendor_id, order_date, gr_date, lead_time_days,
  lead_time_days <= 7 AS is_sla_met, {ZONE_SQL} AS sla_zone
FROM fl WHERE gr_date IS NOT NULL
"""
)


def _literal_keys(spark: SparkSession, name: str, values: list, type_name: str) -> DataFrame:
    """A small fixed key table; its size is set by the caller, not the data."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_name}")


def zone_counts(ex: Extracts) -> DataFrame:
    """Lines and share per SLA zone; always the four zones."""
    spark = ex.spark
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt)
    counts = lines.groupBy(C.sla_zone("lead_time_days").alias("sla_zone")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    zones = F.broadcast(_literal_keys(spark, "sla_zone", list(C.ZONES), "string"))
    out = zones.join(counts, "sla_zone", "left").withColumn(
        "n_lines", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    )
    total = F.sum("n_lines").over(Window.partitionBy())  # four rows
    return out.select("sla_zone", "n_lines", C.percent("n_lines", total).alias("pct"))


def sla_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of flow lines in each SLA zone, open lines included."""
    return zone_counts(load_extracts(spark, folder))


SLA_ZONE_COUNTS_SQL = with_documents(
    f"""
z AS (SELECT unnest(['on_time', 'at_risk', 'breach', 'open']) AS sla_zone),
c AS (SELECT {ZONE_SQL} AS sla_zone, count(*) AS n FROM fl GROUP BY 1)
SELECT z.sla_zone, coalesce(n, 0)::BIGINT AS n_lines,
  (100.0 * coalesce(n, 0) / nullif((SELECT count(*) FROM fl), 0))::DOUBLE AS pct
FROM z LEFT JOIN c USING (sla_zone)
"""
)


def plant_zones(ex: Extracts) -> DataFrame:
    """Lines per (line plant, zone) plus a per-plant total with zone null."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).withColumn(
        "sla_zone", C.sla_zone("lead_time_days")
    )
    rolled = lines.rollup("plant", "sla_zone").agg(
        F.count(F.lit(1)).alias("n_lines"), F.grouping_id().alias("_g")
    )
    return rolled.filter("_g < 3").select("plant", "sla_zone", F.col("n_lines").cast("long"))


def plant_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flow lines per receiving plant and SLA zone, with each plant's total."""
    return plant_zones(load_extracts(spark, folder))


PLANT_ZONE_COUNTS_SQL = with_documents(
    f"""
z AS (SELECT plant, {ZONE_SQL} AS sla_zone FROM fl)
SELECT plant, sla_zone, count(*)::BIGINT AS n_lines FROM z GROUP BY plant, sla_zone
UNION ALL
SELECT plant, NULL, count(*)::BIGINT FROM z GROUP BY plant
"""
)


def histogram(ex: Extracts, first_day: int = 1, last_day: int = 26) -> DataFrame:
    """Delivered lines per whole lead-time day, every day of the range."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("lead_time_days").between(first_day, last_day)
    )
    counts = lines.groupBy("lead_time_days").agg(F.count(F.lit(1)).alias("n_lines"))
    days = ex.spark.range(first_day, last_day + 1).select(F.col("id").cast("int").alias("lead_time_days"))
    out = F.broadcast(days).join(counts, "lead_time_days", "left")
    return out.select(
        "lead_time_days",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        C.sla_zone("lead_time_days").alias("sla_zone"),
    )


def lead_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order lines per lead-time day 1..26 with the day's zone."""
    return histogram(load_extracts(spark, folder))


LEAD_TIME_HISTOGRAM_SQL = with_documents(
    f"""
d AS (SELECT range::INTEGER AS lead_time_days FROM range(1, 27)),
c AS (SELECT lead_time_days, count(*) AS n FROM fl WHERE gr_date IS NOT NULL GROUP BY 1)
SELECT d.lead_time_days, coalesce(n, 0)::BIGINT AS n_lines, {ZONE_SQL} AS sla_zone
FROM d LEFT JOIN c USING (lead_time_days)
"""
)


def what_if(ex: Extracts, max_days: int = 30) -> DataFrame:
    """On-time count and rate for every candidate SLA of 1..``max_days`` days.

    Delivered lines are counted once per clamped lead time (0 for lead times
    of zero or less, ``max_days + 1`` beyond the range); a running sum over
    that bounded table gives every candidate at once, without pairing lines
    with candidates.
    """
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("gr_date").isNotNull()
    )
    bucket = F.greatest(F.least(F.col("lead_time_days"), F.lit(max_days + 1)), F.lit(0))
    counts = lines.groupBy(bucket.alias("sla_days")).agg(F.count(F.lit(1)).alias("n"))
    days = ex.spark.range(0, max_days + 2).select(F.col("id").cast("int").alias("sla_days"))
    filled = F.broadcast(days).join(counts, "sla_days", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )
    running = Window.orderBy("sla_days").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    out = filled.select(
        "sla_days",
        F.sum("n").over(running).cast("long").alias("n_on_time"),
        F.sum("n").over(total).alias("_total"),
    )
    return out.filter(F.col("sla_days").between(1, max_days)).select(
        "sla_days", "n_on_time", C.percent("n_on_time", "_total").alias("on_time_rate")
    )


def sla_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate for each candidate SLA from 1 to 30 days."""
    return what_if(load_extracts(spark, folder))


SLA_WHAT_IF_SQL = with_documents(
    """
d AS (SELECT range::INTEGER AS sla_days FROM range(1, 31)),
dl AS (SELECT lead_time_days FROM fl WHERE gr_date IS NOT NULL)
SELECT sla_days,
  (SELECT count(*) FROM dl WHERE lead_time_days <= sla_days)::BIGINT AS n_on_time,
  (100.0 * (SELECT count(*) FROM dl WHERE lead_time_days <= sla_days)
     / nullif((SELECT count(*) FROM dl), 0))::DOUBLE AS on_time_rate
FROM d
"""
)

# -- open lines -----------------------------------------------------------

# Age buckets of open order lines: (label, lowest age, highest age); None is
# unbounded.
OPEN_LINE_BUCKETS = [("0-7", None, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-90", 31, 90), (">90", 91, None)]


def _bucket_of(age, buckets) -> F.Column:
    expr = None
    for label, _low, high in buckets:
        cond = age <= high if high is not None else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def open_aging(ex: Extracts, as_of=None) -> DataFrame:
    """Open lines (no '101' movement) per age bucket, with open value.

    ``as_of`` defaults to the latest order date among current headers.
    """
    headers = D.current_headers(ex.po_header)
    if as_of is None:
        as_of = headers.agg(F.max("order_date")).first()[0]
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(F.col("gr_date").isNull())
    age = F.datediff(F.lit(as_of).cast("date"), F.col("order_date"))
    counts = lines.groupBy(_bucket_of(age, OPEN_LINE_BUCKETS).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_lines"), C.money_total(C.line_value()).alias("open_value")
    )
    buckets = F.broadcast(
        _literal_keys(ex.spark, "bucket", [b[0] for b in OPEN_LINE_BUCKETS], "string")
    )
    out = buckets.join(counts, "bucket", "left")
    return out.select(
        "bucket",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("open_value"), F.lit(0)).cast("decimal(38,2)").alias("open_value"),
    )


def open_po_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines not yet received, bucketed by days since ordering."""
    return open_aging(load_extracts(spark, folder))


OPEN_PO_AGING_SQL = with_documents(
    """
b AS (SELECT * FROM (VALUES ('0-7'), ('8-14'), ('15-30'), ('31-90'), ('>90')) t(bucket)),
o AS (
  SELECT date_diff('day', order_date, (SELECT max(order_date) FROM hdr)) AS age, item_value
  FROM fl WHERE gr_date IS NULL
),
c AS (
  SELECT CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30'
              WHEN age <= 90 THEN '31-90' ELSE '>90' END AS bucket,
         count(*) AS n, sum(item_value) AS v
  FROM o GROUP BY 1
)
SELECT b.bucket, coalesce(n, 0)::BIGINT AS n_lines, coalesce(v, 0)::DECIMAL(38,2) AS open_value
FROM b LEFT JOIN c USING (bucket)
"""
)


def overdue(ex: Extracts, days: int = 14, as_of=None) -> DataFrame:
    """Lines still without a '101' movement ``days`` after ordering.

    ``as_of`` defaults to the UTC date of the latest movement arrival, i.e.
    the moment up to which the movement stream has been consumed.
    """
    if as_of is None:
        as_of = ex.goods_receipt.agg(C.utc_date(F.max("entered_at"))).first()[0]
    as_of_col = F.lit(as_of).cast("date")
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt)
    late = lines.filter(
        F.col("gr_date").isNull() & (F.col("order_date") <= F.date_sub(as_of_col, days))
    )
    return late.select(
        "po_id", "item_no", "vendor_id", "order_date", "material_id", "quantity",
        F.datediff(as_of_col, F.col("order_date")).cast("int").alias("days_open"),
    )


def overdue_line_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without a goods receipt two weeks after ordering."""
    return overdue(load_extracts(spark, folder))


OVERDUE_LINE_ALERTS_SQL = with_documents(
    """
a AS (SELECT CAST(max(entered_at) AT TIME ZONE 'UTC' AS DATE) AS as_of FROM goods_receipt)
SELECT po_id, item_no, vendor_id, order_date, material_id, quantity,
  CAST(date_diff('day', order_date, (SELECT as_of FROM a)) AS INTEGER) AS days_open
FROM fl WHERE gr_date IS NULL AND order_date <= (SELECT as_of FROM a) - INTERVAL 14 DAY
"""
)


# -- delivery time curve -------------------------------------------------------


def delivered_share_by_age(ex: Extracts, as_of=None) -> DataFrame:
    """Per vendor and age in days: lines still awaited at that age, lines received, and the share delivered by then.

    A line that is still open counts as awaited up to its age on ``as_of``,
    by default the day of the latest receipt.  So recent orders neither
    flatter nor spoil a vendor's curve (the estimate is Kaplan and Meier's).
    Lines are counted per vendor and age first; the running figures then see
    at most one row for each day.
    """
    if as_of is None:
        as_of = ex.goods_receipt.filter("movement_type = '101'").agg(F.max("receipt_date")).first()[0]
    until = F.coalesce("gr_date", F.lit(as_of).cast("date"))
    age = F.greatest(C.days_between(until, "order_date"), F.lit(0))
    lines = D.flow_lines(ex.po_header, ex.po_item.select("po_id", "item_no"), ex.goods_receipt).filter("vendor_id is not null")
    counts = lines.groupBy("vendor_id", age.alias("days")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("gr_date").alias("n_received")
    )
    older = Window.partitionBy("vendor_id").orderBy(F.desc("days"))
    younger = Window.partitionBy("vendor_id").orderBy("days")
    received = counts.withColumn("at_risk", F.sum("n_lines").over(older)).filter("n_received > 0")
    still_open = F.product(1 - F.col("n_received") / F.col("at_risk")).over(younger)
    return received.select("vendor_id", "days", "at_risk", "n_received", (100 * (1 - still_open)).alias("pct_received"))


def delivery_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vendor's lines delivered within any number of days."""
    return delivered_share_by_age(load_extracts(spark, folder))


DELIVERY_TIME_CURVE_SQL = with_documents("""
WITH ages AS (
  SELECT DISTINCT po_id, item_no, vendor_id, gr_date,
    greatest(0, coalesce(gr_date, (SELECT max(receipt_date) FROM goods_receipt WHERE movement_type = '101')) - order_date) AS days
  FROM fl WHERE vendor_id IS NOT NULL
),
c AS (SELECT vendor_id, days, count(*) AS n, count(gr_date) AS received FROM ages GROUP BY vendor_id, days),
r AS (SELECT *, sum(n) OVER (PARTITION BY vendor_id ORDER BY days DESC) AS at_risk FROM c)
SELECT vendor_id, days::INTEGER AS days, at_risk::BIGINT AS at_risk, received AS n_received,
  100 * (1 - product(1 - received / at_risk) OVER (PARTITION BY vendor_id ORDER BY days)) AS pct_received
FROM r WHERE received > 0
""")


# -- inbound deliveries of the next weeks ---------------------------------------------

FORECAST_WEEKS = 4


def survival_by_age(lines: DataFrame, as_of: Column) -> list[float]:
    """Share of lines still awaited after each age in days, from 0 on, as known the day before ``as_of``.

    At most one figure for each day of the order history.
    """
    known = F.when(F.col("gr_date") < as_of, F.col("gr_date"))
    age = F.greatest(F.datediff(F.coalesce(known, F.date_sub(as_of, 1)), "order_date"), F.lit(0))
    counts = lines.groupBy(age.alias("age")).agg(F.count(F.lit(1)).alias("n"), F.count(known).alias("received")).orderBy("age").collect()
    at_risk, awaited, curve = sum(row["n"] for row in counts), 1.0, []
    for row in counts:
        curve += [awaited] * (row["age"] - len(curve))
        awaited *= 1 - row["received"] / at_risk
        at_risk -= row["n"]
        curve.append(awaited)
    return curve


def forecast_inbound(ex: Extracts, as_of: dt.date) -> DataFrame:
    """Open lines per plant expected, and later received, in each of the four weeks from ``as_of`` on.

    How long lines of earlier orders took gives the chance that a line of a
    certain age arrives in a given week; lines that have waited long are
    unlikely to come at all.  Chances are added up over a plant's open lines,
    which are counted by age first.
    """
    today = F.lit(as_of).cast("date")
    flow = D.flow_lines(ex.po_header, ex.po_item.select("po_id", "item_no", "plant"), ex.goods_receipt)
    flow = flow.select("plant", "order_date", "gr_date").filter(F.col("order_date") < today)
    curve = survival_by_age(flow, today)
    waiting = flow.filter(F.col("gr_date").isNull() | (F.col("gr_date") >= today)).withColumn("age", F.datediff(today, "order_date"))
    by_age = waiting.groupBy("plant", "age", "gr_date").agg(F.count(F.lit(1)).alias("n"))

    awaited_after = lambda age: F.get(F.lit([*curve, 0.0]), F.least(age, F.lit(max(len(curve) - 1, 0))))
    week = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS - 1)))
    start = F.date_add(today, 7 * F.col("week"))
    first = F.col("age") + 7 * F.col("week")
    chance = F.try_divide(awaited_after(first - 1) - awaited_after(first + 6), awaited_after(F.col("age") - 1))
    arrived = (F.col("gr_date") >= start) & (F.col("gr_date") < F.date_add(start, 7))
    return by_age.withColumn("week", week).groupBy("plant", start.alias("week_start")).agg(
        F.coalesce(F.sum(F.when(arrived, F.col("n"))), F.lit(0)).alias("n_received"),
        F.coalesce(F.sum(F.col("n") * chance), F.lit(0.0)).alias("n_expected"),
    )


def inbound_delivery_forecast(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Open order lines expected at each plant in each of the next four weeks."""
    return forecast_inbound(load_extracts(spark, folder), as_of)
