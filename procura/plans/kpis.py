"""Headline purchasing KPIs: overall, per order month and per plant.

Each KPI is taken at its own grain: counts and ordered value from headers,
receipt rate, lead time and on-time rate from flow lines, invoiced amount
from invoices.  Money is never summed over the flow, where order values and
invoice amounts repeat on every line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.operators.combine import merge_one_row
from procura.plans.common_sql import with_documents
from procura.session import shared_folder
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL


def _delivery_stats() -> list:
    """Aggregates over flow lines carrying ``gr_date`` and ``lead_time_days``."""
    delivered = F.col("gr_date").isNotNull()
    return [
        F.count(F.lit(1)).alias("_n_lines"),
        F.count_if(delivered).alias("_n_delivered"),
        F.avg("lead_time_days").alias("avg_lead_time"),
        F.count_if(delivered & (F.col("lead_time_days") <= C.ON_TIME_DAYS)).alias("_n_on_time"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "gr_rate": C.percent("_n_delivered", "_n_lines"),
            "on_time_rate": C.percent("_n_on_time", "_n_delivered"),
        }
    )


def summarize(ex: Extracts) -> DataFrame:
    """The eight KPIs as one row."""
    headers = D.headers_with_values(ex.po_header, ex.po_item).agg(
        F.count(F.lit(1)).alias("n_pos"), C.money_total("po_value").alias("total_po_value")
    )
    items = D.unique_items(ex.po_item).agg(F.count(F.lit(1)).alias("n_items"))
    flow = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).agg(*_delivery_stats())
    invoiced = D.unique_invoices(ex.invoice_header, "invoice_amount").agg(
        C.money_total("invoice_amount").alias("invoiced_amount")
    )
    row = _rates(merge_one_row(headers, items, flow, invoiced))
    return row.select(
        F.col("n_pos").cast("long"),
        F.col("n_items").cast("long"),
        F.col("gr_rate").cast("double"),
        F.col("avg_lead_time").cast("double"),
        F.col("on_time_rate").cast("double"),
        F.col("total_po_value").cast(MONEY_TOTAL),
        F.col("invoiced_amount").cast(MONEY_TOTAL),
        (F.col("total_po_value") - F.col("invoiced_amount")).cast(MONEY_TOTAL).alias("open_exposure"),
    )


def write_summary(summary: DataFrame, results_folder: str) -> DataFrame:
    """Write the one-row summary as a new run under ``results_folder``.

    Each run gets its own folder, so earlier summaries stay; the returned
    DataFrame reads the written row back.
    """
    path = f"{results_folder.rstrip('/')}/kpi_summary/run_id={uuid.uuid4().hex}"
    summary.coalesce(1).write.mode("errorifexists").parquet(path)
    return summary.sparkSession.read.parquet(path)


def kpi_summary(spark: SparkSession, folder: str, results_folder: str | None = None) -> DataFrame:
    """One row: n_pos, n_items, gr_rate, avg_lead_time, on_time_rate,
    total_po_value, invoiced_amount and open_exposure, written to the results
    folder (by default ``results`` under the shared folder)."""
    root = results_folder or f"{shared_folder(spark)}/procura/results"
    return write_summary(summarize(load_extracts(spark, folder)), root)


KPI_SUMMARY_SQL = with_documents(
    """
SELECT *, (total_po_value - invoiced_amount)::DECIMAL(38,2) AS open_exposure FROM (SELECT
  (SELECT count(DISTINCT po_id) FROM po_header)::BIGINT AS n_pos,
  (SELECT count(*) FROM items)::BIGINT AS n_items,
  (SELECT 100.0 * count(gr_date) / nullif(count(*), 0) FROM fl)::DOUBLE AS gr_rate,
  (SELECT avg(lead_time_days) FROM fl WHERE gr_date IS NOT NULL)::DOUBLE AS avg_lead_time,
  (SELECT 100.0 * count_if(lead_time_days <= 7) / nullif(count(*), 0)
     FROM fl WHERE gr_date IS NOT NULL)::DOUBLE AS on_time_rate,
  (SELECT coalesce(sum(po_value), 0) FROM hv)::DECIMAL(38,2) AS total_po_value,
  (SELECT coalesce(sum(invoice_amount), 0) FROM invs)::DECIMAL(38,2) AS invoiced_amount
)
"""
)

# The display rows of the console summary: position, label, and how the
# value is written ('count', 'pct', 'days' or 'crore').
KPI_LABELS = [
    (1, "Purchase Orders Generated", "n_pos", "count"),
    (2, "Total Line Items", "n_items", "count"),
    (3, "GR Completion Rate", "gr_rate", "pct"),
    (4, "Avg. PO-to-GR Lead Time", "avg_lead_time", "days"),
    (5, "On-Time GR Rate (≤ 7 days)", "on_time_rate", "pct"),
    (6, "Total PO Value", "total_po_value", "crore"),
    (7, "Invoiced Amount", "invoiced_amount", "crore"),
    (8, "Open AP Exposure", "open_exposure", "crore"),
]


def _display(column: str, style: str):
    c = F.col(column)
    if style == "count":
        text = c.cast("string")
    elif style == "pct":
        text = F.concat(C.rounded_double_text(c, 1), F.lit("%"))
    elif style == "days":
        text = F.concat(C.rounded_double_text(c, 1), F.lit(" days"))
    else:
        text = C.rupee_crore_text(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(text)


def report_rows(kpis: DataFrame) -> DataFrame:
    """Eight (position, metric, value) rows from a one-row KPI summary."""
    entries = [
        F.struct(F.lit(pos).alias("position"), F.lit(label).alias("metric"),
                 _display(column, style).alias("value"))
        for pos, label, column, style in KPI_LABELS
    ]
    return kpis.select(F.inline(F.array(*entries))).select(
        F.col("position").cast("int"), F.col("metric").cast("string"), F.col("value").cast("string")
    )


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI summary as labelled display text, one row per KPI."""
    return report_rows(summarize(load_extracts(spark, folder)))


KPI_REPORT_SQL = (
    "WITH k AS (" + KPI_SUMMARY_SQL + """)
SELECT position::INTEGER AS position, metric, value FROM (
  SELECT 1 AS position, 'Purchase Orders Generated' AS metric, CAST(n_pos AS VARCHAR) AS value FROM k
  UNION ALL SELECT 2, 'Total Line Items', CAST(n_items AS VARCHAR) FROM k
  UNION ALL SELECT 3, 'GR Completion Rate', printf('%.1f', round_even(gr_rate, 1)) || '%' FROM k
  UNION ALL SELECT 4, 'Avg. PO-to-GR Lead Time', printf('%.1f', round_even(avg_lead_time, 1)) || ' days' FROM k
  UNION ALL SELECT 5, 'On-Time GR Rate (≤ 7 days)', printf('%.1f', round_even(on_time_rate, 1)) || '%' FROM k
  UNION ALL SELECT 6, 'Total PO Value', '₹' || printf('%.2f', round_even(total_po_value::DECIMAL(28,2) * 0.0000001, 2)) || ' Cr' FROM k
  UNION ALL SELECT 7, 'Invoiced Amount', '₹' || printf('%.2f', round_even(invoiced_amount::DECIMAL(28,2) * 0.0000001, 2)) || ' Cr' FROM k
  UNION ALL SELECT 8, 'Open AP Exposure', '₹' || printf('%.2f', round_even(open_exposure::DECIMAL(28,2) * 0.0000001, 2)) || ' Cr' FROM k
)"""
)


def monthly(ex: Extracts) -> DataFrame:
    """The KPIs per 'yyyy-MM' order month."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).withColumn("month", C.month_text("order_date"))
    per_order = hv.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_pos"), C.money_total("po_value").alias("po_value")
    )
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).withColumn(
        "month", C.month_text("order_date")
    )
    per_line = _rates(lines.groupBy("month").agg(*_delivery_stats()))
    invoiced = (
        D.unique_invoices(ex.invoice_header, "po_id", "invoice_amount")
        .join(hv.select("po_id", "month"), "po_id", "inner")
        .groupBy("month")
        .agg(C.money_total("invoice_amount").alias("invoiced"))
    )
    out = per_order.join(per_line, "month", "left").join(invoiced, "month", "left")
    invoiced_total = F.coalesce(F.col("invoiced"), F.lit(0)).cast(MONEY_TOTAL)
    return out.select(
        "month",
        F.col("n_pos").cast("long"),
        F.coalesce(F.col("_n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.col("gr_rate").cast("double"),
        F.col("avg_lead_time").cast("double"),
        F.col("on_time_rate").cast("double"),
        F.col("po_value").cast(MONEY_TOTAL),
        invoiced_total.alias("invoiced"),
        (F.col("po_value") - invoiced_total).cast(MONEY_TOTAL).alias("exposure"),
    )


def kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, receipt rate, lead time, on-time rate, ordered and
    invoiced value and exposure per order month."""
    return monthly(load_extracts(spark, folder))


KPI_BY_MONTH_SQL = with_documents(
    """
m_hdr AS (
  SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n_pos,
         coalesce(sum(po_value), 0) AS po_value
  FROM hv GROUP BY 1
),
m_fl AS (
  SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n_lines,
         count(gr_date) AS n_del, avg(lead_time_days) AS avg_lead,
         count_if(gr_date IS NOT NULL AND lead_time_days <= 7) AS n_ot
  FROM fl GROUP BY 1
),
m_inv AS (
  SELECT strftime(hv.order_date, '%Y-%m') AS month, sum(invs.invoice_amount) AS invoiced
  FROM invs JOIN hv USING (po_id) GROUP BY 1
)
SELECT m_hdr.month, n_pos::BIGINT AS n_pos, coalesce(n_lines, 0)::BIGINT AS n_lines,
  (100.0 * n_del / nullif(n_lines, 0))::DOUBLE AS gr_rate,
  avg_lead::DOUBLE AS avg_lead_time,
  (100.0 * n_ot / nullif(n_del, 0))::DOUBLE AS on_time_rate,
  po_value::DECIMAL(38,2) AS po_value,
  coalesce(invoiced, 0)::DECIMAL(38,2) AS invoiced,
  (po_value - coalesce(invoiced, 0))::DECIMAL(38,2) AS exposure
FROM m_hdr LEFT JOIN m_fl USING (month) LEFT JOIN m_inv USING (month)
"""
)


def by_plant(ex: Extracts) -> DataFrame:
    """The delivery KPIs and ordered value per header plant."""
    hv = D.headers_with_values(ex.po_header, ex.po_item)
    per_order = hv.groupBy("plant").agg(
        F.count(F.lit(1)).alias("n_pos"), C.money_total("po_value").alias("po_value")
    )
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).withColumnRenamed(
        "plant", "plant_itm"
    ).withColumnRenamed("plant_hdr", "plant")
    per_line = _rates(lines.groupBy("plant").agg(*_delivery_stats()))
    out = per_order.join(per_line, "plant", "left")
    return out.select(
        "plant",
        F.col("n_pos").cast("long"),
        F.coalesce(F.col("_n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.col("gr_rate").cast("double"),
        F.col("avg_lead_time").cast("double"),
        F.col("on_time_rate").cast("double"),
        F.col("po_value").cast(MONEY_TOTAL),
    )


def kpi_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt rate, lead time, on-time rate and ordered value per plant."""
    return by_plant(load_extracts(spark, folder))


KPI_BY_PLANT_SQL = with_documents(
    """
p_hdr AS (
  SELECT plant, count(*) AS n_pos, coalesce(sum(po_value), 0) AS po_value FROM hv GROUP BY 1
),
p_fl AS (
  SELECT plant_hdr AS plant, count(*) AS n_lines, count(gr_date) AS n_del,
         avg(lead_time_days) AS avg_lead,
         count_if(gr_date IS NOT NULL AND lead_time_days <= 7) AS n_ot
  FROM fl GROUP BY 1
)
SELECT p_hdr.plant, n_pos::BIGINT AS n_pos, coalesce(n_lines, 0)::BIGINT AS n_lines,
  (100.0 * n_del / nullif(n_lines, 0))::DOUBLE AS gr_rate,
  avg_lead::DOUBLE AS avg_lead_time,
  (100.0 * n_ot / nullif(n_del, 0))::DOUBLE AS on_time_rate,
  po_value::DECIMAL(38,2) AS po_value
FROM p_hdr LEFT JOIN p_fl USING (plant)
"""
)

__all__ = [
    "kpi_summary", "kpi_report", "kpi_by_month", "kpi_by_plant", "summarize", "report_rows",
    "KPI_SUMMARY_SQL", "KPI_REPORT_SQL", "KPI_BY_MONTH_SQL", "KPI_BY_PLANT_SQL",
]
