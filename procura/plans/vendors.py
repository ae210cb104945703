"""Vendor reports: scorecard, delivery statistics, exposure, GR/IR, links.

Vendors are those of current headers.  Every report aggregates per vendor
(or per vendor and month) with partial aggregation before the shuffle, so a
vendor holding a large share of orders adds work to no single task beyond
its pre-aggregated rows.  The vendor master is a dimension joined after
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.functions.text import name_key
from procura.operators import documents as D
from procura.operators.components import bipartite_components
from procura.plans.common_sql import with_documents
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL


def scorecard(ex: Extracts) -> DataFrame:
    """Spend, per-order receipt rate and short display name per vendor."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).filter(F.col("vendor_id").isNotNull())
    received = D.key_flag(ex.goods_receipt, ["po_id"], "_received")
    per_vendor = (
        hv.join(received, "po_id", "left")
        .groupBy("vendor_id")
        .agg(
            C.money_total("po_value").alias("spend"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("_received")).alias("_n_received"),
        )
    )
    first_word = F.regexp_extract(F.col("vendor_name"), r"(?U)^\s*(\S+)", 1)
    names = ex.vendor_master.select("vendor_id", first_word.alias("_word"))
    out = per_vendor.join(names, "vendor_id", "left")
    short = F.when(F.coalesce(F.col("_word"), F.lit("")) == "", F.col("vendor_id").cast("string")).otherwise(
        F.col("_word")
    )
    return out.select(
        "vendor_id", "spend", C.percent("_n_received", "_n").alias("gr_rate"), short.alias("short_name")
    )


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering vendor: spend, share of orders received, short name."""
    return scorecard(load_extracts(spark, folder))


VENDOR_SCORECARD_SQL = with_documents(
    """
s AS (
  SELECT vendor_id, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS spend,
    (100.0 * count_if(po_id IN (SELECT po_id FROM goods_receipt WHERE po_id IS NOT NULL)) / count(*))::DOUBLE AS gr_rate
  FROM hv WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT s.vendor_id, spend, gr_rate,
  CASE WHEN vm.vendor_name IS NULL OR trim(vm.vendor_name) = '' THEN CAST(s.vendor_id AS VARCHAR)
       ELSE regexp_extract(vm.vendor_name, '^\\s*(\\S+)', 1) END AS short_name
FROM s LEFT JOIN vendor_master vm USING (vendor_id)
"""
)


def lead_time_stats(ex: Extracts) -> DataFrame:
    """Lines, deliveries and lead-time statistics per vendor."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("vendor_id").isNotNull()
    )
    delivered = F.col("gr_date").isNotNull()
    out = lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(delivered).alias("n_delivered"),
        F.avg("lead_time_days").alias("avg_lead"),
        F.min("lead_time_days").alias("min_lead"),
        F.max("lead_time_days").alias("max_lead"),
        F.count_if(delivered & (F.col("lead_time_days") <= C.ON_TIME_DAYS)).alias("_n_on_time"),
    )
    return out.select(
        "vendor_id", F.col("n_lines").cast("long"), F.col("n_delivered").cast("long"),
        F.col("avg_lead").cast("double"), F.col("min_lead").cast("int"), F.col("max_lead").cast("int"),
        C.percent("_n_on_time", "n_delivered").alias("on_time_rate"),
    )


def vendor_lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: lines, delivered lines, mean/min/max lead time, on-time rate."""
    return lead_time_stats(load_extracts(spark, folder))


VENDOR_LEAD_TIME_STATS_SQL = with_documents(
    """
SELECT vendor_id, count(*)::BIGINT AS n_lines, count(gr_date)::BIGINT AS n_delivered,
  avg(lead_time_days)::DOUBLE AS avg_lead, min(lead_time_days)::INTEGER AS min_lead,
  max(lead_time_days)::INTEGER AS max_lead,
  (100.0 * count_if(gr_date IS NOT NULL AND lead_time_days <= 7) / nullif(count(gr_date), 0))::DOUBLE AS on_time_rate
FROM fl WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""
)


def rolling_on_time(ex: Extracts, months: int = 3) -> DataFrame:
    """Per vendor and receipt month: deliveries, on-time deliveries and the
    on-time rate over a trailing window of calendar months."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("gr_date").isNotNull() & F.col("vendor_id").isNotNull()
    )
    per_month = lines.groupBy("vendor_id", C.month_index("gr_date").alias("midx")).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(F.col("lead_time_days") <= C.ON_TIME_DAYS).alias("n_on_time"),
    )
    # Range frame over month numbers: missing months count as calendar months.
    w = Window.partitionBy("vendor_id").orderBy("midx").rangeBetween(-(months - 1), 0)
    return per_month.select(
        "vendor_id",
        C.month_text(C.month_from_index("midx")).alias("month"),
        F.col("n_delivered").cast("long"),
        F.col("n_on_time").cast("long"),
        C.percent(F.sum("n_on_time").over(w), F.sum("n_delivered").over(w)).alias("rolling_rate"),
    )


def vendor_rolling_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and receipt month: on-time deliveries and a 3-month rate."""
    return rolling_on_time(load_extracts(spark, folder))


VENDOR_ROLLING_ON_TIME_SQL = with_documents(
    """
m AS (
  SELECT vendor_id, year(gr_date) * 12 + month(gr_date) - 1 AS midx, strftime(gr_date, '%Y-%m') AS month,
    count(*) AS n_delivered, count_if(lead_time_days <= 7) AS n_on_time
  FROM fl WHERE gr_date IS NOT NULL AND vendor_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT vendor_id, month, n_delivered::BIGINT AS n_delivered, n_on_time::BIGINT AS n_on_time,
  (100.0 * sum(n_on_time) OVER w / sum(n_delivered) OVER w)::DOUBLE AS rolling_rate
FROM m WINDOW w AS (PARTITION BY vendor_id ORDER BY midx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
)


def exposure_by_vendor(ex: Extracts) -> DataFrame:
    """Ordered value, invoiced amount, exposure and uninvoiced orders per vendor."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).filter(F.col("vendor_id").isNotNull())
    invoiced = (
        D.unique_invoices(ex.invoice_header, "po_id", "invoice_amount")
        .filter(F.col("po_id").isNotNull())
        .groupBy("po_id")
        .agg(F.sum("invoice_amount").alias("_invoiced"))
    )
    out = hv.join(invoiced, "po_id", "left").groupBy("vendor_id").agg(
        C.money_total("po_value").alias("ordered"),
        C.money_total("_invoiced").alias("invoiced"),
        F.count_if(F.col("_invoiced").isNull()).alias("n_open_orders"),
    )
    return out.select(
        "vendor_id", "ordered", "invoiced",
        (F.col("ordered") - F.col("invoiced")).cast(MONEY_TOTAL).alias("exposure"),
        F.col("n_open_orders").cast("long"),
    )


def open_exposure_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: ordered value, invoiced amount and open exposure."""
    return exposure_by_vendor(load_extracts(spark, folder))


OPEN_EXPOSURE_BY_VENDOR_SQL = with_documents(
    """
pi AS (SELECT po_id, sum(invoice_amount) AS inv FROM invs WHERE po_id IS NOT NULL GROUP BY po_id)
SELECT vendor_id, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS ordered,
  coalesce(sum(inv), 0)::DECIMAL(38,2) AS invoiced,
  (coalesce(sum(po_value), 0) - coalesce(sum(inv), 0))::DECIMAL(38,2) AS exposure,
  count_if(inv IS NULL)::BIGINT AS n_open_orders
FROM hv LEFT JOIN pi USING (po_id) WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""
)


def lead_time_quantiles(ex: Extracts, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of lead time per vendor.

    ``percentile_approx`` keeps a bounded quantile summary per vendor and
    merges partial summaries, so it needs no sort of a vendor's lines; its
    rank error is at most n / ``accuracy``.
    """
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(
        F.col("gr_date").isNotNull() & F.col("vendor_id").isNotNull()
    )
    out = lines.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.percentile_approx("lead_time_days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "vendor_id", F.col("n_delivered").cast("long"),
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def lead_time_quantiles_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile lead time per vendor."""
    return lead_time_quantiles(load_extracts(spark, folder))


def material_breadth(ex: Extracts, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct materials per vendor (HyperLogLog++ sketches)."""
    hdr = D.current_headers(ex.po_header).select("po_id", "vendor_id").filter(F.col("vendor_id").isNotNull())
    pairs = ex.po_item.select("po_id", "material_id").filter(F.col("material_id").isNotNull()).join(hdr, "po_id")
    return pairs.groupBy("vendor_id").agg(
        F.approx_count_distinct("material_id", rsd).cast("long").alias("n_materials")
    )


def distinct_materials_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct materials ordered per vendor."""
    return material_breadth(load_extracts(spark, folder))


def reversal_rates(ex: Extracts) -> DataFrame:
    """Receipts, reversals, reversed quantity and reversal rate per vendor."""
    hdr = D.current_headers(ex.po_header).select("po_id", "vendor_id").filter(F.col("vendor_id").isNotNull())
    moves = D.unique_movements(ex.goods_receipt, "po_id", "movement_type", "quantity").join(hdr, "po_id")
    is_in = F.col("movement_type") == "101"
    is_out = F.col("movement_type") == "102"
    out = moves.groupBy("vendor_id").agg(
        F.count_if(is_in).alias("n_receipts"),
        F.count_if(is_out).alias("n_reversals"),
        F.coalesce(F.sum(F.when(is_out, F.col("quantity"))), F.lit(0)).alias("reversed_qty"),
    ).filter(F.col("n_receipts") > 0)
    return out.select(
        "vendor_id", F.col("n_receipts").cast("long"), F.col("n_reversals").cast("long"),
        F.col("reversed_qty").cast("long"), C.percent("n_reversals", "n_receipts").alias("reversal_rate"),
    )


def reversal_rate_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: goods receipts later reversed, as a share of receipts."""
    return reversal_rates(load_extracts(spark, folder))


REVERSAL_RATE_BY_VENDOR_SQL = with_documents(
    """
mv AS (SELECT DISTINCT ON (receipt_id, receipt_line) * FROM goods_receipt ORDER BY receipt_id, receipt_line)
SELECT hdr.vendor_id, count_if(movement_type = '101')::BIGINT AS n_receipts,
  count_if(movement_type = '102')::BIGINT AS n_reversals,
  coalesce(sum(quantity) FILTER (WHERE movement_type = '102'), 0)::BIGINT AS reversed_qty,
  (100.0 * count_if(movement_type = '102') / count_if(movement_type = '101'))::DOUBLE AS reversal_rate
FROM mv JOIN hdr USING (po_id) WHERE hdr.vendor_id IS NOT NULL
GROUP BY hdr.vendor_id HAVING count_if(movement_type = '101') > 0
"""
)


def gr_ir_balance(ex: Extracts) -> DataFrame:
    """Received minus invoiced value per vendor and month, with running balance."""
    hdr = D.current_headers(ex.po_header).select("po_id", "vendor_id").filter(F.col("vendor_id").isNotNull())
    prices = D.unique_items(ex.po_item).select("po_id", "item_no", "unit_price").filter(
        F.col("unit_price").isNotNull()
    )
    sign = F.when(F.col("movement_type") == "101", 1).when(F.col("movement_type") == "102", -1)
    received = (
        D.unique_movements(ex.goods_receipt, "po_id", "item_no", "movement_type", "quantity", "receipt_date")
        .filter(sign.isNotNull())
        .join(prices, ["po_id", "item_no"])
        .join(hdr, "po_id")
        .groupBy("vendor_id", C.month_index("receipt_date").alias("midx"))
        .agg(F.sum(sign * F.col("quantity") * F.col("unit_price")).cast(MONEY_TOTAL).alias("received"))
    )
    invoiced = (
        D.unique_invoices(ex.invoice_header, "po_id", "posting_date", "invoice_amount")
        .select("po_id", "posting_date", "invoice_amount")
        .join(hdr, "po_id")
        .groupBy("vendor_id", C.month_index("posting_date").alias("midx"))
        .agg(C.money_sum("invoice_amount").alias("invoiced"))
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    both = received.join(invoiced, ["vendor_id", "midx"], "full").select(
        "vendor_id", "midx",
        F.coalesce("received", zero).alias("received"),
        F.coalesce("invoiced", zero).alias("invoiced"),
    ).withColumn("balance", (F.col("received") - F.col("invoiced")).cast(MONEY_TOTAL))
    running = Window.partitionBy("vendor_id").orderBy("midx").rowsBetween(Window.unboundedPreceding, 0)
    return both.select(
        "vendor_id", C.month_text(C.month_from_index("midx")).alias("month"),
        "received", "invoiced", "balance",
        F.sum("balance").over(running).cast(MONEY_TOTAL).alias("running_balance"),
    )


def gr_ir_by_vendor_month(spark: SparkSession, folder: str) -> DataFrame:
    """GR/IR clearing balance per vendor and month with a running balance."""
    return gr_ir_balance(load_extracts(spark, folder))


GR_IR_BY_VENDOR_MONTH_SQL = with_documents(
    """
mv AS (SELECT DISTINCT ON (receipt_id, receipt_line) * FROM goods_receipt ORDER BY receipt_id, receipt_line),
rc AS (
  SELECT hdr.vendor_id, strftime(mv.receipt_date, '%Y-%m') AS month,
    sum(CASE WHEN movement_type = '101' THEN 1 ELSE -1 END * mv.quantity * items.unit_price) AS received
  FROM mv JOIN items USING (po_id, item_no) JOIN hdr USING (po_id)
  WHERE hdr.vendor_id IS NOT NULL AND items.unit_price IS NOT NULL AND movement_type IN ('101', '102')
  GROUP BY 1, 2
),
iv AS (
  SELECT hdr.vendor_id, strftime(invs.posting_date, '%Y-%m') AS month, sum(invoice_amount) AS invoiced
  FROM invs JOIN hdr USING (po_id) WHERE hdr.vendor_id IS NOT NULL GROUP BY 1, 2
),
b AS (
  SELECT coalesce(rc.vendor_id, iv.vendor_id) AS vendor_id, coalesce(rc.month, iv.month) AS month,
    coalesce(received, 0)::DECIMAL(38,2) AS received, coalesce(invoiced, 0)::DECIMAL(38,2) AS invoiced
  FROM rc FULL JOIN iv ON rc.vendor_id = iv.vendor_id AND rc.month = iv.month
)
SELECT vendor_id, month, received, invoiced, (received - invoiced)::DECIMAL(38,2) AS balance,
  (sum(received - invoiced) OVER (PARTITION BY vendor_id ORDER BY month))::DECIMAL(38,2) AS running_balance
FROM b
"""
)


def material_components(ex: Extracts) -> DataFrame:
    """Vendors grouped into components linked through shared materials."""
    hdr = D.current_headers(ex.po_header).select("po_id", "vendor_id").filter(F.col("vendor_id").isNotNull())
    edges = (
        ex.po_item.select("po_id", "material_id")
        .filter(F.col("material_id").isNotNull())
        .join(hdr, "po_id")
        .select("vendor_id", "material_id")
        .distinct()
    )
    labels = bipartite_components(edges, "vendor_id", "material_id")
    sizes = (
        edges.join(labels, "vendor_id")
        .groupBy("component_id")
        .agg(
            F.count_distinct("vendor_id").alias("n_vendors"),
            F.count_distinct("material_id").alias("n_materials"),
        )
    )
    return labels.join(sizes, "component_id").select(
        "vendor_id", "component_id", F.col("n_vendors").cast("long"), F.col("n_materials").cast("long")
    )


def vendor_material_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the vendor-material graph."""
    return material_components(load_extracts(spark, folder))


def duplicate_vendor_names(ex: Extracts) -> DataFrame:
    """Vendors whose normalised names collide with another vendor's."""
    keyed = ex.vendor_master.filter(F.col("vendor_name").isNotNull()).select(
        "vendor_id", "vendor_name", name_key("vendor_name").alias("name_key")
    ).filter(F.col("name_key") != "")
    groups = keyed.groupBy("name_key").agg(
        F.min("vendor_id").alias("group_id"), F.count(F.lit(1)).alias("n_in_group")
    ).filter(F.col("n_in_group") > 1)
    return keyed.join(groups, "name_key").select(
        "vendor_id", "vendor_name", "name_key", "group_id", F.col("n_in_group").cast("long")
    )


def vendor_duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor records whose names match after normalising case and punctuation."""
    return duplicate_vendor_names(load_extracts(spark, folder))
