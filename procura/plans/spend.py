"""Spend reports: by material, month, material group, vendor and country.

Ordered spend is the value of current headers' distinct lines.  Every
report aggregates first and only then joins, ranks or windows, so windows
see one row per month or per (group, month), never one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.operators.ranking import global_row_number
from procura.plans.common_sql import with_documents
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL

# Material-group prefixes removed from material ids to form short labels,
# in the order they are removed.
LABEL_PREFIXES = ["RM-", "MRO-", "PKG-", "ELE-"]


def spend_per_material(ex: Extracts, strip_prefixes: list[str] = LABEL_PREFIXES) -> DataFrame:
    """Spend, short label, millions label and ascending rank per material."""
    items = D.valued_items(ex.po_item).filter(F.col("material_id").isNotNull())
    spend = items.groupBy("material_id").agg(C.money_total("item_value").alias("spend"))
    label = F.col("material_id")
    for prefix in strip_prefixes:
        label = F.replace(label, F.lit(prefix), F.lit(""))
    ranked = global_row_number(spend, [F.col("spend").asc(), F.col("material_id").asc()], "rank")
    return ranked.select(
        "material_id", "spend", label.alias("label"),
        C.rupee_millions_text("spend").alias("spend_label"),
        F.col("rank").cast("int"),
    )


def material_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered spend per material with display labels, ranked ascending."""
    return spend_per_material(load_extracts(spark, folder))


MATERIAL_SPEND_SQL = with_documents(
    """
s AS (
  SELECT material_id, coalesce(sum(item_value), 0)::DECIMAL(38,2) AS spend
  FROM vitems WHERE material_id IS NOT NULL GROUP BY 1
)
SELECT material_id, spend,
  replace(replace(replace(replace(material_id, 'RM-', ''), 'MRO-', ''), 'PKG-', ''), 'ELE-', '') AS label,
  '₹' || printf('%.1f', round_even(spend::DECIMAL(28,2) * 0.000001, 1)) || 'M' AS spend_label,
  (row_number() OVER (ORDER BY spend, material_id))::INTEGER AS rank
FROM s
"""
)

# -- monthly series ------------------------------------------------------


def _monthly_values(ex: Extracts) -> DataFrame:
    """Per order month with headers: month index, po_value (0 if none), count."""
    hv = D.headers_with_values(ex.po_header, ex.po_item)
    return hv.groupBy(C.month_index("order_date").alias("midx")).agg(
        C.money_total("po_value").alias("po_value"), F.count(F.lit(1)).alias("po_count")
    )


def trend(ex: Extracts, window_months: int = 3) -> DataFrame:
    """Monthly value, count and the mean over the last months with orders."""
    months = _monthly_values(ex)
    # One row per month with orders: a bounded, calendar-sized window.
    w = Window.orderBy("midx").rowsBetween(-(window_months - 1), 0)
    return months.select(
        C.month_text(C.month_from_index("midx")).alias("month"),
        "po_value",
        F.col("po_count").cast("long"),
        F.avg(F.col("po_value")).over(w).cast("double").alias("rolling_avg"),
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: value, count and trailing mean over months with orders."""
    return trend(load_extracts(spark, folder))


_MONTHLY_SQL = """
m AS (
  SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS po_value,
         count(*)::BIGINT AS po_count
  FROM hv GROUP BY 1
)"""

MONTHLY_TREND_SQL = with_documents(
    _MONTHLY_SQL
    + """
SELECT month, po_value, po_count,
  avg(po_value::DOUBLE) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS rolling_avg
FROM m
"""
)


def monthly_labels(ex: Extracts) -> DataFrame:
    """Monthly ordered value with its compact rupee label."""
    months = _monthly_values(ex)
    return months.select(
        C.month_text(C.month_from_index("midx")).alias("month"),
        "po_value",
        C.compact_rupees("po_value").alias("label"),
    )


def currency_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compact K/M/Cr labels for the monthly ordered value."""
    return monthly_labels(load_extracts(spark, folder))


CURRENCY_LABELS_SQL = with_documents(
    _MONTHLY_SQL
    + """
SELECT month, po_value,
  '₹' || CASE
    WHEN abs(po_value) >= 10000000 THEN CAST(round_even(po_value::DECIMAL(28,2) * 0.0000001, 0)::DECIMAL(38,0) AS VARCHAR) || 'Cr'
    WHEN abs(po_value) >= 1000000 THEN CAST(round_even(po_value::DECIMAL(28,2) * 0.000001, 0)::DECIMAL(38,0) AS VARCHAR) || 'M'
    ELSE CAST(round_even(po_value::DECIMAL(28,2) * 0.001, 0)::DECIMAL(38,0) AS VARCHAR) || 'K' END AS label
FROM m
"""
)


def calendar_months(ex: Extracts) -> DataFrame:
    """Every calendar month of the order span with value and count (0 if none)."""
    months = _monthly_values(ex)
    span = months.agg(F.min("midx").alias("lo"), F.max("midx").alias("hi"))
    # The span is one row; exploding it yields one row per calendar month.
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("midx"))
    filled = calendar.join(months, "midx", "left")
    return filled.select(
        "midx",
        F.coalesce(F.col("po_value"), F.lit(0)).cast(MONEY_TOTAL).alias("po_value"),
        F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("po_count"),
    )


def calendar_trend(ex: Extracts, window_months: int = 3) -> DataFrame:
    """Monthly value and count over the whole span with a calendar rolling mean."""
    w = Window.orderBy("midx").rowsBetween(-(window_months - 1), 0)
    return calendar_months(ex).select(
        C.month_text(C.month_from_index("midx")).alias("month"),
        "po_value", "po_count",
        F.avg("po_value").over(w).cast("double").alias("rolling_avg"),
    )


def monthly_trend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value and count for every calendar month, with a rolling mean."""
    return calendar_trend(load_extracts(spark, folder))


_CALENDAR_SQL = """
mi AS (
  SELECT year(order_date) * 12 + month(order_date) - 1 AS midx,
         coalesce(sum(po_value), 0) AS po_value, count(*) AS po_count
  FROM hv GROUP BY 1
),
cal AS (SELECT range AS midx FROM range((SELECT min(midx) FROM mi), (SELECT max(midx) FROM mi) + 1)),
cm AS (
  SELECT cal.midx, strftime(make_date((cal.midx // 12)::INTEGER, (cal.midx % 12 + 1)::INTEGER, 1), '%Y-%m') AS month,
         coalesce(po_value, 0)::DECIMAL(38,2) AS po_value, coalesce(po_count, 0)::BIGINT AS po_count
  FROM cal LEFT JOIN mi USING (midx)
)"""

MONTHLY_TREND_CALENDAR_SQL = with_documents(
    _CALENDAR_SQL
    + """
SELECT month, po_value, po_count,
  avg(po_value::DOUBLE) OVER (ORDER BY midx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS rolling_avg
FROM cm
"""
)


def smoothing_forecast(ex: Extracts, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed monthly value and a one-month-ahead forecast.

    level(first) = value(first); level(t) = alpha * value(t) + (1 - alpha) *
    level(t - 1); a month's forecast is the previous month's level.  One more
    row for the month after the span carries the last level as forecast.
    """
    months = calendar_months(ex).withColumn("x", F.col("po_value").cast("double"))
    # Rows are calendar months, a bounded count; each row folds its history.
    upto = Window.orderBy("midx").rowsBetween(Window.unboundedPreceding, 0)
    history = F.collect_list("x").over(upto)
    level = F.aggregate(
        F.slice(history, 2, F.greatest(F.size(history) - 1, F.lit(0))),
        F.element_at(history, 1),
        lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc,
    )
    levels = months.select("midx", "po_value", level.alias("level"))
    order = Window.orderBy("midx")
    with_forecast = levels.withColumns(
        {"forecast": F.lag("level").over(order), "_last": F.max("midx").over(Window.partitionBy())}
    )
    ahead = with_forecast.filter(F.col("midx") == F.col("_last")).select(
        (F.col("midx") + 1).alias("midx"),
        F.lit(None).cast(MONEY_TOTAL).alias("po_value"),
        F.lit(None).cast("double").alias("level"),
        F.col("level").alias("forecast"),
    )
    out = with_forecast.select("midx", "po_value", "level", "forecast").unionByName(ahead)
    return out.select(
        C.month_text(C.month_from_index("midx")).alias("month"), "po_value", "level", "forecast"
    )


def spend_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smoothed monthly ordered value with a forecast (alpha 0.3)."""
    return smoothing_forecast(load_extracts(spark, folder))


SPEND_SMOOTHING_FORECAST_SQL = with_documents(
    _CALENDAR_SQL
    + """,
ordered AS (SELECT row_number() OVER (ORDER BY midx) AS t, * FROM cm),
rec AS (
  SELECT t, midx, month, po_value, po_value::DOUBLE AS level, NULL::DOUBLE AS forecast FROM ordered WHERE t = 1
  UNION ALL
  SELECT o.t, o.midx, o.month, o.po_value, 0.3 * o.po_value::DOUBLE + 0.7 * rec.level, rec.level
  FROM ordered o JOIN rec ON o.t = rec.t + 1
)
SELECT month, po_value, level, forecast FROM rec
UNION ALL
SELECT strftime(make_date(((midx + 1) // 12)::INTEGER, ((midx + 1) % 12 + 1)::INTEGER, 1), '%Y-%m'),
  NULL::DECIMAL(38,2), NULL::DOUBLE, level
FROM rec WHERE t = (SELECT max(t) FROM rec)
"""
).replace("WITH hdr AS", "WITH RECURSIVE hdr AS", 1)


def year_to_date(ex: Extracts) -> DataFrame:
    """Monthly value with year-to-date value and order count."""
    months = _monthly_values(ex).withColumn("year", F.floor(F.col("midx") / 12))
    ytd = Window.partitionBy("year").orderBy("midx").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        C.month_text(C.month_from_index("midx")).alias("month"),
        F.col("po_value").alias("month_value"),
        F.sum("po_value").over(ytd).cast(MONEY_TOTAL).alias("ytd_value"),
        F.sum("po_count").over(ytd).cast("long").alias("ytd_orders"),
    )


def cumulative_spend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date ordered value and order count per month."""
    return year_to_date(load_extracts(spark, folder))


CUMULATIVE_SPEND_BY_YEAR_SQL = with_documents(
    _MONTHLY_SQL
    + """
SELECT month, po_value AS month_value,
  sum(po_value) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month)::DECIMAL(38,2) AS ytd_value,
  sum(po_count) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month)::BIGINT AS ytd_orders
FROM m
"""
)

# -- material groups -------------------------------------------------------


def _group_lines(ex: Extracts) -> DataFrame:
    """Distinct lines of current headers with material group and month index."""
    hdr = D.current_headers(ex.po_header).select("po_id", "order_date")
    return (
        D.valued_items(ex.po_item)
        .join(hdr, "po_id", "inner")
        .withColumns(
            {
                "material_group": C.material_group("material_id", missing="UNKNOWN"),
                "midx": C.month_index("order_date"),
            }
        )
    )


def rollup_by_group_month(ex: Extracts) -> DataFrame:
    """Spend by (material group, month) with group subtotals and a grand total."""
    lines = _group_lines(ex).withColumn("month", C.month_text("order_date"))
    rolled = lines.rollup("material_group", "month").agg(
        C.money_total("item_value").alias("spend"),
        F.count(F.lit(1)).alias("n_lines"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return rolled.select(
        "material_group", "month", level.cast("int").alias("level"), "spend",
        F.col("n_lines").cast("long"),
    )


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered spend by material group and month with subtotals and total."""
    return rollup_by_group_month(load_extracts(spark, folder))


_GROUP_LINES_SQL = """
gl AS (
  SELECT fl.*, coalesce(CASE WHEN strpos(material_id, '-') > 0
      THEN substr(material_id, 1, strpos(material_id, '-') - 1) ELSE material_id END, 'UNKNOWN') AS material_group,
    strftime(order_date, '%Y-%m') AS month
  FROM fl
)"""

SPEND_ROLLUP_SQL = with_documents(
    _GROUP_LINES_SQL
    + """
SELECT material_group, month, 2 AS level, coalesce(sum(item_value), 0)::DECIMAL(38,2) AS spend, count(*)::BIGINT AS n_lines
FROM gl GROUP BY material_group, month
UNION ALL
SELECT material_group, NULL, 1, coalesce(sum(item_value), 0)::DECIMAL(38,2), count(*)::BIGINT FROM gl GROUP BY material_group
UNION ALL
SELECT NULL, NULL, 0, coalesce(sum(item_value), 0)::DECIMAL(38,2), count(*)::BIGINT FROM gl
"""
)


def group_month_change(ex: Extracts) -> DataFrame:
    """Spend per (material group, month) against the previous calendar month."""
    spend = _group_lines(ex).groupBy("material_group", "midx").agg(
        C.money_total("item_value").alias("spend")
    )
    # Windows per group see one row per month.
    prev = F.lag(F.struct("midx", "spend")).over(Window.partitionBy("material_group").orderBy("midx"))
    with_prev = spend.withColumn("_prev", prev)
    prev_spend = F.when(F.col("_prev.midx") == F.col("midx") - 1, F.col("_prev.spend"))
    out = with_prev.withColumn("prev_spend", prev_spend.cast(MONEY_TOTAL))
    change = (F.col("spend") - F.col("prev_spend")).cast(MONEY_TOTAL)
    return out.select(
        "material_group",
        C.month_text(C.month_from_index("midx")).alias("month"),
        "spend", "prev_spend", change.alias("change"),
        F.try_divide(change.cast("double") * 100.0, F.col("prev_spend").cast("double")).alias("change_pct"),
    ).withColumn(
        "change_pct", F.when(F.col("prev_spend") == 0, F.lit(None)).otherwise(F.col("change_pct"))
    )


def monthly_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in ordered value per material group."""
    return group_month_change(load_extracts(spark, folder))


MONTHLY_SPEND_CHANGE_SQL = with_documents(
    _GROUP_LINES_SQL
    + """,
g AS (
  SELECT material_group, year(order_date) * 12 + month(order_date) - 1 AS midx, month,
         coalesce(sum(item_value), 0)::DECIMAL(38,2) AS spend
  FROM gl GROUP BY 1, 2, 3
)
SELECT a.material_group, a.month, a.spend, b.spend AS prev_spend,
  (a.spend - b.spend)::DECIMAL(38,2) AS change,
  (100.0 * (a.spend - b.spend)::DOUBLE / nullif(b.spend, 0)::DOUBLE)::DOUBLE AS change_pct
FROM g a LEFT JOIN g b ON a.material_group = b.material_group AND b.midx = a.midx - 1
"""
)

# -- purchasing organisation and vendors ----------------------------------

# Document types with a column of their own in the pivot.
PIVOT_DOC_TYPES = ["NB", "UB", "FO"]


def doc_type_pivot(ex: Extracts) -> DataFrame:
    """Ordered value per purchasing organisation, one column per doc type."""
    hv = D.headers_with_values(ex.po_header, ex.po_item)
    known = F.col("doc_type").isin(*PIVOT_DOC_TYPES)
    sums = [
        C.money_total(F.when(F.col("doc_type") == t, F.col("po_value"))).alias(f"{t.lower()}_value")
        for t in PIVOT_DOC_TYPES
    ]
    other = C.money_total(F.when(~known | F.col("doc_type").isNull(), F.col("po_value"))).alias("other_value")
    return hv.groupBy("purch_org").agg(*sums, other, C.money_total("po_value").alias("total_value"))


def doc_type_spend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered value per purchasing organisation with NB, UB and FO columns."""
    return doc_type_pivot(load_extracts(spark, folder))


DOC_TYPE_SPEND_PIVOT_SQL = with_documents(
    """
SELECT purch_org,
  coalesce(sum(po_value) FILTER (WHERE doc_type = 'NB'), 0)::DECIMAL(38,2) AS nb_value,
  coalesce(sum(po_value) FILTER (WHERE doc_type = 'UB'), 0)::DECIMAL(38,2) AS ub_value,
  coalesce(sum(po_value) FILTER (WHERE doc_type = 'FO'), 0)::DECIMAL(38,2) AS fo_value,
  coalesce(sum(po_value) FILTER (WHERE doc_type IS NULL OR doc_type NOT IN ('NB', 'UB', 'FO')), 0)::DECIMAL(38,2) AS other_value,
  coalesce(sum(po_value), 0)::DECIMAL(38,2) AS total_value
FROM hv GROUP BY purch_org
"""
)


def vendor_month_rank(ex: Extracts) -> DataFrame:
    """Each vendor's spend rank and share within each order month."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).filter(F.col("vendor_id").isNotNull())
    spend = hv.groupBy(C.month_text("order_date").alias("month"), "vendor_id").agg(
        C.money_total("po_value").alias("spend")
    )
    in_month = Window.partitionBy("month")
    total = F.sum("spend").over(in_month)
    return spend.select(
        "month", "vendor_id", "spend",
        F.dense_rank().over(in_month.orderBy(F.col("spend").desc())).cast("int").alias("spend_rank"),
        F.when(total == 0, F.lit(None)).otherwise(C.percent("spend", total)).alias("share"),
    )


def vendor_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and share of each vendor's ordered spend within each month."""
    return vendor_month_rank(load_extracts(spark, folder))


VENDOR_MONTHLY_RANK_SQL = with_documents(
    """
s AS (
  SELECT strftime(order_date, '%Y-%m') AS month, vendor_id, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS spend
  FROM hv WHERE vendor_id IS NOT NULL GROUP BY 1, 2
)
SELECT month, vendor_id, spend,
  (dense_rank() OVER (PARTITION BY month ORDER BY spend DESC))::INTEGER AS spend_rank,
  (100.0 * spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY month), 0)::DOUBLE)::DOUBLE AS share
FROM s
"""
)


def _vendor_spend(ex: Extracts) -> DataFrame:
    hv = D.headers_with_values(ex.po_header, ex.po_item).filter(F.col("vendor_id").isNotNull())
    return hv.groupBy("vendor_id").agg(C.money_total("po_value").alias("spend"))


def top_vendors(ex: Extracts, k: int = 20) -> DataFrame:
    """The ``k`` vendors with the highest spend, with share and cumulative share."""
    spend = _vendor_spend(ex)
    top = spend.orderBy(F.col("spend").desc(), F.col("vendor_id").asc()).limit(k)
    total = spend.agg(F.sum("spend").alias("_total"))
    # k + 1 rows: the top list plus the total, spread to every row.
    both = top.unionByName(total, allowMissingColumns=True)
    both = both.withColumn("_total", F.max("_total").over(Window.partitionBy())).filter(
        F.col("vendor_id").isNotNull()
    )
    order = Window.orderBy(F.col("spend").desc(), F.col("vendor_id").asc())
    ranked = both.withColumns(
        {"rank": F.row_number().over(order).cast("int"), "share": C.percent("spend", "_total")}
    ).withColumn("cum_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    names = ex.vendor_master.select("vendor_id", F.trim("vendor_name").alias("vendor_name"))
    return ranked.join(names, "vendor_id", "left").select(
        "rank", "vendor_id", "vendor_name", "spend", "share", "cum_share"
    )


def top_vendors_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vendors with the highest ordered spend and their shares."""
    return top_vendors(load_extracts(spark, folder))


TOP_VENDORS_BY_SPEND_SQL = with_documents(
    """
s AS (SELECT vendor_id, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS spend FROM hv WHERE vendor_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT row_number() OVER (ORDER BY spend DESC, vendor_id) AS rank, vendor_id, spend,
    100.0 * spend::DOUBLE / (SELECT sum(spend) FROM s)::DOUBLE AS share
  FROM s
)
SELECT rank::INTEGER AS rank, r.vendor_id, trim(vm.vendor_name) AS vendor_name, spend, share::DOUBLE AS share,
  (sum(share) OVER (ORDER BY rank))::DOUBLE AS cum_share
FROM r LEFT JOIN vendor_master vm USING (vendor_id) WHERE rank <= 20
"""
)


def by_vendor_country(ex: Extracts) -> DataFrame:
    """Headers, spend and receipt rate per vendor country ('UNKNOWN' if none)."""
    hv = D.headers_with_values(ex.po_header, ex.po_item)
    countries = ex.vendor_master.select("vendor_id", "country")
    received = D.key_flag(ex.goods_receipt, ["po_id"], "_received")
    vendors = hv.join(received, "po_id", "left").groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_pos"),
        C.money_total("po_value").alias("spend"),
        F.count_if(F.col("_received")).alias("_n_received"),
    )
    country = F.coalesce(F.col("country"), F.lit("UNKNOWN"))
    out = vendors.join(countries, "vendor_id", "left").groupBy(country.alias("country")).agg(
        F.sum("n_pos").alias("n_pos"),
        C.money_total("spend").alias("spend"),
        F.sum("_n_received").alias("_n_received"),
    )
    return out.select(
        "country", F.col("n_pos").cast("long"), "spend",
        C.percent("_n_received", "n_pos").alias("gr_rate"),
    )


def spend_by_vendor_country(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered value, order count and receipt rate per vendor country."""
    return by_vendor_country(load_extracts(spark, folder))


SPEND_BY_VENDOR_COUNTRY_SQL = with_documents(
    """
SELECT coalesce(vm.country, 'UNKNOWN') AS country, count(*)::BIGINT AS n_pos,
  coalesce(sum(po_value), 0)::DECIMAL(38,2) AS spend,
  (100.0 * count_if(hv.po_id IN (SELECT po_id FROM goods_receipt WHERE po_id IS NOT NULL)) / count(*))::DOUBLE AS gr_rate
FROM hv LEFT JOIN vendor_master vm USING (vendor_id)
GROUP BY 1
"""
)


def unknown_material_usage(ex: Extracts) -> DataFrame:
    """Material ids on lines that the material master lacks, with usage."""
    master = ex.material_master.select("material_id")
    materials = D.valued_items(ex.po_item).groupBy("material_id").agg(
        F.count(F.lit(1)).alias("n_lines"), C.money_total("item_value").alias("spend")
    )
    usage = materials.join(master, "material_id", "left_anti")
    upper_known = master.select(F.col("material_id").alias("_upper"), F.lit(True).alias("upper_match"))
    out = usage.join(upper_known, F.upper(F.trim(usage["material_id"])) == F.col("_upper"), "left")
    return out.select(
        "material_id", F.col("n_lines").cast("long"), "spend",
        F.coalesce(F.col("upper_match"), F.lit(False)).alias("upper_match"),
    )


def unknown_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Material ids used on order lines that the master does not know."""
    return unknown_material_usage(load_extracts(spark, folder))


UNKNOWN_MATERIALS_SQL = with_documents(
    """
SELECT material_id, count(*)::BIGINT AS n_lines, coalesce(sum(item_value), 0)::DECIMAL(38,2) AS spend,
  coalesce(upper(trim(material_id)) IN (SELECT material_id FROM material_master), false) AS upper_match
FROM vitems
WHERE material_id IS NULL OR material_id NOT IN (SELECT material_id FROM material_master)
GROUP BY material_id
"""
)
