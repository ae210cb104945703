"""Price reports: quantiles, outliers, trends and master price bands.

Per-material statistics are aggregated first (one row per material) and
then joined back to the lines.  A hot material holding a tenth of all lines
is pre-aggregated on the map side; the join back hits a small statistics
table, which adaptive execution broadcasts after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.plans.common_sql import with_documents
from procura.sources.extracts import Extracts, load_extracts


def _priced_lines(ex: Extracts) -> DataFrame:
    return D.unique_items(ex.po_item).filter(
        F.col("material_id").isNotNull() & F.col("unit_price").isNotNull()
    )


def price_quartiles(ex: Extracts, accuracy: int = 10_000) -> DataFrame:
    """Approximate unit-price quartiles per material (rank error <= n / accuracy)."""
    out = _priced_lines(ex).groupBy("material_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return out.select(
        "material_id", F.col("n_lines").cast("long"),
        F.col("_q")[0].cast("decimal(18,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p75"),
    )


def unit_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the unit price per material."""
    return price_quartiles(load_extracts(spark, folder))


def price_outliers(ex: Extracts, min_lines: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Lines priced more than ``sigmas`` standard deviations from their
    material's mean (materials with at least ``min_lines`` priced lines)."""
    lines = _priced_lines(ex)
    stats = (
        lines.groupBy("material_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("unit_price").cast("double")).alias("mean_price"),
            F.stddev_pop(F.col("unit_price").cast("double")).alias("_sd"),
        )
        .filter((F.col("_n") >= min_lines) & (F.col("_sd") > 0))
    )
    joined = lines.join(stats, "material_id")
    z = (F.col("unit_price").cast("double") - F.col("mean_price")) / F.col("_sd")
    return joined.filter(F.abs(F.col("unit_price").cast("double") - F.col("mean_price")) > sigmas * F.col("_sd")).select(
        "po_id", "item_no", "material_id", "unit_price", "mean_price", z.alias("z")
    )


def material_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced more than three standard deviations from the mean."""
    return price_outliers(load_extracts(spark, folder))


MATERIAL_PRICE_OUTLIERS_SQL = with_documents(
    """
pl AS (SELECT * FROM items WHERE material_id IS NOT NULL AND unit_price IS NOT NULL),
st AS (
  SELECT material_id, count(*) AS n, avg(unit_price::DOUBLE) AS mean_price, stddev_pop(unit_price::DOUBLE) AS sd
  FROM pl GROUP BY material_id
)
SELECT po_id, item_no, material_id, unit_price, mean_price, (unit_price::DOUBLE - mean_price) / sd AS z
FROM pl JOIN st USING (material_id)
WHERE n >= 10 AND sd > 0 AND abs(unit_price::DOUBLE - mean_price) > 3 * sd
"""
)


def price_trend(ex: Extracts) -> DataFrame:
    """Quantity-weighted monthly price per material and change to its previous month."""
    hdr = D.current_headers(ex.po_header).select("po_id", "order_date")
    lines = D.unique_items(ex.po_item).filter(
        F.col("material_id").isNotNull() & F.col("unit_price").isNotNull() & (F.col("quantity") > 0)
    ).join(hdr, "po_id")
    monthly = lines.groupBy("material_id", C.month_index("order_date").alias("midx")).agg(
        F.sum("quantity").cast("long").alias("qty"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_value"),
    ).withColumn("avg_price", F.col("_value").cast("double") / F.col("qty").cast("double"))
    # Windows per material see one row per month with lines.
    prev = F.lag("avg_price").over(Window.partitionBy("material_id").orderBy("midx"))
    out = monthly.withColumn("prev_avg_price", prev)
    return out.select(
        "material_id", C.month_text(C.month_from_index("midx")).alias("month"), "qty", "avg_price",
        "prev_avg_price",
        F.try_divide(F.lit(100.0) * (F.col("avg_price") - F.col("prev_avg_price")), F.col("prev_avg_price")).alias("pct_change"),
    )


def material_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity-weighted average unit price per material and month.

    The change is null after a month in which the average price was zero.
    """
    return price_trend(load_extracts(spark, folder))


MATERIAL_PRICE_TREND_SQL = with_documents(
    """
m AS (
  SELECT material_id, strftime(order_date, '%Y-%m') AS month, sum(quantity)::BIGINT AS qty,
    sum(quantity * unit_price)::DOUBLE / sum(quantity)::DOUBLE AS avg_price
  FROM fl WHERE material_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
  GROUP BY 1, 2
)
SELECT material_id, month, qty, avg_price,
  lag(avg_price) OVER (PARTITION BY material_id ORDER BY month) AS prev_avg_price,
  100.0 * (avg_price - lag(avg_price) OVER (PARTITION BY material_id ORDER BY month))
    / lag(avg_price) OVER (PARTITION BY material_id ORDER BY month) AS pct_change
FROM m
"""
)


def band_violations(ex: Extracts) -> DataFrame:
    """Lines priced outside their material's master price band."""
    master = ex.material_master.select("material_id", "price_low", "price_high")
    lines = D.unique_items(ex.po_item).filter(F.col("unit_price").isNotNull()).join(master, "material_id")
    below = F.col("unit_price") < F.col("price_low")
    above = F.col("unit_price") > F.col("price_high")
    bound = F.when(below, F.col("price_low")).otherwise(F.col("price_high"))
    deviation = F.when(
        bound != 0,
        F.lit(100.0) * (F.col("unit_price") - bound).cast("double") / bound.cast("double"),
    )
    return lines.filter(below | above).select(
        "po_id", "item_no", "material_id", "unit_price",
        F.when(below, F.lit("below")).otherwise(F.lit("above")).alias("side"),
        deviation.alias("deviation_pct"),
    )


def price_band_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced outside the material master's price band."""
    return band_violations(load_extracts(spark, folder))


PRICE_BAND_VIOLATIONS_SQL = with_documents(
    """
SELECT po_id, item_no, material_id, unit_price,
  CASE WHEN unit_price < price_low THEN 'below' ELSE 'above' END AS side,
  CASE WHEN (CASE WHEN unit_price < price_low THEN price_low ELSE price_high END) = 0 THEN NULL
       ELSE 100.0 * (unit_price - CASE WHEN unit_price < price_low THEN price_low ELSE price_high END)::DOUBLE
            / (CASE WHEN unit_price < price_low THEN price_low ELSE price_high END)::DOUBLE END AS deviation_pct
FROM items JOIN material_master USING (material_id)
WHERE unit_price IS NOT NULL AND (unit_price < price_low OR unit_price > price_high)
"""
)


# -- previous purchase ---------------------------------------------------------


def previous_purchases(ex: Extracts) -> DataFrame:
    """Every line with date, vendor and price of its material's purchase before that day.

    The purchase that counts for a day is found per material and day; a
    running look-back over those days then serves all lines of the next.  So
    the windows hold one row per calendar day, however often a material is
    bought.
    """
    headers = D.current_headers(ex.po_header).select("po_id", "order_date", "vendor_id")
    lines = D.unique_items(ex.po_item).join(headers, "po_id")
    bought = F.struct("order_date", "vendor_id", "unit_price")
    days = lines.filter("material_id is not null").groupBy("material_id", "order_date").agg(
        F.max_by(F.when(F.col("unit_price").isNotNull(), bought), F.when(F.col("unit_price").isNotNull(), F.struct("po_id", "item_no"))).alias("bought")
    )
    earlier = Window.partitionBy("material_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    last = days.select("material_id", "order_date", F.last("bought", ignorenulls=True).over(earlier).alias("last"))
    price, before = F.col("unit_price").cast("double"), F.col("last.unit_price").cast("double")
    # Lines without a material have no earlier purchase; they are kept out of the join.
    known = lines.filter("material_id is not null").join(last, ["material_id", "order_date"])
    return known.unionByName(lines.filter("material_id is null"), allowMissingColumns=True).select(
        "po_id", "item_no", "material_id", "unit_price",
        F.col("last.order_date").alias("last_date"), F.col("last.vendor_id").alias("last_vendor"),
        F.col("last.unit_price").alias("last_price"), F.try_divide(100 * (price - before), before).alias("pct_change"),
    )


def last_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """When, from whom and at what price each line's material was last bought before."""
    return previous_purchases(load_extracts(spark, folder))


LAST_PRICE_PAID_SQL = with_documents("""
WITH l AS (SELECT DISTINCT po_id, item_no, material_id, unit_price, order_date, vendor_id FROM fl),
days AS (
  SELECT material_id, order_date, arg_max((vendor_id, unit_price), (po_id, item_no)) AS b
  FROM l WHERE material_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY material_id, order_date
),
p AS (
  SELECT l.po_id, l.item_no, arg_max((d.order_date, d.b[1], d.b[2]), d.order_date) AS last
  FROM l JOIN days d ON d.material_id = l.material_id AND d.order_date < l.order_date GROUP BY l.po_id, l.item_no
)
SELECT po_id, item_no, material_id, unit_price, last[1] AS last_date, last[2] AS last_vendor, last[3] AS last_price,
  CASE WHEN last[3] <> 0 THEN 100 * (unit_price::DOUBLE - last[3]::DOUBLE) / last[3]::DOUBLE END AS pct_change
FROM l LEFT JOIN p USING (po_id, item_no)
""")

# -- shifts of the price level ---------------------------------------------------


def price_shifts(ex: Extracts) -> DataFrame:
    """Per material the order date that best splits its prices into a lower and a higher level (Pettitt's test).

    Comparing all pairs of lines across a day comes down to ranks: pairs on the
    same side cancel out, so a day's score is the sum, over the lines from it
    on, of the lines that are cheaper minus those that are dearer.  Lines are
    counted per material, price and date before any window sees them.
    """
    headers = D.current_headers(ex.po_header).select("po_id", "order_date")
    lines = _priced_lines(ex).join(headers, "po_id").groupBy("material_id", "unit_price", "order_date").agg(F.count(F.lit(1)).alias("n"))
    material = Window.partitionBy("material_id")
    cheaper_first = material.orderBy("unit_price")
    levels = lines.groupBy("material_id", "unit_price").agg(F.sum("n").alias("same"))
    levels = levels.select(
        "material_id", "unit_price", F.sum("same").over(material).alias("n_lines"),
        (2 * F.sum("same").over(cheaper_first) - F.col("same") - F.sum("same").over(material)).alias("above"),
    )
    days = lines.join(levels, ["material_id", "unit_price"]).groupBy("material_id", "n_lines", "order_date").agg(
        F.sum(F.col("n") * F.col("above")).alias("above")
    )
    from_day_on = material.orderBy(F.desc("order_date"))
    scored = days.withColumns({"score": F.sum("above").over(from_day_on), "first": F.min("order_date").over(material)})
    best = scored.filter("order_date > first").groupBy("material_id", "n_lines").agg(
        F.max_by(F.struct("order_date", "score"), F.struct(F.abs("score"), -F.unix_date("order_date"))).alias("shift")
    )
    median = lambda side: F.percentile(F.when(side, F.col("unit_price").cast("double")), F.lit(0.5), F.col("n"))
    before = F.col("order_date") < F.col("shift.order_date")
    medians = lines.join(best, "material_id").groupBy("material_id", "n_lines", "shift").agg(
        median(before).alias("median_before"), median(~before).alias("median_after")
    )
    size, score = F.col("n_lines").cast("double"), F.col("shift.score").cast("double")
    return medians.select(
        "material_id", F.col("shift.order_date").alias("shift_date"), "n_lines", F.col("shift.score").alias("score"),
        "median_before", "median_after",
        F.least(F.lit(1.0), 2 * F.exp(-6 * score * score / (size * size * size + size * size))).alias("p_value"),
    )


def material_price_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each material's price level shifted most."""
    return price_shifts(load_extracts(spark, folder))


MATERIAL_PRICE_SHIFTS_SQL = with_documents("""
WITH l AS (
  SELECT DISTINCT po_id, item_no, material_id, unit_price, order_date FROM fl WHERE material_id IS NOT NULL AND unit_price IS NOT NULL
),
pairs AS (
  SELECT a.material_id, a.order_date AS d1, b.order_date AS d2, sum(sign(b.unit_price - a.unit_price)) AS s
  FROM l a JOIN l b ON a.material_id = b.material_id AND a.order_date < b.order_date GROUP BY ALL
),
ends AS (SELECT material_id, d, sum(s) AS s FROM (
  SELECT material_id, d2 AS d, s FROM pairs UNION ALL SELECT material_id, d1, -s FROM pairs) GROUP BY ALL),
scores AS (SELECT material_id, d, sum(s) OVER (PARTITION BY material_id ORDER BY d DESC) AS score,
  min(d) OVER (PARTITION BY material_id) AS first FROM ends),
best AS (SELECT material_id, d, score FROM scores WHERE d > first
  QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY abs(score) DESC, d) = 1)
SELECT material_id, d AS shift_date, count(*) AS n_lines, any_value(score)::BIGINT AS score,
  median(unit_price::DOUBLE) FILTER (WHERE order_date < d) AS median_before,
  median(unit_price::DOUBLE) FILTER (WHERE order_date >= d) AS median_after,
  least(1.0, 2 * exp(-6 * any_value(score)::DOUBLE ^ 2 / (count(*)::DOUBLE ^ 3 + count(*)::DOUBLE ^ 2))) AS p_value
FROM l JOIN best USING (material_id) GROUP BY material_id, d
""")
