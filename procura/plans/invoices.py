"""Invoice reports: context, price variance, duplicates, orphans, aging, audit.

Invoices are counted once per ``invoice_id``.  Order facts (date, value,
first receipt) are aggregated per ``po_id`` and joined to the invoices, so
an order with several invoices never multiplies order rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.functions.text import reference_key
from procura.operators import documents as D
from procura.operators.ranking import global_row_number
from procura.operators.sampling import stratified_sample
from procura.plans.common_sql import with_documents
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL


def context(ex: Extracts) -> DataFrame:
    """Each invoice with its order's date, value and first receipt date."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).select("po_id", "order_date", "po_value")
    first_receipt = ex.goods_receipt.groupBy("po_id").agg(F.min("receipt_date").alias("first_receipt_date"))
    inv = D.unique_invoices(ex.invoice_header, "po_id", "invoice_date", "invoice_amount")
    return D.with_order_facts(inv, hv, first_receipt).select(
        "invoice_id", "po_id", "invoice_date", "invoice_amount", "order_date", "po_value", "first_receipt_date"
    )


def invoice_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice with its order's date, value and first receipt date."""
    return context(load_extracts(spark, folder))


INVOICE_CONTEXT_SQL = with_documents(
    """
fr AS (SELECT po_id, min(receipt_date) AS first_receipt_date FROM goods_receipt GROUP BY po_id)
SELECT invs.invoice_id, invs.po_id, invs.invoice_date, invs.invoice_amount, hv.order_date, hv.po_value,
  fr.first_receipt_date
FROM invs LEFT JOIN hv USING (po_id) LEFT JOIN fr USING (po_id)
"""
)


def price_variance(ex: Extracts, low: str = "0.97", high: str = "1.02") -> DataFrame:
    """Invoice amount against order value, and whether it lies in the band."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).select("po_id", "po_value").filter(
        F.col("po_value").isNotNull() & (F.col("po_value") != 0)
    )
    inv = D.unique_invoices(ex.invoice_header, "po_id", "invoice_amount")
    joined = inv.join(hv, "po_id")
    variance = (F.col("invoice_amount") - F.col("po_value")).cast(MONEY_TOTAL)
    lo = F.lit(low).cast("decimal(5,4)") * F.col("po_value")
    hi = F.lit(high).cast("decimal(5,4)") * F.col("po_value")
    return joined.select(
        "invoice_id", "po_id", "invoice_amount", "po_value", variance.alias("variance"),
        C.percent(variance, F.col("po_value")).alias("variance_pct"),
        ((F.col("invoice_amount") >= lo) & (F.col("invoice_amount") <= hi)).alias("in_band"),
    )


def invoice_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: deviation from the order value and the 97-102 % check."""
    return price_variance(load_extracts(spark, folder))


INVOICE_PRICE_VARIANCE_SQL = with_documents(
    """
SELECT invoice_id, po_id, invoice_amount, po_value, (invoice_amount - po_value)::DECIMAL(38,2) AS variance,
  (100.0 * (invoice_amount - po_value)::DOUBLE / po_value::DOUBLE)::DOUBLE AS variance_pct,
  invoice_amount >= 0.97 * po_value AND invoice_amount <= 1.02 * po_value AS in_band
FROM invs JOIN hv USING (po_id) WHERE po_value IS NOT NULL AND po_value <> 0
"""
)


def duplicates(ex: Extracts) -> DataFrame:
    """Invoices sharing vendor, normalised reference and amount with another.

    References are normalised only where a vendor billed an amount twice.
    """
    inv = D.unique_invoices(
        ex.invoice_header, "vendor_id", "vendor_ref", "invoice_amount", "invoice_date"
    ).filter(F.col("vendor_id").isNotNull() & F.col("vendor_ref").isNotNull())
    bill = ["vendor_id", "invoice_amount"]
    twice = inv.groupBy(*bill).count().filter("count > 1").select(*[F.col(c).alias(f"_{c}") for c in bill])
    repeated = inv.join(twice, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in bill], "left_semi")
    keyed = repeated.select(
        "invoice_id", "vendor_id", reference_key("vendor_ref").alias("norm_ref"), "invoice_amount", "invoice_date"
    ).filter(F.col("norm_ref") != "")
    # A group is one bill and its resubmissions: a handful of rows.
    group = Window.partitionBy("vendor_id", "norm_ref", "invoice_amount")
    ordered = group.orderBy("invoice_date", "invoice_id")
    out = keyed.select(
        "*",
        F.count(F.lit(1)).over(group).alias("n_in_group"),
        F.min("invoice_id").over(group).alias("group_id"),
        (F.row_number().over(ordered) == 1).alias("is_first"),
    ).filter(F.col("n_in_group") >= 2)
    return out.select(
        "invoice_id", "vendor_id", "norm_ref", "invoice_amount", "invoice_date", "group_id",
        F.col("n_in_group").cast("long"), "is_first",
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that look like the same bill submitted more than once."""
    return duplicates(load_extracts(spark, folder))


def orphans(ex: Extracts) -> DataFrame:
    """Invoices with no order reference or one absent from the headers."""
    inv = D.unique_invoices(ex.invoice_header, "po_id", "vendor_id", "invoice_date", "invoice_amount")
    known = D.key_flag(ex.po_header, ["po_id"], "_known")
    joined = D.with_order_facts(inv, known)
    reason = F.when(F.col("po_id").isNull(), F.lit("null_po")).when(F.col("_known").isNull(), F.lit("unknown_po"))
    return joined.select(
        "invoice_id", "po_id", "vendor_id", "invoice_date", "invoice_amount", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def orphan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that cannot be tied to a known order."""
    return orphans(load_extracts(spark, folder))


ORPHAN_INVOICES_SQL = with_documents(
    """
SELECT invoice_id, po_id, vendor_id, invoice_date, invoice_amount,
  CASE WHEN po_id IS NULL THEN 'null_po' ELSE 'unknown_po' END AS reason
FROM invs WHERE po_id IS NULL OR po_id NOT IN (SELECT po_id FROM po_header WHERE po_id IS NOT NULL)
"""
)


def vendor_mismatches(ex: Extracts) -> DataFrame:
    """Invoices billed by another vendor than the order's."""
    hdr = D.current_headers(ex.po_header).select("po_id", F.col("vendor_id").alias("order_vendor"))
    inv = D.unique_invoices(ex.invoice_header, "po_id", "vendor_id", "invoice_amount").select(
        "invoice_id", "po_id", F.col("vendor_id").alias("invoice_vendor"), "invoice_amount"
    )
    joined = inv.join(hdr, "po_id")
    return joined.filter(
        F.col("invoice_vendor").isNotNull()
        & F.col("order_vendor").isNotNull()
        & (F.col("invoice_vendor") != F.col("order_vendor"))
    ).select("invoice_id", "po_id", "invoice_vendor", "order_vendor", "invoice_amount")


def vendor_mismatch_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices billed by a different vendor than the referenced order's."""
    return vendor_mismatches(load_extracts(spark, folder))


VENDOR_MISMATCH_INVOICES_SQL = with_documents(
    """
SELECT invs.invoice_id, invs.po_id, invs.vendor_id AS invoice_vendor, hdr.vendor_id AS order_vendor, invs.invoice_amount
FROM invs JOIN hdr USING (po_id)
WHERE invs.vendor_id IS NOT NULL AND hdr.vendor_id IS NOT NULL AND invs.vendor_id <> hdr.vendor_id
"""
)

# Age buckets of parked invoices: (label, highest age in days or None).
PARKED_BUCKETS = [("0-30", 30), ("31-60", 60), ("61-90", 90), (">90", None)]


def parked_aging(ex: Extracts, as_of=None) -> DataFrame:
    """Parked invoices (status 'A') per age bucket with count and amount.

    ``as_of`` defaults to the latest posting date of any invoice.
    """
    if as_of is None:
        as_of = ex.invoice_header.agg(F.max("posting_date")).first()[0]
    parked = D.unique_invoices(ex.invoice_header, "invoice_status", "posting_date", "invoice_amount").filter(F.col("invoice_status") == "A")
    age = F.datediff(F.lit(as_of).cast("date"), F.col("posting_date"))
    bucket = None
    for label, high in PARKED_BUCKETS:
        cond = age <= high if high is not None else F.lit(True)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counts = parked.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_invoices"), C.money_total("invoice_amount").alias("amount")
    )
    labels = ex.spark.createDataFrame([(b,) for b, _ in PARKED_BUCKETS], "bucket string")
    out = F.broadcast(labels).join(counts, "bucket", "left")
    return out.select(
        "bucket",
        F.coalesce("n_invoices", F.lit(0)).cast("long").alias("n_invoices"),
        F.coalesce("amount", F.lit(0)).cast(MONEY_TOTAL).alias("amount"),
    )


def parked_invoice_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Parked or blocked invoices bucketed by age, with counts and amounts."""
    return parked_aging(load_extracts(spark, folder))


PARKED_INVOICE_AGING_SQL = with_documents(
    """
b AS (SELECT * FROM (VALUES ('0-30'), ('31-60'), ('61-90'), ('>90')) t(bucket)),
p AS (
  SELECT CASE WHEN a <= 30 THEN '0-30' WHEN a <= 60 THEN '31-60' WHEN a <= 90 THEN '61-90' ELSE '>90' END AS bucket,
    invoice_amount
  FROM (SELECT date_diff('day', posting_date, (SELECT max(posting_date) FROM invoice_header)) AS a, invoice_amount
        FROM invs WHERE invoice_status = 'A')
)
SELECT b.bucket, count(p.bucket)::BIGINT AS n_invoices, coalesce(sum(p.invoice_amount), 0)::DECIMAL(38,2) AS amount
FROM b LEFT JOIN p USING (bucket) GROUP BY b.bucket
"""
)


def audit_sample(ex: Extracts, k: int = 25, seed: int = 7) -> DataFrame:
    """Up to ``k`` random invoices per (status, amount band) stratum."""
    inv = D.unique_invoices(ex.invoice_header, "invoice_status", "invoice_amount", "invoice_date")
    status = F.when(F.col("invoice_status") == "A", F.lit("parked")).otherwise(F.lit("posted"))
    band = (
        F.when(F.col("invoice_amount") < 0, F.lit("credit"))
        .when(F.col("invoice_amount") < 100_000, F.lit("small"))
        .otherwise(F.lit("large"))
    )
    strata = inv.select("invoice_id", status.alias("status"), band.alias("band"), "invoice_amount", "invoice_date")
    return stratified_sample(strata, ["status", "band"], k, seed, "invoice_id")


def audit_invoice_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A stratified random audit sample: 25 invoices per status and band."""
    return audit_sample(load_extracts(spark, folder))


def _first_receipts(ex: Extracts) -> DataFrame:
    """Per order: ``first_receipt``, the date of its earliest '101' movement."""
    received = ex.goods_receipt.filter(F.col("movement_type") == "101")
    return received.groupBy("po_id").agg(F.min("receipt_date").alias("first_receipt"))


def _in_band(amount: str, value: str) -> Column:
    """Whether an invoice amount lies within 97 to 102 % of an order value."""
    return F.col(amount).between(F.lit(Decimal("0.97")) * F.col(value), F.lit(Decimal("1.02")) * F.col(value))


def order_proposals(ex: Extracts) -> DataFrame:
    """For each invoice without a known order, the uninvoiced order it most likely bills.

    An order is a candidate if its vendor agrees, its value is close to the
    amount, and it was first received 1 to 7 days before.  Invoices look for
    their candidates by vendor, day and size of the value, so an invoice
    never meets all orders of a large vendor.
    """
    # A step of 5 % in value; the amount's range touches two or three steps.
    step = lambda value: F.floor(F.log(F.greatest(value.cast("double"), F.lit(0.001))) * 20)
    billed = ex.invoice_header.filter("po_id is not null").select("po_id").distinct()
    free = (
        D.headers_with_values(ex.po_header, ex.po_item)
        .filter("vendor_id is not null and po_value is not null")
        .join(billed, "po_id", "left_anti")
        .join(_first_receipts(ex), "po_id")
        .select(F.col("po_id").alias("proposed_po"), "vendor_id", "po_value", F.col("first_receipt").alias("day"), step(F.col("po_value")).alias("step"))
    )
    lost = orphans(ex).select("invoice_id", "vendor_id", "invoice_date", "invoice_amount")
    days = F.explode(F.sequence(F.date_sub("invoice_date", 7), F.date_sub("invoice_date", 1))).alias("day")
    steps = F.explode(F.sequence(step(F.col("invoice_amount") / 1.021), step(F.col("invoice_amount") / 0.969))).alias("step")
    searched = lost.filter("vendor_id is not null").select("*", days).select("*", steps)
    found = searched.join(free, ["vendor_id", "day", "step"]).filter(_in_band("invoice_amount", "po_value"))
    nearest = F.min(F.struct(F.abs(F.col("po_value") - F.col("invoice_amount")).alias("apart"), "proposed_po", "po_value"))
    best = found.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n_candidates"), nearest.alias("best"))
    return lost.join(best, "invoice_id", "left").select(
        "invoice_id", "invoice_amount", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), "best.proposed_po", "best.po_value"
    )


def orphan_invoice_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """The order that each invoice without a known order most likely bills."""
    return order_proposals(load_extracts(spark, folder))


ORPHAN_INVOICE_PROPOSALS_SQL = with_documents(
    """
fr AS (SELECT po_id, min(receipt_date) AS day FROM goods_receipt WHERE movement_type = '101' GROUP BY po_id),
free AS (SELECT * FROM hv JOIN fr USING (po_id) WHERE po_id NOT IN (SELECT po_id FROM invoice_header WHERE po_id IS NOT NULL)),
lost AS (SELECT * FROM invs WHERE po_id IS NULL OR po_id NOT IN (SELECT po_id FROM po_header)),
c AS (
  SELECT l.invoice_id, l.invoice_amount, f.po_id AS proposed_po, f.po_value,
    row_number() OVER (PARTITION BY l.invoice_id ORDER BY abs(f.po_value - l.invoice_amount), f.po_id) AS place
  FROM lost l LEFT JOIN free f ON f.vendor_id = l.vendor_id AND l.invoice_amount BETWEEN 0.97 * f.po_value AND 1.02 * f.po_value
    AND l.invoice_date - f.day BETWEEN 1 AND 7
)
SELECT invoice_id, max(invoice_amount) AS invoice_amount, count(proposed_po) AS n_candidates,
  max(proposed_po) FILTER (place = 1) AS proposed_po, max(po_value) FILTER (place = 1) AS po_value
FROM c GROUP BY invoice_id
"""
)


def review_signals(ex: Extracts, least_invoices: int = 20, deviations: float = 3.0) -> DataFrame:
    """Signs of something unusual in each invoice, ranked for payment review.

    The signals concern its order, amount, timing and vendor, and how far the
    amount is from the vendor's others; ``score`` counts them.
    """
    inv = D.unique_invoices(ex.invoice_header, "po_id", "vendor_id", "invoice_date", "invoice_amount")
    orders = D.headers_with_values(ex.po_header, ex.po_item).select(
        "po_id", "po_value", F.col("vendor_id").alias("order_vendor"), F.lit(True).alias("known")
    )
    usual = inv.filter("vendor_id is not null").groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("invoice_amount").cast("double")).alias("mean"),
        F.stddev_pop(F.col("invoice_amount").cast("double")).alias("spread"),
    ).filter(F.col("n") >= least_invoices)
    facts = D.with_order_facts(inv, orders, _first_receipts(ex)).join(usual, "vendor_id", "left")
    known = F.coalesce("known", F.lit(False))
    in_time = F.coalesce(F.datediff("invoice_date", "first_receipt").between(1, 7), F.lit(False))
    signals = {
        "no_order": ~known,
        "amount_off": ~_in_band("invoice_amount", "po_value"),
        "timing_off": known & ~in_time,
        "other_vendor": F.col("vendor_id") != F.col("order_vendor"),
        "unusual_amount": F.abs(F.col("invoice_amount").cast("double") - F.col("mean")) > deviations * F.col("spread"),
    }
    scored = facts.select(
        "invoice_id", "invoice_amount", *[F.coalesce(signal, F.lit(False)).alias(name) for name, signal in signals.items()]
    ).withColumn("score", sum(F.col(name).cast("int") for name in signals))
    order = [F.desc("score"), F.abs("invoice_amount").desc(), F.asc("invoice_id")]
    return global_row_number(scored, order, "review_rank").select("invoice_id", *signals, "score", "review_rank")


def invoice_review_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with its signs of something unusual, ranked for payment review."""
    return review_signals(load_extracts(spark, folder))


INVOICE_REVIEW_RANKING_SQL = with_documents(
    """
fr AS (SELECT po_id, min(receipt_date) AS day FROM goods_receipt WHERE movement_type = '101' GROUP BY po_id),
u AS (
  SELECT vendor_id, avg(invoice_amount::DOUBLE) AS mean, stddev_pop(invoice_amount::DOUBLE) AS spread
  FROM invs WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) >= 20
),
s AS (
  SELECT i.invoice_id, i.invoice_amount, hv.po_id IS NULL AS no_order,
    coalesce(i.invoice_amount NOT BETWEEN 0.97 * po_value AND 1.02 * po_value, false) AS amount_off,
    hv.po_id IS NOT NULL AND NOT coalesce(i.invoice_date - fr.day BETWEEN 1 AND 7, false) AS timing_off,
    coalesce(i.vendor_id <> hv.vendor_id, false) AS other_vendor,
    coalesce(abs(i.invoice_amount::DOUBLE - mean) > 3 * spread, false) AS unusual_amount
  FROM invs i LEFT JOIN hv ON hv.po_id = i.po_id LEFT JOIN fr ON fr.po_id = i.po_id LEFT JOIN u ON u.vendor_id = i.vendor_id
),
t AS (SELECT *, no_order::INT + amount_off::INT + timing_off::INT + other_vendor::INT + unusual_amount::INT AS score FROM s)
SELECT invoice_id, no_order, amount_off, timing_off, other_vendor, unusual_amount, score,
  row_number() OVER (ORDER BY score DESC, abs(invoice_amount) DESC, invoice_id) AS review_rank FROM t
"""
)
