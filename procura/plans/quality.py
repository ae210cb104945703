"""Data-quality jobs: extract validation, receipt quarantine, date checks,
late arrivals and header change history.

Validation counts rule breaks per table so a load can be accepted or
stopped; the quarantine job splits goods movements into clean and rejected
rows and writes both.  Each writer puts its output in a new folder per run,
so reruns never remove earlier results.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.plans.common_sql import with_documents
from procura.session import shared_folder
from procura.sources import tables
from procura.sources.extracts import Extracts, load_extracts

# -- extract validation ------------------------------------------------------

# The rules checked per table, in report order.
VALIDATION_RULES = {
    "po_header": ["repeated_row", "null_vendor", "unknown_vendor", "bad_currency", "superseded"],
    "po_item": ["repeated_row", "orphan", "null_material", "null_quantity", "null_price", "nonpositive_quantity"],
    "goods_receipt": ["repeated_row", "unknown_line", "before_order"],
    "invoice_header": ["repeated_row", "null_po", "unknown_po", "negative_amount", "bad_currency"],
}


def _rule_rows(table: str, counts: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of rule counts into (table_name, rule, n_rows)."""
    rules = VALIDATION_RULES[table]
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                                    F.col(r).cast("long").alias("n_rows")) for r in rules]))
    )


def _repeats(df: DataFrame) -> DataFrame:
    """Row count minus distinct row count, as a one-row frame."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return total.unionByName(distinct, allowMissingColumns=True).agg(
        (F.max("_total") - F.coalesce(F.max("_distinct"), F.lit(0))).alias("repeated_row")
    )


def validate(ex: Extracts) -> DataFrame:
    """Rows breaking each data rule, one row per (table, rule)."""
    known_vendor = D.key_flag(ex.vendor_master, ["vendor_id"], "_known_vendor")
    header_ids = D.key_flag(ex.po_header, ["po_id"], "_known_po")
    bad_currency = F.col("currency").isNull() | (F.col("currency") != "INR")

    hdr = ex.po_header.distinct()
    latest = hdr.groupBy("po_id").agg(F.max("changed_at").alias("_latest"))
    hdr_counts = (
        hdr.join(known_vendor, "vendor_id", "left")
        .join(latest, "po_id", "left")
        .agg(
            F.count_if(F.col("vendor_id").isNull()).alias("null_vendor"),
            F.count_if(F.col("vendor_id").isNotNull() & F.col("_known_vendor").isNull()).alias("unknown_vendor"),
            F.count_if(bad_currency).alias("bad_currency"),
            F.count_if(F.col("changed_at") < F.col("_latest")).alias("superseded"),
        )
    )
    items = D.unique_items(ex.po_item)
    item_counts = items.join(header_ids, "po_id", "left").agg(
        F.count_if(F.col("_known_po").isNull()).alias("orphan"),
        F.count_if(F.col("material_id").isNull()).alias("null_material"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
    )
    lines = D.key_flag(ex.po_item, ["po_id", "item_no"], "_known_line")
    latest_order = ex.po_header.groupBy("po_id").agg(F.max("order_date").alias("_latest_order"))
    gr_counts = (
        ex.goods_receipt.distinct()
        .join(lines, ["po_id", "item_no"], "left")
        .join(latest_order, "po_id", "left")
        .agg(
            F.count_if(F.col("_known_line").isNull()).alias("unknown_line"),
            F.count_if(F.col("receipt_date") <= F.col("_latest_order")).alias("before_order"),
        )
    )
    inv_counts = (
        ex.invoice_header.distinct()
        .join(header_ids, "po_id", "left")
        .agg(
            F.count_if(F.col("po_id").isNull()).alias("null_po"),
            F.count_if(F.col("po_id").isNotNull() & F.col("_known_po").isNull()).alias("unknown_po"),
            F.count_if(F.col("invoice_amount") < 0).alias("negative_amount"),
            F.count_if(bad_currency).alias("bad_currency"),
        )
    )

    def with_repeats(table: str, raw: DataFrame, counts: DataFrame) -> DataFrame:
        both = counts.unionByName(_repeats(raw), allowMissingColumns=True)
        merged = both.agg(*[F.max(c).alias(c) for c in VALIDATION_RULES[table]])
        return _rule_rows(table, merged)

    parts = [
        with_repeats("po_header", ex.po_header, hdr_counts),
        with_repeats("po_item", ex.po_item, item_counts),
        with_repeats("goods_receipt", ex.goods_receipt, gr_counts),
        with_repeats("invoice_header", ex.invoice_header, inv_counts),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_load_log(counts: DataFrame, log_root: str) -> DataFrame:
    """Append this run's rule counts to the load log under ``log_root``.

    Each run writes its own folder, stamped with a run id and time, so the
    log keeps every load's verdict.  Returns the written rows.
    """
    run_id = uuid.uuid4().hex
    stamped = counts.withColumns({"run_id": F.lit(run_id), "logged_at": F.current_timestamp()})
    path = f"{log_root.rstrip('/')}/run_id={run_id}"
    stamped.drop("run_id").write.mode("errorifexists").parquet(path)
    return counts.sparkSession.read.parquet(path).select("table_name", "rule", "n_rows")


def extract_validation(spark: SparkSession, folder: str, log_root: str | None = None) -> DataFrame:
    """Validate the raw extracts and log rows breaking each rule.

    Every extract is read with its declared schema, so a missing column
    fails the load at once.
    """
    ex = load_extracts(spark, folder, strict=True)
    for name in VALIDATION_RULES:
        getattr(ex, name)
    root = log_root or f"{shared_folder(spark)}/procura/tables/load_log"
    return write_load_log(validate(ex), root)


EXTRACT_VALIDATION_SQL = """
WITH h AS (SELECT DISTINCT * FROM po_header),
i AS (SELECT DISTINCT * FROM po_item),
g AS (SELECT DISTINCT * FROM goods_receipt),
v AS (SELECT DISTINCT * FROM invoice_header),
lt AS (SELECT po_id, max(changed_at) AS m FROM po_header GROUP BY po_id),
lo AS (SELECT po_id, max(order_date) AS m FROM po_header GROUP BY po_id)
SELECT * FROM (VALUES
 ('po_header', 'repeated_row', (SELECT count(*) FROM po_header) - (SELECT count(*) FROM h)),
 ('po_header', 'null_vendor', (SELECT count(*) FROM h WHERE vendor_id IS NULL)),
 ('po_header', 'unknown_vendor', (SELECT count(*) FROM h WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master))),
 ('po_header', 'bad_currency', (SELECT count(*) FROM h WHERE currency IS NULL OR currency <> 'INR')),
 ('po_header', 'superseded', (SELECT count(*) FROM h JOIN lt USING (po_id) WHERE changed_at < m)),
 ('po_item', 'repeated_row', (SELECT count(*) FROM po_item) - (SELECT count(*) FROM i)),
 ('po_item', 'orphan', (SELECT count(*) FROM i WHERE po_id NOT IN (SELECT po_id FROM po_header))),
 ('po_item', 'null_material', (SELECT count(*) FROM i WHERE material_id IS NULL)),
 ('po_item', 'null_quantity', (SELECT count(*) FROM i WHERE quantity IS NULL)),
 ('po_item', 'null_price', (SELECT count(*) FROM i WHERE unit_price IS NULL)),
 ('po_item', 'nonpositive_quantity', (SELECT count(*) FROM i WHERE quantity <= 0)),
 ('goods_receipt', 'repeated_row', (SELECT count(*) FROM goods_receipt) - (SELECT count(*) FROM g)),
 ('goods_receipt', 'unknown_line', (SELECT count(*) FROM g WHERE NOT EXISTS (SELECT 1 FROM po_item p WHERE p.po_id = g.po_id AND p.item_no = g.item_no))),
 ('goods_receipt', 'before_order', (SELECT count(*) FROM g JOIN lo USING (po_id) WHERE receipt_date <= m)),
 ('invoice_header', 'repeated_row', (SELECT count(*) FROM invoice_header) - (SELECT count(*) FROM v)),
 ('invoice_header', 'null_po', (SELECT count(*) FROM v WHERE po_id IS NULL)),
 ('invoice_header', 'unknown_po', (SELECT count(*) FROM v WHERE po_id IS NOT NULL AND po_id NOT IN (SELECT po_id FROM po_header))),
 ('invoice_header', 'negative_amount', (SELECT count(*) FROM v WHERE invoice_amount < 0)),
 ('invoice_header', 'bad_currency', (SELECT count(*) FROM v WHERE currency IS NULL OR currency <> 'INR'))
) t(table_name, rule, n_rows)
"""

# -- receipt quarantine -------------------------------------------------------


def classify_receipts(ex: Extracts) -> DataFrame:
    """Distinct goods movements with a rejection reason (null when clean)."""
    lines = D.key_flag(ex.po_item, ["po_id", "item_no"], "_known_line")
    orders = D.key_flag(ex.po_header, ["po_id"], "_known_po")
    moves = ex.goods_receipt.distinct().join(lines, ["po_id", "item_no"], "left").join(orders, "po_id", "left")
    reason = (
        F.when(F.col("_known_line").isNull(), F.lit("unknown_line"))
        .when(F.col("_known_po").isNull(), F.lit("unknown_order"))
        .when(~F.col("movement_type").isin("101", "102") | (F.col("quantity") <= 0), F.lit("bad_movement"))
    )
    cols = [f.name for f in ex.goods_receipt.schema.fields]
    return moves.select(*cols, reason.alias("reason"))


def clean_receipts(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Split goods movements into clean and quarantined rows and write both.

    One pass writes both, split by ``clean``, to a folder of its own for each
    run below ``output_root``.  Returns every distinct movement with its
    reason, as written.
    """
    root = (output_root or f"{shared_folder(spark)}/procura/tables").rstrip("/")
    classified = classify_receipts(load_extracts(spark, folder))
    flagged = classified.withColumn("clean", F.col("reason").isNull())
    return tables.write_run(flagged, f"{root}/receipts", "clean").select(*classified.columns)


CLEAN_RECEIPTS_SQL = """
WITH g AS (SELECT DISTINCT * FROM goods_receipt)
SELECT g.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM po_item p WHERE p.po_id = g.po_id AND p.item_no = g.item_no) THEN 'unknown_line'
       WHEN g.po_id NOT IN (SELECT po_id FROM po_header) THEN 'unknown_order'
       WHEN movement_type NOT IN ('101', '102') OR quantity <= 0 THEN 'bad_movement' END AS reason
FROM g
"""

# -- date checks --------------------------------------------------------------


def date_anomalies(ex: Extracts) -> DataFrame:
    """Documents whose dates contradict the order -> receipt -> invoice sequence."""
    hdr = D.current_headers(ex.po_header).select("po_id", "order_date")
    moves = D.unique_movements(ex.goods_receipt, "po_id", "receipt_date").join(hdr, "po_id")
    early_receipts = moves.filter(F.col("receipt_date") < F.col("order_date")).select(
        F.lit("receipt_before_order").alias("kind"), F.col("receipt_id").alias("doc_id"),
        F.col("receipt_line").alias("doc_line"), "po_id",
        F.col("receipt_date").alias("doc_date"), F.col("order_date").alias("ref_date"),
    )
    first_receipt = (
        ex.goods_receipt.filter(F.col("movement_type") == "101")
        .groupBy("po_id")
        .agg(F.min("receipt_date").alias("_first"))
    )
    inv = D.unique_invoices(ex.invoice_header, "po_id", "invoice_date", "posting_date")
    early_invoices = inv.join(first_receipt, "po_id").filter(F.col("invoice_date") < F.col("_first")).select(
        F.lit("invoice_before_receipt").alias("kind"), F.col("invoice_id").alias("doc_id"),
        F.lit(None).cast("int").alias("doc_line"), "po_id",
        F.col("invoice_date").alias("doc_date"), F.col("_first").alias("ref_date"),
    )
    early_postings = inv.filter(F.col("posting_date") < F.col("invoice_date")).select(
        F.lit("posting_before_invoice").alias("kind"), F.col("invoice_id").alias("doc_id"),
        F.lit(None).cast("int").alias("doc_line"), "po_id",
        F.col("posting_date").alias("doc_date"), F.col("invoice_date").alias("ref_date"),
    )
    return early_receipts.unionByName(early_invoices).unionByName(early_postings)


def document_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts before ordering, invoices before receipt, postings before invoicing."""
    return date_anomalies(load_extracts(spark, folder))


DOCUMENT_DATE_ANOMALIES_SQL = with_documents(
    """
mv AS (SELECT DISTINCT receipt_id, receipt_line, po_id, receipt_date FROM goods_receipt),
fr AS (SELECT po_id, min(receipt_date) AS f FROM goods_receipt WHERE movement_type = '101' GROUP BY po_id)
SELECT 'receipt_before_order' AS kind, receipt_id AS doc_id, receipt_line AS doc_line, po_id,
  receipt_date AS doc_date, order_date AS ref_date
FROM mv JOIN hdr USING (po_id) WHERE receipt_date < order_date
UNION ALL
SELECT 'invoice_before_receipt', invoice_id, NULL::INTEGER, po_id, invoice_date, f
FROM invs JOIN fr USING (po_id) WHERE invoice_date < f
UNION ALL
SELECT 'posting_before_invoice', invoice_id, NULL::INTEGER, po_id, posting_date, invoice_date
FROM invs WHERE posting_date < invoice_date
"""
)


def late_documents(ex: Extracts, max_delay_days: int = 2) -> DataFrame:
    """Movements and invoices that reached the extract more than
    ``max_delay_days`` after their business date (UTC dates)."""
    moves = D.unique_movements(ex.goods_receipt, "receipt_date", "entered_at").select(
        F.lit("goods_receipt").alias("source"), F.col("receipt_id").alias("doc_id"),
        F.col("receipt_line").alias("doc_line"), F.col("receipt_date").alias("business_date"), "entered_at",
    )
    invoices = D.unique_invoices(ex.invoice_header, "posting_date", "entered_at").select(
        F.lit("invoice_header").alias("source"), F.col("invoice_id").alias("doc_id"),
        F.lit(None).cast("int").alias("doc_line"), F.col("posting_date").alias("business_date"), "entered_at",
    )
    both = moves.unionByName(invoices).withColumn(
        "delay_days", C.days_between(C.utc_date("entered_at"), "business_date")
    )
    return both.filter(F.col("delay_days") > max_delay_days)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Movements and invoices that arrived more than two days late."""
    return late_documents(load_extracts(spark, folder))


LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT DISTINCT 'goods_receipt' AS source, receipt_id AS doc_id, receipt_line AS doc_line,
    receipt_date AS business_date, entered_at FROM goods_receipt
  UNION ALL
  SELECT DISTINCT 'invoice_header', invoice_id, NULL::INTEGER, posting_date, entered_at FROM invoice_header
)
SELECT source, doc_id, doc_line, business_date, entered_at,
  CAST(date_diff('day', business_date, CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay_days
FROM d WHERE date_diff('day', business_date, CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) > 2
"""

# -- header change history ----------------------------------------------------

# Header fields tracked between versions.
TRACKED_FIELDS = ["vendor_id", "purch_org", "plant", "doc_type", "order_date", "currency"]


def change_history(ex: Extracts) -> DataFrame:
    """One row per changed field between consecutive versions of an order."""
    versions = ex.po_header.distinct()
    # Windows per order see only that order's few versions.
    order = Window.partitionBy("po_id").orderBy("changed_at")
    with_prev = versions.select(
        "po_id", "changed_at",
        *[F.col(f).cast("string").alias(f) for f in TRACKED_FIELDS],
        *[F.lag(F.col(f).cast("string")).over(order).alias(f"_old_{f}") for f in TRACKED_FIELDS],
        F.row_number().over(order).alias("_version"),
    ).filter(F.col("_version") > 1)
    changes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"), F.col(f"_old_{f}").alias("old_value"), F.col(f).alias("new_value"),
                (~F.col(f).eqNullSafe(F.col(f"_old_{f}"))).alias("_changed"),
            )
            for f in TRACKED_FIELDS
        ]
    )
    exploded = with_prev.select("po_id", "changed_at", F.inline(changes))
    return exploded.filter("_changed").select("po_id", "changed_at", "field", "old_value", "new_value")


def po_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields that changed between consecutive versions of an order."""
    return change_history(load_extracts(spark, folder))


PO_CHANGE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM po_header),
p AS (
  SELECT po_id, changed_at,
    vendor_id::VARCHAR AS vendor_id, purch_org, plant, doc_type, strftime(order_date, '%Y-%m-%d') AS order_date, currency,
    lag(vendor_id::VARCHAR) OVER w AS o_vendor_id, lag(purch_org) OVER w AS o_purch_org, lag(plant) OVER w AS o_plant,
    lag(doc_type) OVER w AS o_doc_type, lag(strftime(order_date, '%Y-%m-%d')) OVER w AS o_order_date,
    lag(currency) OVER w AS o_currency, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY po_id ORDER BY changed_at)
)
SELECT po_id, changed_at, 'vendor_id' AS field, o_vendor_id AS old_value, vendor_id AS new_value FROM p WHERE rn > 1 AND vendor_id IS DISTINCT FROM o_vendor_id
UNION ALL SELECT po_id, changed_at, 'purch_org', o_purch_org, purch_org FROM p WHERE rn > 1 AND purch_org IS DISTINCT FROM o_purch_org
UNION ALL SELECT po_id, changed_at, 'plant', o_plant, plant FROM p WHERE rn > 1 AND plant IS DISTINCT FROM o_plant
UNION ALL SELECT po_id, changed_at, 'doc_type', o_doc_type, doc_type FROM p WHERE rn > 1 AND doc_type IS DISTINCT FROM o_doc_type
UNION ALL SELECT po_id, changed_at, 'order_date', o_order_date, order_date FROM p WHERE rn > 1 AND order_date IS DISTINCT FROM o_order_date
UNION ALL SELECT po_id, changed_at, 'currency', o_currency, currency FROM p WHERE rn > 1 AND currency IS DISTINCT FROM o_currency
"""
