"""Streaming jobs over arriving extracts.

Each job is a Structured Streaming query with its own checkpoint folder.
Restarting a job with the same checkpoint and sink resumes after the last
committed micro-batch: nothing is lost and nothing is counted twice.  The
``*_job`` functions start the query; the report functions run one job until
it has consumed everything present (``availableNow``) and return the sink's
content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.operators import documents as D
from procura.plans.matching import PO_MATCH_STATUS_SQL, existence_status
from procura.session import run_folder
from procura.sources import schemas, tables
from procura.sources.extracts import load_extracts
from procura.sources.schemas import MONEY_TOTAL
from procura.functions import columns as C
from procura.streaming.common import order_snapshot, run_until_caught_up, stream_extract, touched_values

# Invoice ids in one folder of the stored clearing documents.
INVOICE_RANGE = 1_000_000


def _start(df: DataFrame, checkpoint: str, trigger_once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").start(sink["path"])


# -- invoices appended once per id ------------------------------------------------


def invoice_dedup_job(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Append each invoice document to a table once per ``invoice_id``.

    The stream's state remembers the ids it has seen, so a copy is recognised
    however late it arrives and in whatever order files land.
    """
    invoices = stream_extract(spark, landing, "invoice_header").dropDuplicates(["invoice_id"])
    return _start(invoices, checkpoint, trigger_once, path=table_root)


def read_invoices(spark: SparkSession, table_root: str) -> DataFrame:
    """The invoices that :func:`invoice_dedup_job` has kept."""
    return tables.read_table(spark, table_root, schemas.ddl(schemas.INVOICE_HEADER))


def streaming_invoice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices streamed into a clean table once per invoice id."""
    run = run_folder(spark, "invoice_dedup")
    run_until_caught_up(invoice_dedup_job(spark, folder, f"{run}/invoices", f"{run}/checkpoint"))
    return read_invoices(spark, f"{run}/invoices")


STREAMING_INVOICE_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_header"

# -- running daily receipt totals ---------------------------------------------------

DAILY_RECEIPTS = "receipt_date date, n_movements long, n_lines long, qty_in long, qty_out long"


def daily_totals(moves: DataFrame) -> DataFrame:
    """Movements, received lines and quantities per receipt day of distinct movements."""
    is_in, is_out = (F.col("movement_type") == t for t in ("101", "102"))
    quantity = lambda which: F.coalesce(F.sum(F.when(which, F.col("quantity"))), F.lit(0)).cast("long")
    return moves.groupBy("receipt_date").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.count_distinct(F.when(is_in, F.struct("po_id", "item_no"))).alias("n_lines"),
        quantity(is_in).alias("qty_in"),
        quantity(is_out).alias("qty_out"),
    )


def daily_receipts_job(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Keep per-day receipt totals current, however late movements arrive.

    Movements are stored split by receipt month.  After each micro-batch the
    totals of the days it touched are derived from the stored movements of
    their months, where copies count once, and appended.
    """
    moves_root, totals_root = f"{table_root}/movements", f"{table_root}/totals"
    month = F.coalesce(F.date_format("receipt_date", "yyyy-MM"), F.lit("none"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.add_rows(batch.withColumn("month", month), moves_root, "month")
        stored = tables.read_table(batch.sparkSession, moves_root, f"{schemas.ddl(schemas.GOODS_RECEIPT)}, month string")
        near = stored.filter(F.col("month").isin(touched_values(batch, month)))
        totals = daily_totals(near.dropDuplicates(["receipt_id", "receipt_line"]))
        changed = totals.join(batch.select("receipt_date").distinct(), "receipt_date", "left_semi")
        tables.add_rows(changed.withColumn("batch", F.lit(batch_id).cast("long")), totals_root)
        batch.unpersist()

    return _start(stream_extract(spark, landing, "goods_receipt"), checkpoint, trigger_once,
                  mode="append", foreach_batch=write)


def read_daily_receipts(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest totals of each day that :func:`daily_receipts_job` has written."""
    return tables.newest(tables.read_table(spark, f"{table_root}/totals", f"{DAILY_RECEIPTS}, batch long"), "receipt_date", "batch")


def streaming_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-day receipt totals from the movement stream."""
    run = run_folder(spark, "daily_receipts")
    run_until_caught_up(daily_receipts_job(spark, folder, f"{run}/tables", f"{run}/checkpoint"))
    return read_daily_receipts(spark, f"{run}/tables")


STREAMING_DAILY_RECEIPTS_SQL = """
WITH mv AS (SELECT DISTINCT * FROM goods_receipt)
SELECT receipt_date, count(*)::BIGINT AS n_movements,
  count(DISTINCT CASE WHEN movement_type = '101' THEN (po_id, item_no) END)::BIGINT AS n_lines,
  coalesce(sum(quantity) FILTER (WHERE movement_type = '101'), 0)::BIGINT AS qty_in,
  coalesce(sum(quantity) FILTER (WHERE movement_type = '102'), 0)::BIGINT AS qty_out
FROM mv GROUP BY receipt_date
"""

# -- match status ----------------------------------------------------------------------


STATUS = "po_id long, has_gr boolean, has_invoice boolean, match_status string"


def match_status_job(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                     trigger_once: bool = True) -> StreamingQuery:
    """Keep per-order document flags and match status current.

    Movements and invoices are merged into one stream of (order, flag)
    events and folded per order; each micro-batch appends the orders whose
    documents it brought, with their new status.
    """
    receipts = stream_extract(spark, landing, "goods_receipt").select(
        "po_id", F.lit(True).alias("gr"), F.lit(False).alias("inv")
    )
    invoices = stream_extract(spark, landing, "invoice_header").select(
        "po_id", F.lit(False).alias("gr"), F.lit(True).alias("inv")
    )
    flags = (
        receipts.unionByName(invoices)
        .filter(F.col("po_id").isNotNull())
        .groupBy("po_id")
        .agg(F.max("gr").alias("has_gr"), F.max("inv").alias("has_invoice"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = {"match_status": existence_status(), "batch": F.lit(batch_id).cast("long")}
        tables.add_rows(batch.withColumns(stamp), table_root)

    return _start(flags, checkpoint, trigger_once, foreach_batch=write)


def read_match_status(spark: SparkSession, table_root: str, po_header: DataFrame) -> DataFrame:
    """Status of every current order: documents seen so far, 'open' without."""
    stored = tables.newest(tables.read_table(spark, table_root, f"{STATUS}, batch long"), "po_id", "batch")
    orders = D.current_headers(po_header).select("po_id")
    return orders.join(stored, "po_id", "left").select(
        "po_id",
        F.coalesce("has_gr", F.lit(False)).alias("has_gr"),
        F.coalesce("has_invoice", F.lit(False)).alias("has_invoice"),
        F.coalesce("match_status", F.lit("open")).alias("match_status"),
    )


# Once both streams are consumed the statuses equal the batch report's.
STREAMING_MATCH_STATUS_SQL = PO_MATCH_STATUS_SQL


def streaming_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Match status per order kept current from the movement and invoice streams."""
    run = run_folder(spark, "match_status")
    po_header = load_extracts(spark, folder).po_header
    run_until_caught_up(match_status_job(spark, folder, f"{run}/status", f"{run}/checkpoint"))
    return read_match_status(spark, f"{run}/status", po_header)


# -- vendor spend as header versions arrive ----------------------------------------------


VENDOR_CHANGES = "vendor_id long, spend decimal(38,2), n_pos long, batch long, run long"


def vendor_moves(versions: DataFrame) -> DataFrame:
    """Per order touched in a micro-batch: its vendor before and after the batch.

    ``versions`` holds, per order, every header version seen so far as
    (changed_at, vendor_id, arrived_at), where ``arrived_at`` is the
    timestamp of the micro-batch that delivered it.  Versions of the latest
    micro-batch are new; the newest version by ``changed_at`` among the
    earlier ones gives the old vendor, among all of them the new vendor.
    """
    arrived = F.array_max(F.transform("versions", lambda v: v["arrived_at"]))
    earlier = F.filter("versions", lambda v: v["arrived_at"] < arrived)
    old = F.array_max(earlier)
    new = F.array_max(F.col("versions"))
    return versions.select(
        "po_id",
        F.when(F.size(earlier) > 0, old["vendor_id"]).alias("old_vendor"),
        new["vendor_id"].alias("new_vendor"),
        (F.size(earlier) > 0).alias("_seen_before"),
    ).filter(~F.col("_seen_before") | ~F.col("old_vendor").eqNullSafe(F.col("new_vendor"))).drop("_seen_before")


def vendor_spend_job(spark: SparkSession, landing: str, po_item: DataFrame, table_root: str,
                     checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep ordered spend per vendor as header versions stream in.

    The per-order state is a streaming aggregation: the set of versions seen
    (change time, vendor, micro-batch time), a handful per order, kept in the
    state store.  Each micro-batch emits the orders it touched; their vendor
    before and after the batch become signed changes of spend and order count
    (order values come from the order-line table), summed per vendor and
    appended.  Order values are summed once when the job starts.
    Everything runs as built-in expressions.
    """
    headers = (
        stream_extract(spark, landing, "po_header")
        .filter(F.col("po_id").isNotNull())
        .withColumn("arrived_at", F.current_timestamp())
    )
    versions = headers.groupBy("po_id").agg(
        F.collect_set(F.struct("changed_at", "vendor_id", "arrived_at")).alias("versions")
    )
    values = order_snapshot(D.order_values(D.valued_items(po_item)).select("po_id", "po_value"), table_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        valued = vendor_moves(batch).join(values(batch), "po_id", "left").withColumn(
            "v", F.coalesce(F.col("po_value"), F.lit(0)).cast(MONEY_TOTAL)
        )
        gains = valued.filter(F.col("new_vendor").isNotNull()).select(
            F.col("new_vendor").alias("vendor_id"), F.col("v").alias("spend"), F.lit(1).cast("long").alias("n_pos")
        )
        losses = valued.filter(F.col("old_vendor").isNotNull()).select(
            F.col("old_vendor").alias("vendor_id"), (-F.col("v")).cast(MONEY_TOTAL).alias("spend"),
            F.lit(-1).cast("long").alias("n_pos"),
        )
        changes = gains.unionByName(losses).groupBy("vendor_id").agg(
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"), F.sum("n_pos").cast("long").alias("n_pos")
        )
        stamp = {"batch": F.lit(batch_id).cast("long"), "run": F.lit(tables.new_run())}
        # One file, at most one row per vendor: it appears whole or not at all.  The
        # sums are spread over all tasks; only their results come together.
        tables.add_rows(changes.withColumns(stamp).repartition(1), f"{table_root}/changes")

    return _start(versions, checkpoint, trigger_once, mode="update", foreach_batch=write)


def read_vendor_spend(spark: SparkSession, table_root: str) -> DataFrame:
    """Each vendor's spend and orders: the sum of all changes, each micro-batch as last written."""
    written = tables.read_table(spark, f"{table_root}/changes", VENDOR_CHANGES)
    changes = written.join(written.groupBy("batch").agg(F.max("run").alias("run")), ["batch", "run"])
    totals = changes.groupBy("vendor_id").agg(F.sum("spend").cast(MONEY_TOTAL).alias("spend"), F.sum("n_pos").alias("n_pos"))
    return totals.filter("n_pos > 0")


def streaming_vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running ordered spend per vendor from the header-version stream."""
    run = run_folder(spark, "vendor_spend")
    po_item = load_extracts(spark, folder).po_item
    run_until_caught_up(vendor_spend_job(spark, folder, po_item, f"{run}/spend", f"{run}/checkpoint"))
    return read_vendor_spend(spark, f"{run}/spend")


STREAMING_VENDOR_SPEND_SQL = """
WITH hdr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC) AS rn FROM po_header) WHERE rn = 1
),
v AS (SELECT po_id, sum(quantity * unit_price) AS po_value FROM (SELECT DISTINCT * FROM po_item) GROUP BY po_id)
SELECT vendor_id, coalesce(sum(po_value), 0)::DECIMAL(38,2) AS spend, count(*)::BIGINT AS n_pos
FROM hdr LEFT JOIN v USING (po_id) WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""

# -- open balance of every invoice --------------------------------------------------

BALANCES = (
    "invoice_id long, invoice_amount decimal(18,2), n_payments long, paid decimal(38,2), "
    "open_amount decimal(38,2), last_paid date"
)
CLEARING_DOCUMENTS = "invoice_id long, entry string, invoice_amount decimal(18,2), settled decimal(38,2), payment_date date"


def balances(documents: DataFrame) -> DataFrame:
    """What was paid on each invoice and what is open, from invoices and payments stored together."""
    paid = C.money_total("settled")
    return (
        documents.groupBy("invoice_id")
        .agg(
            F.max("invoice_amount").alias("invoice_amount"), F.count_if(F.col("entry") != "").alias("n_payments"),
            paid.alias("paid"), F.max("payment_date").alias("last_paid"), F.min("entry").alias("first_entry"),
        )
        .filter("first_entry = ''")
        .select(
            "invoice_id", "invoice_amount", "n_payments", "paid",
            (F.col("invoice_amount") - F.col("paid")).cast(MONEY_TOTAL).alias("open_amount"), "last_paid",
        )
    )


def payment_clearing_job(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Keep the open balance of every invoice current, whichever of its documents comes first.

    Invoices and payments are one stream.  They are stored split by ranges of
    invoice ids, so a payment waits there for its invoice.  After each
    micro-batch the balances of the invoices it touched are derived from the
    stored documents, where copies count once, and appended.
    """
    documents_root, balances_root = f"{table_root}/documents", f"{table_root}/balances"
    invoices = stream_extract(spark, landing, "invoice_header").select(
        "invoice_id", F.lit("").alias("entry"), "invoice_amount",
        F.lit(None).cast(MONEY_TOTAL).alias("settled"), F.lit(None).cast("date").alias("payment_date"),
    )
    payments = stream_extract(spark, landing, "payment").filter("invoice_id is not null").select(
        "invoice_id", F.concat_ws("/", "payment_id", "payment_line").alias("entry"),
        F.lit(None).cast(schemas.MONEY).alias("invoice_amount"),
        (F.col("amount") + F.coalesce("discount", F.lit(0))).cast(MONEY_TOTAL).alias("settled"), "payment_date",
    )
    id_range = F.expr(f"invoice_id div {INVOICE_RANGE}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.add_rows(batch.withColumn("id_range", id_range), documents_root, "id_range")
        stored = tables.read_table(batch.sparkSession, documents_root, f"{CLEARING_DOCUMENTS}, id_range long")
        near = stored.filter(F.col("id_range").isin(touched_values(batch, id_range)))
        near = near.join(batch.select("invoice_id").distinct(), "invoice_id", "left_semi")
        changed = balances(near.dropDuplicates(["invoice_id", "entry"])).withColumn("batch", F.lit(batch_id).cast("long"))
        tables.add_rows(changed, balances_root)
        batch.unpersist()

    return _start(invoices.unionByName(payments), checkpoint, trigger_once, mode="append", foreach_batch=write)


def read_balances(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest balance of each invoice that :func:`payment_clearing_job` has written."""
    return tables.newest(tables.read_table(spark, f"{table_root}/balances", f"{BALANCES}, batch long"), "invoice_id", "batch")


def streaming_payment_clearing(spark: SparkSession, folder: str) -> DataFrame:
    """Open balance of every invoice from the streams of invoices and payments."""
    run = run_folder(spark, "payment_clearing")
    run_until_caught_up(payment_clearing_job(spark, folder, f"{run}/tables", f"{run}/checkpoint"))
    return read_balances(spark, f"{run}/tables")


STREAMING_PAYMENT_CLEARING_SQL = """
WITH p AS (
  SELECT invoice_id, count(*) AS n, sum(amount + coalesce(discount, 0)) AS paid, max(payment_date) AS last_paid
  FROM (SELECT DISTINCT * FROM payment) GROUP BY invoice_id
)
SELECT invoice_id, invoice_amount, coalesce(n, 0) AS n_payments, coalesce(paid, 0)::DECIMAL(38,2) AS paid,
  (invoice_amount - coalesce(paid, 0))::DECIMAL(38,2) AS open_amount, last_paid
FROM (SELECT DISTINCT invoice_id, invoice_amount FROM invoice_header) LEFT JOIN p USING (invoice_id)
"""

# -- vendors that fall silent ---------------------------------------------------------

DELIVERY_DAYS = "vendor_id long, day date"
SILENCES = "vendor_id long, last_delivery date, silences array<struct<silent_since:date,resumed_on:date>>"


def vendor_silence_job(spark: SparkSession, landing: str, po_header: DataFrame, table_root: str, checkpoint: str,
                       trigger_once: bool = True, most_days: int = 30) -> StreamingQuery:
    """Keep the days between which each vendor delivered nothing for more than ``most_days`` current.

    Each micro-batch adds its delivery days to those stored per vendor, one row
    for each day at most after copies are dropped.  The silences of the vendors
    it touched are then derived again, so a late movement shortens, splits or
    withdraws one.  Movements of unknown vendors only move the clock.
    """
    days_root, silences_root = f"{table_root}/days", f"{table_root}/silences"
    vendors = order_snapshot(D.current_headers(po_header).select("po_id", "vendor_id"), table_root)
    received = stream_extract(spark, landing, "goods_receipt").filter("movement_type = '101'")
    vendor_range = F.pmod(F.xxhash64("vendor_id"), F.lit(64)).cast("long")

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.join(vendors(batch), "po_id", "left").select("vendor_id", F.col("receipt_date").alias("day")).distinct().persist()
        tables.add_rows(dated.withColumn("vendor_range", vendor_range), days_root, "vendor_range")
        stored = tables.read_table(batch.sparkSession, days_root, f"{DELIVERY_DAYS}, vendor_range long")
        near = stored.filter(F.col("vendor_range").isin(touched_values(dated, vendor_range)))
        touched = dated.select(F.col("vendor_id").alias("touched")).distinct()
        near = near.join(touched, near["vendor_id"].eqNullSafe(touched["touched"]), "left_semi").select("vendor_id", "day").distinct()
        following = F.lead("day").over(Window.partitionBy("vendor_id").orderBy("day"))
        gap = F.when(F.datediff("next", "day") > most_days, F.struct(F.col("day").alias("silent_since"), F.col("next").alias("resumed_on")))
        silences = near.withColumn("next", following).groupBy("vendor_id").agg(
            F.max("day").alias("last_delivery"), F.collect_list(gap).alias("silences")
        )
        tables.add_rows(silences.withColumn("batch", F.lit(batch_id).cast("long")), silences_root)
        dated.unpersist()

    return _start(received, checkpoint, trigger_once, mode="append", foreach_batch=write)


def read_vendor_silences(spark: SparkSession, table_root: str, most_days: int = 30) -> DataFrame:
    """All silences so far; one that lasts has no ``resumed_on`` and counts up to the latest delivery of any vendor."""
    newest = tables.newest(tables.read_table(spark, f"{table_root}/silences", f"{SILENCES}, batch long"), "vendor_id", "batch")
    last_day = F.lit(newest.agg(F.max("last_delivery")).first()[0]).cast("date")
    lasting = F.array(F.struct(F.col("last_delivery").alias("silent_since"), F.lit(None).cast("date").alias("resumed_on")))
    every = newest.filter("vendor_id is not null").select("vendor_id", F.explode(F.concat("silences", lasting)).alias("s"))
    days = C.days_between(F.coalesce("resumed_on", last_day), "silent_since")
    return every.select("vendor_id", "s.*").withColumn("days_silent", days).filter(F.col("days_silent") > most_days)


def streaming_vendor_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for vendors whose deliveries stop for more than 30 days, from the movement stream."""
    run = run_folder(spark, "vendor_silence")
    po_header = load_extracts(spark, folder).po_header
    run_until_caught_up(vendor_silence_job(spark, folder, po_header, f"{run}/tables", f"{run}/checkpoint"))
    return read_vendor_silences(spark, f"{run}/tables")


STREAMING_VENDOR_SILENCE_SQL = """
WITH hdr AS (SELECT po_id, arg_max(coalesce(vendor_id, -1), changed_at) AS vendor_id FROM po_header GROUP BY po_id),
d AS (SELECT DISTINCT vendor_id, receipt_date AS day FROM goods_receipt JOIN hdr USING (po_id) WHERE movement_type = '101' AND vendor_id <> -1),
n AS (SELECT *, lead(day) OVER (PARTITION BY vendor_id ORDER BY day) AS resumed_on FROM d)
SELECT vendor_id, day AS silent_since, resumed_on,
  (coalesce(resumed_on, (SELECT max(receipt_date) FROM goods_receipt WHERE movement_type = '101')) - day)::INTEGER AS days_silent
FROM n WHERE coalesce(resumed_on, (SELECT max(receipt_date) FROM goods_receipt WHERE movement_type = '101')) - day > 30
"""
