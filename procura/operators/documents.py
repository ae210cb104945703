"""Building blocks over the raw extracts.

Rules shared by the reports:

* exact repeated rows count once;
* the current header of an order is its version with the greatest
  ``changed_at`` (versions equal in ``po_id`` and ``changed_at`` are copies);
* a line's value is quantity x unit price, an order's value the sum of its
  line values (null when no line has a value);
* a line's receipt date is the earliest ``receipt_date`` of its '101'
  movements;
* an order's invoice is its earliest by ``invoice_date``, then ``invoice_id``.

Each function returns a lazy DataFrame.  Deduplications and per-key picks
are aggregations or ``row_number() = 1`` windows partitioned by the key, so
they shuffle once on the key and Spark can trim each partition to one row per
key before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions import columns as C


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per ``keys`` under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_headers(po_header: DataFrame) -> DataFrame:
    """One row per ``po_id``: its newest header version."""
    return latest_per_key(
        po_header.filter(F.col("po_id").isNotNull()), ["po_id"], [F.col("changed_at").desc()]
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys``, in as many partitions as the session's shuffles have.

    Named outright, that number is kept, also by the joins that follow on
    these keys.  Otherwise adaptive execution merges partitions by their
    compressed size, and documents take many times as much in the hash tables
    and sorts of a task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def by_order(rows: DataFrame) -> DataFrame:
    """The ``rows`` that belong to an order, spread by ``po_id`` for all steps that follow."""
    return spread(rows.filter(F.col("po_id").isNotNull()), "po_id")


def unique_items(po_item: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed, hash-partitioned by ``po_id``.

    Partitioning by the order key first lets the deduplication, the order
    totals and every join on ``po_id`` reuse one shuffle of the lines
    instead of shuffling them again for each.  Lines without an order key
    belong to no order and are dropped here.
    """
    return by_order(po_item).distinct()


def valued_items(po_item: DataFrame) -> DataFrame:
    """Distinct order lines with ``item_value``."""
    return unique_items(po_item).withColumn("item_value", C.line_value())


def order_values(items: DataFrame) -> DataFrame:
    """Per order: ``n_lines`` and ``po_value`` from valued distinct lines."""
    return items.groupBy("po_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        C.money_sum("item_value").alias("po_value"),
    )


def headers_with_values(po_header: DataFrame, po_item: DataFrame) -> DataFrame:
    """Current headers with ``po_value`` (null without valued lines)."""
    values = order_values(valued_items(po_item)).select("po_id", "po_value")
    return current_headers(po_header).join(values, "po_id", "left")


def line_receipt_dates(goods_receipt: DataFrame) -> DataFrame:
    """Per line (``po_id``, ``item_no``): ``gr_date``, its first '101' receipt."""
    receipts = goods_receipt.filter(F.col("movement_type") == "101").select("po_id", "item_no", "receipt_date")
    return spread(receipts, "po_id", "item_no").groupBy("po_id", "item_no").agg(F.min("receipt_date").alias("gr_date"))


def first_invoices(invoice_header: DataFrame) -> DataFrame:
    """Per order: its earliest invoice by date, then by lowest id."""
    return latest_per_key(
        invoice_header.filter(F.col("po_id").isNotNull()),
        ["po_id"],
        [F.col("invoice_date").asc(), F.col("invoice_id").asc()],
    )


def _unique_by_key(df: DataFrame, key: list[str], columns: tuple) -> DataFrame:
    """One row per ``key``, keeping ``key`` and ``columns`` (all when none).

    Rows that share a key are identical copies in the extracts, so a plain
    ``distinct`` over the needed columns is a deduplication by key.  Unlike
    a keyed ``dropDuplicates`` it runs as a hash aggregate, and the unused
    columns are never read.
    """
    if columns:
        keep = key + [c for c in columns if c not in key]
        df = df.select(*keep)
    return df.distinct()


def unique_invoices(invoice_header: DataFrame, *columns: str) -> DataFrame:
    """One row per ``invoice_id`` with ``columns`` (rows sharing it are identical)."""
    return _unique_by_key(invoice_header, ["invoice_id"], columns)


def unique_movements(goods_receipt: DataFrame, *columns: str) -> DataFrame:
    """One row per movement (``receipt_id``, ``receipt_line``) with ``columns``."""
    return _unique_by_key(goods_receipt, ["receipt_id", "receipt_line"], columns)


def key_flag(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Distinct non-null ``keys`` of ``df`` with a true ``flag`` column.

    Left-joining this marks existence without multiplying rows and without
    collecting the keys on the driver.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond).select(*keys).distinct().withColumn(flag, F.lit(True))


def with_order_facts(rows: DataFrame, *facts: DataFrame) -> DataFrame:
    """``rows`` left-joined with per-order ``facts`` on ``po_id``.

    Rows without an order match nothing.  They are set aside before the joins,
    so that they do not all travel to one task.
    """
    placed = rows.filter(F.col("po_id").isNotNull())
    for fact in facts:
        placed = placed.join(fact, "po_id", "left")
    return placed.unionByName(rows.filter(F.col("po_id").isNull()), allowMissingColumns=True)


def flow_lines(po_header: DataFrame, po_item: DataFrame, goods_receipt: DataFrame) -> DataFrame:
    """Distinct order lines of orders with a current header, with delivery data.

    Columns: the line's own, ``vendor_id``, ``order_date``, ``plant_hdr``,
    ``doc_type``, ``purch_org``, ``gr_date`` and ``lead_time_days``.
    """
    hdr = current_headers(po_header).select(
        "po_id", "vendor_id", "order_date", F.col("plant").alias("plant_hdr"),
        "doc_type", "purch_org",
    )
    lines = unique_items(po_item).join(hdr, "po_id", "inner")
    return lines.join(line_receipt_dates(goods_receipt), ["po_id", "item_no"], "left").withColumn(
        "lead_time_days", C.days_between("gr_date", "order_date")
    )
