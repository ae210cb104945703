"""General ledger: balanced postings of all documents, and their trial balance.

Each document posts the same amount to the debit of one account and to the
credit of another.  Goods received and not yet billed stand on ``gr_ir`` until
their invoice arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.session import run_folder
from procura.sources import tables
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL


def _posted(rows: DataFrame, document: Column, day: str, debit: str, credit: str, amount: Column) -> DataFrame:
    """One posting per row; a negative amount swaps the accounts, and nothing is posted for null or 0."""
    swapped = F.col("signed") < 0
    return rows.select(document.alias("document"), F.col(day).alias("posted_on"), amount.cast(MONEY_TOTAL).alias("signed")).filter(
        "signed <> 0"
    ).select(
        "document", "posted_on",
        F.when(swapped, credit).otherwise(debit).alias("debit_account"),
        F.when(swapped, debit).otherwise(credit).alias("credit_account"),
        F.abs("signed").alias("amount"),
    )


def postings(ex: Extracts) -> DataFrame:
    """The postings of all goods movements, invoices that are not parked, and payments."""
    line = ["po_id", "item_no"]
    prices = D.unique_items(ex.po_item).select(*line, "unit_price")
    moves = D.unique_movements(ex.goods_receipt, *line, "movement_type", "receipt_date", "quantity").join(prices, line)
    value = F.col("quantity") * F.col("unit_price")
    sign = F.when(F.col("movement_type") == "101", 1).when(F.col("movement_type") == "102", -1)
    invoices = D.unique_invoices(ex.invoice_header, "posting_date", "invoice_amount", "invoice_status")
    payments = ex.payment.select("payment_id", "payment_line", "payment_date", "amount", "discount").distinct()
    number = lambda *parts: F.concat_ws("/", *parts)
    parts = [
        _posted(moves, number(F.lit("receipt"), "receipt_id", "receipt_line"), "receipt_date", "stock", "gr_ir", sign * value),
        _posted(invoices.filter(~F.col("invoice_status").eqNullSafe("A")), number(F.lit("invoice"), "invoice_id"),
                "posting_date", "gr_ir", "payables", F.col("invoice_amount")),
        _posted(payments, number(F.lit("payment"), "payment_id", "payment_line"), "payment_date", "payables", "bank", F.col("amount")),
        _posted(payments, number(F.lit("payment"), "payment_id", "payment_line"), "payment_date", "payables", "discount", F.col("discount")),
    ]
    return reduce(DataFrame.unionByName, parts)


def trial_balance(posted: DataFrame) -> DataFrame:
    """Debits, credits and closing balance per account and month with postings."""
    sides = F.explode(F.array(
        F.struct(F.col("debit_account").alias("account"), F.col("amount").alias("debit"), F.lit(0).cast(MONEY_TOTAL).alias("credit")),
        F.struct(F.col("credit_account").alias("account"), F.lit(0).cast(MONEY_TOTAL).alias("debit"), F.col("amount").alias("credit")),
    ))
    sums = posted.select(C.month_text("posted_on").alias("month"), sides.alias("side")).groupBy("side.account", "month").agg(
        C.money_total("side.debit").alias("debit"), C.money_total("side.credit").alias("credit")
    )
    # One row per account and month, so the running balance is small.
    so_far = Window.partitionBy("account").orderBy("month")
    return sums.withColumn("closing_balance", F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(MONEY_TOTAL))


def ledger_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Trial balance per account and month; the postings behind it are written to the shared work folder."""
    written = tables.write_run(postings(load_extracts(spark, folder)), run_folder(spark, "ledger_postings"))
    return trial_balance(written)


LEDGER_TRIAL_BALANCE_SQL = """
WITH d AS (
  SELECT receipt_date AS d, 'stock' AS dr, 'gr_ir' AS cr, CASE movement_type WHEN '101' THEN 1 WHEN '102' THEN -1 END * g.quantity * unit_price AS v
  FROM (SELECT DISTINCT * FROM goods_receipt) g JOIN (SELECT DISTINCT * FROM po_item) i USING (po_id, item_no)
  UNION ALL SELECT posting_date, 'gr_ir', 'payables', invoice_amount FROM (SELECT DISTINCT * FROM invoice_header) WHERE coalesce(invoice_status, '') <> 'A'
  UNION ALL SELECT payment_date, 'payables', 'bank', amount FROM (SELECT DISTINCT * FROM payment)
  UNION ALL SELECT payment_date, 'payables', 'discount', discount FROM (SELECT DISTINCT * FROM payment)
),
s AS (
  SELECT CASE WHEN v > 0 THEN dr ELSE cr END AS account, d, abs(v) AS debit, 0 AS credit FROM d WHERE v <> 0
  UNION ALL SELECT CASE WHEN v > 0 THEN cr ELSE dr END, d, 0, abs(v) FROM d WHERE v <> 0
),
m AS (SELECT account, strftime(d, '%Y-%m') AS month, sum(debit) AS debit, sum(credit) AS credit FROM s GROUP BY ALL)
SELECT account, month, debit::DECIMAL(38,2) AS debit, credit::DECIMAL(38,2) AS credit,
  (sum(debit - credit) OVER (PARTITION BY account ORDER BY month))::DECIMAL(38,2) AS closing_balance
FROM m
"""
