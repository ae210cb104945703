"""Payment reports: who is paid late, cash needed by week, bills paid twice.

A payment settles its amount plus the cash discount kept back.  Payments are
counted once per document line and summed per invoice before they meet the
invoices; those without an invoice settle nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.functions.text import reference_key
from procura.operators import documents as D
from procura.session import run_folder
from procura.sources import tables
from procura.sources.extracts import Extracts, load_extracts
from procura.sources.schemas import MONEY_TOTAL


def settlements(payment: DataFrame) -> DataFrame:
    """Distinct payment lines of invoices: ``invoice_id``, ``payment_date`` and ``settled``."""
    lines = payment.filter("invoice_id is not null").select(
        "payment_id", "payment_line", "invoice_id", "payment_date", "amount", "discount"
    )
    settled = (F.col("amount") + F.coalesce("discount", F.lit(0))).cast(MONEY_TOTAL)
    return lines.distinct().select("invoice_id", "payment_date", settled.alias("settled"))


def paid_per_invoice(payment: DataFrame) -> DataFrame:
    """``invoice_id`` and ``paid``, the sum of its payments."""
    return settlements(payment).groupBy("invoice_id").agg(C.money_sum("settled").alias("paid"))


def with_terms(invoices: DataFrame, vendor_terms: DataFrame, *columns: str) -> DataFrame:
    """``invoices`` with ``columns`` of the terms in force on the posting date, null without any.

    A vendor's few agreements travel as one array, newest first, so an invoice
    meets one row instead of a range of dates.
    """
    terms = F.struct("valid_from", "terms_id", *columns)
    agreed = vendor_terms.groupBy("vendor_id").agg(F.sort_array(F.collect_list(terms), asc=False).alias("_terms"))
    in_force = F.get(F.filter("_terms", lambda t: t["valid_from"] <= F.col("posting_date")), F.lit(0))
    return invoices.join(agreed, "vendor_id", "left").withColumns({c: in_force[c] for c in columns}).drop("_terms")


def payment_terms(ex: Extracts) -> DataFrame:
    """Days from posting to full payment of each invoice, against the days agreed.

    An invoice is paid on the first day by which its payments reach its
    amount; for a credit memo, on the first by which they fall to it.
    """
    by_day = settlements(ex.payment).groupBy("invoice_id", "payment_date").agg(F.sum("settled").alias("settled"))
    so_far = F.sum("settled").over(Window.partitionBy("invoice_id").orderBy("payment_date"))
    running = by_day.select("invoice_id", "payment_date", so_far.alias("so_far"))
    invoices = D.unique_invoices(ex.invoice_header, "vendor_id", "posting_date", "invoice_amount")
    amount = F.col("invoice_amount")
    reached = F.when(amount < 0, F.col("so_far") <= amount).otherwise(F.col("so_far") >= amount)
    paid = invoices.join(running, "invoice_id", "left").groupBy("invoice_id", "vendor_id", "posting_date").agg(
        F.min(F.when(reached, F.col("payment_date"))).alias("paid_on")
    )
    days = C.days_between("paid_on", "posting_date")
    return with_terms(paid, ex.vendor_terms, "net_days").select(
        "invoice_id", "vendor_id", "posting_date", "paid_on", days.alias("days_to_pay"), "net_days",
        (days - F.col("net_days")).alias("days_late"),
    )


def invoice_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Days from posting to full payment of each invoice, against the days agreed."""
    return payment_terms(load_extracts(spark, folder))


PAYMENT_CTES = """
invs AS (SELECT DISTINCT * FROM invoice_header),
pays AS (SELECT *, amount + coalesce(discount, 0) AS settled FROM (SELECT DISTINCT * FROM payment) WHERE invoice_id IS NOT NULL),
due AS (
  SELECT i.invoice_id, arg_max(t.net_days, (t.valid_from, t.terms_id)) AS net_days
  FROM invs i JOIN vendor_terms t ON t.vendor_id = i.vendor_id AND t.valid_from <= i.posting_date GROUP BY i.invoice_id
)
"""

INVOICE_PAYMENT_TERMS_SQL = "WITH " + PAYMENT_CTES + """,
running AS (SELECT invoice_id, payment_date, sum(settled) OVER (PARTITION BY invoice_id ORDER BY payment_date) AS so_far FROM pays),
done AS (
  SELECT i.invoice_id, min(payment_date) AS paid_on FROM invs i JOIN running r USING (invoice_id)
  WHERE CASE WHEN invoice_amount < 0 THEN so_far <= invoice_amount ELSE so_far >= invoice_amount END GROUP BY i.invoice_id
)
SELECT invoice_id, vendor_id, posting_date, paid_on, (paid_on - posting_date)::INTEGER AS days_to_pay, net_days,
  (paid_on - posting_date - net_days)::INTEGER AS days_late
FROM invs LEFT JOIN done USING (invoice_id) LEFT JOIN due USING (invoice_id)
"""


def open_invoices(ex: Extracts) -> DataFrame:
    """Invoices not settled in full, with ``open_amount`` and ``due_date``.

    Without terms an invoice is due on its posting date.  Credit memos and
    overpaid invoices have a negative open amount.
    """
    invoices = D.unique_invoices(ex.invoice_header, "vendor_id", "posting_date", "invoice_amount", "invoice_status")
    left = (F.col("invoice_amount") - F.coalesce("paid", F.lit(0))).cast(MONEY_TOTAL)
    unpaid = invoices.join(paid_per_invoice(ex.payment), "invoice_id", "left").withColumn("open_amount", left)
    return with_terms(unpaid.filter("open_amount <> 0"), ex.vendor_terms, "net_days").select(
        "invoice_id", "vendor_id", "invoice_status", "open_amount",
        F.date_add("posting_date", F.coalesce("net_days", F.lit(0))).alias("due_date"),
    )


def weekly_cash(unpaid: DataFrame, as_of) -> DataFrame:
    """Open amounts by the week they fall due, from the week of ``as_of`` on.

    Earlier due dates count in the first week; weeks without any are listed.
    """
    monday = lambda day: F.trunc(day, "week").cast("date")
    first = monday(F.lit(as_of).cast("date"))
    parked = F.coalesce(F.col("invoice_status") == "A", F.lit(False))
    sums = unpaid.groupBy(F.greatest(monday("due_date"), first).alias("week_start")).agg(
        C.money_total(F.when(~parked, F.col("open_amount"))).alias("to_pay"),
        C.money_total(F.when(parked, F.col("open_amount"))).alias("parked"),
    )
    last = sums.agg(F.coalesce(F.max("week_start"), first).alias("last"))
    weeks = last.select(F.explode(F.sequence(first, "last", F.expr("interval 7 days"))).alias("week_start"))
    # One row per week, so the running sum is small.
    so_far = F.sum("to_pay").over(Window.orderBy("week_start")).cast(MONEY_TOTAL)
    return weeks.join(sums, "week_start", "left").fillna(0, ["to_pay", "parked"]).withColumn("cum_to_pay", so_far)


def cash_requirements(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Cash needed each week for the invoices still open, as of the latest payment by default.

    The open invoices behind the sums are written to the shared work folder.
    """
    ex = load_extracts(spark, folder)
    if as_of is None:
        as_of = ex.payment.agg(F.max("payment_date")).first()[0]
    table = f"{run_folder(spark, 'cash_requirements')}/open_invoices"
    open_invoices(ex).write.parquet(table)
    return weekly_cash(spark.read.parquet(table), as_of)


CASH_REQUIREMENTS_SQL = "WITH " + PAYMENT_CTES + """,
paid AS (SELECT invoice_id, sum(settled) AS paid FROM pays GROUP BY invoice_id),
first_week AS (SELECT date_trunc('week', max(payment_date))::DATE AS monday FROM payment),
unpaid AS (
  SELECT invoice_amount - coalesce(paid, 0) AS amount, coalesce(invoice_status, '') = 'A' AS parked,
    greatest(date_trunc('week', posting_date + coalesce(net_days, 0))::DATE, monday) AS week_start
  FROM invs LEFT JOIN paid USING (invoice_id) LEFT JOIN due USING (invoice_id), first_week
  WHERE invoice_amount <> coalesce(paid, 0)
),
weeks AS (
  SELECT unnest(generate_series(monday, (SELECT coalesce(max(week_start), monday) FROM unpaid), INTERVAL 7 DAY))::DATE AS week_start
  FROM first_week
),
sums AS (
  SELECT week_start, coalesce(sum(amount) FILTER (NOT parked), 0)::DECIMAL(38,2) AS to_pay,
    coalesce(sum(amount) FILTER (parked), 0)::DECIMAL(38,2) AS parked
  FROM weeks LEFT JOIN unpaid USING (week_start) GROUP BY week_start
)
SELECT *, (sum(to_pay) OVER (ORDER BY week_start))::DECIMAL(38,2) AS cum_to_pay FROM sums
"""


def overpaid_bills(ex: Extracts) -> DataFrame:
    """Bills on which more was paid than billed, also under several invoice numbers.

    Invoices are one bill if vendor, amount and normalised reference agree.
    References are normalised only where a vendor billed an amount twice.
    """
    invoices = D.unique_invoices(ex.invoice_header, "vendor_id", "vendor_ref", "invoice_amount").filter("invoice_amount > 0")
    billed = ["vendor_id", "invoice_amount"]
    again = invoices.filter("vendor_id is not null").groupBy(*billed).count().filter("count > 1").select(*billed, F.lit(True).alias("_again"))
    reference = F.when(F.col("_again"), F.col("vendor_ref"))
    keyed = invoices.join(again, billed, "left").join(paid_per_invoice(ex.payment), "invoice_id", "left").withColumn(
        "norm_ref", reference_key(reference)
    )
    alone: Column = F.when(F.coalesce("norm_ref", F.lit("")) == "", F.col("invoice_id"))
    bills = keyed.groupBy("vendor_id", "invoice_amount", "norm_ref", alone.alias("_alone")).agg(
        F.min("invoice_id").alias("bill_id"),
        F.count(F.lit(1)).alias("n_invoices"),
        F.count("paid").alias("n_paid_invoices"),
        C.money_sum("paid").alias("paid"),
    )
    return bills.filter("paid > invoice_amount").select(
        "bill_id", "vendor_id", "invoice_amount", "n_invoices", "n_paid_invoices", "paid",
        (F.col("paid") - F.col("invoice_amount")).cast(MONEY_TOTAL).alias("overpaid"),
    )


def payment_recovery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier bills paid more than once, and the money to claim back."""
    return overpaid_bills(load_extracts(spark, folder))


PAYMENT_RECOVERY_AUDIT_SQL = "WITH " + PAYMENT_CTES + r""",
paid AS (SELECT invoice_id, sum(settled) AS paid FROM pays GROUP BY invoice_id),
refs AS (SELECT *, nullif(regexp_replace(lower(vendor_ref), '[^\p{L}\p{N}]', '', 'g'), '') AS norm_ref FROM invs WHERE invoice_amount > 0),
bills AS (
  SELECT min(invoice_id) AS bill_id, vendor_id, invoice_amount, count(*) AS n_invoices, count(paid) AS n_paid_invoices,
    sum(paid)::DECIMAL(38,2) AS paid
  FROM refs LEFT JOIN paid USING (invoice_id)
  GROUP BY vendor_id, invoice_amount, norm_ref, CASE WHEN vendor_id IS NULL OR norm_ref IS NULL THEN invoice_id END
)
SELECT *, (paid - invoice_amount)::DECIMAL(38,2) AS overpaid FROM bills WHERE paid > invoice_amount
"""


# -- the next payment run ------------------------------------------------------------


def propose_payments(ex: Extracts, run_date: dt.date, days_between_runs: int = 7) -> DataFrame:
    """Open invoices to pay on ``run_date``: those due, or losing their discount, before the next run.

    Credit memos are taken off at once; a vendor that owes more than it is owed
    gets nothing.
    """
    today = F.lit(run_date).cast("date")
    next_run = F.date_add(today, days_between_runs)
    posted = D.unique_invoices(ex.invoice_header, "vendor_id", "posting_date", "invoice_amount", "invoice_status").filter(
        (F.col("posting_date") <= today) & F.col("vendor_id").isNotNull() & ~F.col("invoice_status").eqNullSafe("A")
    )
    paid = settlements(ex.payment).filter(F.col("payment_date") < today).groupBy("invoice_id").agg(C.money_sum("settled").alias("paid"))
    left = (F.col("invoice_amount") - F.coalesce("paid", F.lit(0))).cast(MONEY_TOTAL)
    unpaid = posted.join(paid, "invoice_id", "left").withColumn("open_amount", left).filter("open_amount <> 0")
    agreed = with_terms(unpaid, ex.vendor_terms, "net_days", "discount_days", "discount_pct")
    discount_until = F.date_add("posting_date", F.col("discount_days"))
    in_time = (F.col("open_amount") > 0) & F.col("discount_pct").isNotNull() & (today <= discount_until)
    discount = F.round(F.col("open_amount").cast("decimal(20,2)") * F.col("discount_pct").cast("decimal(5,2)") / 100, 2)
    priced = agreed.withColumns({
        "due_date": F.date_add("posting_date", F.coalesce("net_days", F.lit(0))),
        "discount": F.when(in_time, discount).otherwise(0).cast(MONEY_TOTAL),
    })
    picked = priced.filter(
        (F.col("open_amount") < 0) | (F.col("due_date") < next_run) | ((F.col("discount") > 0) & (discount_until < next_run))
    ).withColumn("to_pay", (F.col("open_amount") - F.col("discount")).cast(MONEY_TOTAL))
    owed = picked.groupBy("vendor_id").agg(F.sum("to_pay").alias("total")).filter("total > 0").select("vendor_id")
    return picked.join(owed, "vendor_id").select("invoice_id", "vendor_id", "due_date", "open_amount", "discount", "to_pay")


def payment_run_proposal(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2025, 12, 18)) -> DataFrame:
    """Invoices to pay in the run of ``run_date``; one payment for each vendor is written to the shared work folder."""
    root = run_folder(spark, "payment_run")
    picked = tables.write_run(propose_payments(load_extracts(spark, folder), run_date), f"{root}/invoices")
    tables.write_run(picked.groupBy("vendor_id").agg(C.money_sum("to_pay").alias("amount")), f"{root}/payments")
    return picked


PAYMENT_RUN_PROPOSAL_SQL = "WITH " + PAYMENT_CTES + """,
terms AS (
  SELECT i.invoice_id, arg_max((t.net_days, t.discount_days, t.discount_pct), (t.valid_from, t.terms_id)) AS t
  FROM invs i JOIN vendor_terms t ON t.vendor_id = i.vendor_id AND t.valid_from <= i.posting_date GROUP BY i.invoice_id
),
o AS (
  SELECT invoice_id, vendor_id, posting_date, t, invoice_amount - coalesce((SELECT sum(settled) FROM pays
    WHERE pays.invoice_id = invs.invoice_id AND payment_date < DATE '2025-12-18'), 0) AS open_amount
  FROM invs LEFT JOIN terms USING (invoice_id)
  WHERE posting_date <= DATE '2025-12-18' AND vendor_id IS NOT NULL AND coalesce(invoice_status, '') <> 'A'
),
d AS (
  SELECT *, posting_date + coalesce(t[1], 0) AS due_date, posting_date + t[2] AS until,
    CASE WHEN open_amount > 0 AND t[3] IS NOT NULL AND DATE '2025-12-18' <= posting_date + t[2]
      THEN round(open_amount * t[3] / 100 + 0.0000001, 2) ELSE 0 END AS discount
  FROM o
),
p AS (SELECT *, open_amount - discount AS to_pay FROM d
  WHERE open_amount < 0 OR (open_amount > 0 AND (due_date < DATE '2025-12-25' OR (discount > 0 AND until < DATE '2025-12-25'))))
SELECT invoice_id, vendor_id, due_date, open_amount::DECIMAL(38,2) AS open_amount, discount::DECIMAL(38,2) AS discount,
  to_pay::DECIMAL(38,2) AS to_pay
FROM p WHERE vendor_id IN (SELECT vendor_id FROM p GROUP BY vendor_id HAVING sum(to_pay) > 0)
"""
