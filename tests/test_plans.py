"""Physical plans: filters and column pruning reach the scan, no Python in
the relational reports, no task that gets all rows of a ranking or a hot key."""

import re

import pytest
from pyspark.sql import functions as F

from procura.operators.documents import with_order_facts
from procura.plans import delivery, kpis, prepare, spend, vendors


def plan_of(df) -> str:
    df.createOrReplaceTempView("report_under_test")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM report_under_test").first()[0]


@pytest.mark.parametrize(
    "fn",
    [kpis.kpi_summary, delivery.delivered_lines, spend.material_spend, vendors.vendor_scorecard,
     vendors.gr_ir_by_vendor_month, prepare.number_orders],
)
def test_no_python_in_relational_reports(spark, small, fn):
    plan = plan_of(fn(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_receipt_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_of(delivery.delivered_lines(spark, small))
    scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "goods_receipt.parquet" in b]
    assert scans
    for scan in scans:
        assert "EqualTo(movement_type,101)" in scan
        schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
        assert "entered_at" not in schema and "quantity" not in schema


def test_order_numbering_is_split_into_ranges(spark, small):
    """Several tasks number the orders, each a range of its own."""
    task = F.spark_partition_id().alias("task")
    ranges = prepare.number_orders(spark, small).groupBy(task).agg(
        F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("seq").alias("n")
    ).collect()
    assert len(ranges) > 1
    assert all(r.high - r.low + 1 == r.n for r in ranges)
    assert max(r.n for r in ranges) < sum(r.n for r in ranges) / 2


@pytest.fixture
def large_masters(spark):
    """Plans as they are when no table is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize(
    "fn, key", [(spend.unknown_materials, "material_id"), (spend.spend_by_vendor_country, "vendor_id")]
)
def test_documents_are_summed_before_they_meet_a_master(spark, small, large_masters, fn, key):
    fn(spark, small).createOrReplaceTempView("report_under_test")
    plan = spark.sql("EXPLAIN EXTENDED SELECT * FROM report_under_test").first()[0]
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    joins = re.split(r"Join (?=Left)", optimized)
    assert any(re.match(rf"Left\w+, \({key}#", j) and f"Aggregate [{key}#" in j for j in joins)


def test_rows_without_an_order_stay_spread(spark, large_masters):
    rows = spark.range(0, 4000, 1, 8).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).alias("po_id"))
    facts = spark.range(0, 4000, 8).select(F.col("id").alias("po_id"), F.lit("x").alias("fact"))
    joined = with_order_facts(rows, facts)
    assert joined.count() == 4000 and joined.filter("fact is not null").count() == 500
    assert joined.filter("po_id is null").select(F.spark_partition_id()).distinct().count() > 1


def test_order_numbers_are_gap_free(spark, small):
    df = prepare.number_orders(spark, small)
    seqs = sorted(r.seq for r in df.select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
