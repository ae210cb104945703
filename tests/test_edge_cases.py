"""Results that must hold for payload columns, reruns, zero prices, time zones and long chains."""

from pyspark.sql import functions as F

from procura.operators.components import bipartite_components
from procura.operators.flow import extracts_as_of
from procura.operators.ranking import global_row_number
from procura.plans import models, prices, quality
from procura.sources.extracts import load_extracts


def test_global_numbers_with_payload_and_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(150_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("payload"))
        seen = global_row_number(rows, [F.col("key")]).agg(F.min("row_number"), F.max("row_number"), F.count_distinct("row_number")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(seen) == (1, 150_000, 150_000)


def test_a_chain_of_vendors_is_one_component(spark):
    chain = spark.range(300).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("material"))
    assert {r.component_id for r in bipartite_components(chain, "id", "material").collect()} == {0}


def test_clean_receipts_twice_keeps_one_copy(spark, small, tmp_path):
    first = quality.clean_receipts(spark, small, str(tmp_path)).count()
    assert quality.clean_receipts(spark, small, str(tmp_path)).count() == first


def test_price_change_after_a_month_of_zero_prices(spark, small):
    ex = load_extracts(spark, small)
    free = ex.po_item.withColumn("unit_price", F.lit(0).cast("decimal(18,2)"))
    assert prices.price_trend(ex.replace(po_item=free)).filter("pct_change is not null").count() == 0


def test_as_of_is_in_utc_in_any_session(spark, small):
    known = lambda: extracts_as_of(load_extracts(spark, small), "2024-06-01 00:00:00").goods_receipt.count()
    expected = known()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert known() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_order_without_a_vendor_is_still_an_order(spark, small):
    ex = load_extracts(spark, small)
    blank = ex.replace(po_header=ex.po_header.withColumn("vendor_id", F.lit(None).cast("long")))
    name = "score"
    with_vendor = models.anomaly_scores(ex).filter("not vendor_mismatch").select("invoice_id", F.col(name).alias("a"))
    without = models.anomaly_scores(blank).select("invoice_id", F.col(name).alias("b"))
    assert with_vendor.join(without, "invoice_id").filter("b > a + 1").count() == 0
