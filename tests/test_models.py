"""Models without a fixed output: what they are for must show in their results."""

import numpy as np
from pyspark.sql import functions as F

from procura.plans import models
from procura.sources.extracts import load_extracts


def test_planted_amounts_rank_above_normal_invoices(spark, small):
    """Invoices of ten times their amount, made up for the test, get high scores."""
    ex = load_extracts(spark, small)
    planted = F.col("invoice_id") % 41 == 0
    amount = F.when(planted, F.col("invoice_amount") * 10).otherwise(F.col("invoice_amount"))
    raised = ex.invoice_header.withColumn("invoice_amount", amount.cast(ex.invoice_header.schema["invoice_amount"].dataType))
    scores = models.anomaly_scores(ex.replace(invoice_header=raised)).filter("amount_ratio is not null")
    lowest_planted, high_normal = scores.agg(
        F.percentile(F.when(planted, F.col("score")), F.lit(0.1)), F.percentile(F.when(~planted, F.col("score")), F.lit(0.9))
    ).first()
    assert lowest_planted > high_normal


def test_segments_cover_each_vendor_once_and_repeat(spark, small):
    first, again = (sorted(map(tuple, models.vendor_segments(spark, small).select("vendor_id", "segment").collect())) for _ in range(2))
    assert first == again
    assert len({vendor for vendor, _ in first}) == len(first) > 0
    assert len({segment for _, segment in first}) > 1


def test_receipt_chances_beat_vendor_rates(spark, small):
    """Log-loss on recent orders against the share of each vendor's earlier orders that arrived in time."""
    scored = models.receipt_chances(load_extracts(spark, small)).checkpoint()
    recent = F.col("order_date") >= F.lit(models.LEAD_TIME_SPLIT)
    share = F.avg(F.col("received").cast("double"))
    overall = scored.filter(~recent).agg(share).first()[0]
    rates = scored.filter(~recent & F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(share.alias("rate"))
    rows = scored.filter(recent).join(rates, "vendor_id", "left").withColumn("rate", F.coalesce("rate", F.lit(overall)))

    def loss(chance):
        limited = F.greatest(F.least(chance, F.lit(0.99)), F.lit(0.01))
        return F.avg(-F.log(F.when(F.col("received"), limited).otherwise(1 - limited)))

    received = F.col("received")
    ours, baseline, hit, missed = rows.agg(
        loss(F.col("p_received")), loss(F.col("rate")), F.avg(F.when(received, F.col("p_received"))), F.avg(F.when(~received, F.col("p_received")))
    ).first()
    assert ours <= baseline
    assert hit > missed


def test_strategy_segments_are_closer_than_a_split_by_spend(spark, small):
    rows = models.vendor_strategy_segments(spark, small).toPandas().sort_values("spend", ascending=False)
    features = np.column_stack([
        np.log1p(rows["spend"].astype(float).clip(lower=0)), np.log(rows["n_pos"]), rows["gr_rate"], rows["invoice_rate"],
        rows["avg_lead"].fillna(rows["avg_lead"].mean()),
    ])
    spread = features.std(axis=0)
    features = (features - features.mean(axis=0)) / np.where(spread > 0, spread, 1)

    def squares(groups):
        return sum(((features[groups == g] - features[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    assert squares(rows["segment"].to_numpy()) <= squares(np.arange(len(rows)) * 4 // len(rows))
    assert rows.groupby("segment")["spend"].apply(lambda s: s.astype(float).mean()).is_monotonic_decreasing


def test_lead_times_follow_every_input(spark, small):
    """Made-up receipts: one plant takes 12 days longer, and one document type 5 days more."""
    ex = load_extracts(spark, small)
    kinds = ex.po_header.groupBy("po_id").agg(F.max_by("doc_type", "changed_at").alias("kind"))
    moved = ex.goods_receipt.join(ex.po_item.select("po_id", "item_no", F.col("plant").alias("to")).distinct(), ["po_id", "item_no"])
    days = F.when(F.col("to") == "IN01", 12).otherwise(0) + F.when(F.col("kind") == "FO", 5).otherwise(0)
    receipts = moved.join(kinds, "po_id").withColumn("receipt_date", F.date_add("receipt_date", days)).select(ex.goods_receipt.columns)
    changed = ex.replace(goods_receipt=receipts)
    error = lambda rows: rows.agg(F.avg(F.abs(F.col("actual_lead") - F.col("predicted_lead")))).first()[0]
    assert error(models.lead_time_predictions(changed)) < 0.9 * error(models.lead_time_baseline(changed))
