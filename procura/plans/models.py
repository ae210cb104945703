"""Predictive reports: lead time, receipt likelihood, vendor segments and
invoice anomaly scores.

Features are aggregated with Spark (per vendor, per order, per invoice) and
models are fitted with MLlib or from distributed quantile summaries, so the
training data is never collected on the driver.  Only model parameters and
a handful of scalars (medians, spreads) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions import columns as C
from procura.operators import documents as D
from procura.session import shared_folder
from procura.sources.extracts import Extracts, load_extracts

# Lines ordered before this date train the lead-time model; later ones test it.
LEAD_TIME_SPLIT = dt.date(2025, 7, 1)


def _median(col: str, accuracy: int = 10_000):
    return F.percentile_approx(col, 0.5, accuracy)


# What is known of a line when it is ordered, and may tell how long it takes.
LEAD_TIME_INPUTS = ("vendor", "material", "plant", "doc_type", "quantity", "month")


def lead_time_predictions(ex: Extracts, split: dt.date = LEAD_TIME_SPLIT, holdout_months: int = 3,
                          min_lines: int = 20) -> DataFrame:
    """Predicted lead time of every delivered line ordered on or after ``split``.

    Lead times are skewed (most deliveries on time, a long tail of late
    ones), so the absolute error is minimised by medians, not means.  The
    model starts from the overall median.  Vendor, material, plant, document
    type, quantity band and month of the year are then looked at in turn: a
    value with at least ``min_lines`` earlier lines adds the median of what is
    still unexplained for its lines.  The last ``holdout_months`` of the
    training period decide; an addition stays only where it lowers the error
    there.

    The additions, one row per value at most, are broadcast.  So the lines are
    shuffled once, by order, and a plant or month with many lines stays spread.
    """
    shared_folder(ex.spark)
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(F.col("gr_date").isNotNull())
    rows = lines.select(
        "po_id", "item_no", "order_date", "lead_time_days",
        F.struct(
            F.col("vendor_id").cast("string").alias("vendor"), F.col("material_id").alias("material"), "plant", "doc_type",
            F.floor(F.log2(F.greatest("quantity", F.lit(1)))).cast("string").alias("quantity"),
            F.month("order_date").cast("string").alias("month"),
        ).alias("known"),
    ).checkpoint()
    start = F.lit(split).cast("date")
    early, training = F.col("order_date") < F.add_months(start, -holdout_months), F.col("order_date") < start
    overall = rows.filter(training).agg(_median("lead_time_days").alias("m")).first().m or 0
    rows = rows.withColumn("predicted", F.lit(overall).cast("double"))
    for name in LEAD_TIME_INPUTS:
        value, left = F.col(f"known.{name}").alias("value"), F.col("lead_time_days") - F.col("predicted")
        learned = rows.filter(early).groupBy(value).agg(F.percentile_approx(left, 0.5).alias("more"), F.count(F.lit(1)).alias("n"))
        learned = learned.filter((F.col("n") >= min_lines) & (F.col("more") != 0)).select("value", "more")
        better = F.sum(F.abs(left) - F.abs(left - F.col("more"))) > 0
        kept = (
            rows.filter(training & ~early).withColumn("value", value).join(F.broadcast(learned), "value")
            .groupBy("value", "more").agg(better.alias("better")).filter("better").drop("better")
        )
        rows = rows.withColumn("value", value).join(F.broadcast(kept), "value", "left").withColumn(
            "predicted", F.col("predicted") + F.coalesce("more", F.lit(0.0))
        ).drop("value", "more").checkpoint()
    return rows.filter(~training).select(
        "po_id", "item_no", F.col("lead_time_days").alias("actual_lead"), F.col("predicted").alias("predicted_lead")
    )


def lead_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery lead time of recent order lines, with the actual one."""
    return lead_time_predictions(load_extracts(spark, folder))


def lead_time_baseline(ex: Extracts, split: dt.date = LEAD_TIME_SPLIT) -> DataFrame:
    """The reference predictor: each vendor's mean training lead time."""
    lines = D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt).filter(F.col("gr_date").isNotNull())
    split_col = F.lit(split).cast("date")
    train = lines.filter(F.col("order_date") < split_col)
    overall = train.agg(F.avg("lead_time_days")).first()[0]
    means = train.groupBy("vendor_id").agg(F.avg("lead_time_days").alias("m"))
    test = lines.filter(F.col("order_date") >= split_col).join(means, "vendor_id", "left")
    return test.select(
        "po_id", "item_no", F.col("lead_time_days").alias("actual_lead"),
        F.coalesce("m", F.lit(overall)).cast("double").alias("predicted_lead"),
    )


# -- receipt within 30 days ----------------------------------------------------


def _order_features(ex: Extracts) -> DataFrame:
    """Per current order: attributes, size, value and first receipt."""
    values = D.order_values(D.valued_items(ex.po_item))
    hv = D.current_headers(ex.po_header).join(values, "po_id", "left").fillna(0, ["n_lines"])
    first = (
        ex.goods_receipt.filter(F.col("movement_type") == "101")
        .groupBy("po_id")
        .agg(F.min("receipt_date").alias("first_receipt"))
    )
    return hv.join(first, "po_id", "left").select(
        "po_id", "vendor_id", "doc_type", "plant", "order_date", "n_lines",
        (F.col("n_lines") > 0).cast("double").alias("has_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("po_value").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.month("order_date").cast("double").alias("month_of_year"),
        C.days_between("first_receipt", "order_date").alias("days_to_receipt"),
    )


def receipt_chances(ex: Extracts, within_days: int = 30, split: dt.date = LEAD_TIME_SPLIT) -> DataFrame:
    """Chance of each order to be received within ``within_days``, and whether it was so far.

    Orders younger than ``within_days`` at the end of the extract cannot be
    labelled yet (their outcome is censored) and are only scored.  A
    logistic regression over the order's document type, plant, size, value,
    month and its vendor's historical rate is trained on labelled orders
    before ``split`` and scores every order.
    """
    orders = _order_features(ex)
    as_of = ex.goods_receipt.agg(F.max("receipt_date")).first()[0]
    horizon = F.date_sub(F.lit(as_of).cast("date"), within_days)
    labelled = F.col("order_date") <= horizon
    orders = orders.withColumn("received", F.coalesce(F.col("days_to_receipt") <= within_days, F.lit(False)))
    orders = orders.withColumn("label", F.when(labelled, F.col("received").cast("double")))
    train = orders.filter(F.col("label").isNotNull() & (F.col("order_date") < F.lit(split).cast("date")))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    prior = 20.0
    vendor_rate = train.groupBy("vendor_id").agg(
        ((F.sum("label") + F.lit(prior * overall)) / (F.count(F.lit(1)) + F.lit(prior))).alias("vendor_rate")
    )
    # Fitting passes over the features several times; a reliable checkpoint
    # in the shared folder runs the joins once and cuts the lineage.
    shared_folder(ex.spark)
    feats = orders.join(vendor_rate, "vendor_id", "left").withColumns(
        {
            "vendor_rate": F.coalesce("vendor_rate", F.lit(overall)),
            "doc_type": F.coalesce("doc_type", F.lit("?")),
            "plant": F.coalesce("plant", F.lit("?")),
        }
    ).checkpoint()
    stages = [
        StringIndexer(inputCols=["doc_type", "plant"], outputCols=["_dt", "_pl"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_dt", "_pl"], outputCols=["_dt_v", "_pl_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["_dt_v", "_pl_v", "n_lines", "has_lines", "log_value", "month_of_year", "vendor_rate"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ]
    training = feats.filter(F.col("label").isNotNull() & (F.col("order_date") < F.lit(split).cast("date")))
    return Pipeline(stages=stages).fit(training).transform(feats).select(
        "po_id", "order_date", "vendor_id",
        vector_to_array(F.col("probability")).getItem(1).alias("p_received"),
        "received", F.col("label").cast("boolean").alias("received_in_time"),
    )


def receipt_likelihood(ex: Extracts, within_days: int = 30, split: dt.date = LEAD_TIME_SPLIT,
                       risky_share: float = 0.1) -> DataFrame:
    """Probability that each order is received within ``within_days`` of ordering.

    ``is_risky`` flags the ``risky_share`` of orders with the lowest
    probability (the cut is a quantile of the scores, taken from a
    distributed quantile summary).  ``received_in_time`` is null while it
    cannot be known.
    """
    scored = receipt_chances(ex, within_days, split).checkpoint()
    cut = scored.agg(F.percentile_approx("p_received", risky_share, 10_000)).first()[0]
    return scored.withColumn("is_risky", F.col("p_received") <= F.lit(cut if cut is not None else -1.0)).select(
        "po_id", "order_date", "vendor_id", "p_received", "is_risky", "received_in_time"
    )


def recent_receipt_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each order since July 2025 to be received within 30 days, with the outcome so far."""
    recent = receipt_chances(load_extracts(spark, folder)).filter(F.col("order_date") >= F.lit(LEAD_TIME_SPLIT))
    return recent.select("po_id", F.col("received").alias("received_30"), F.col("p_received").alias("probability"))


def receipt_likelihood_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability per order of being received within 30 days of ordering."""
    return receipt_likelihood(load_extracts(spark, folder))


# -- vendor segments ----------------------------------------------------------------

SEGMENT_FEATURES = ["log_spend", "log_orders", "gr_rate", "avg_lead", "on_time_rate", "invoice_rate", "avg_invoice_delay"]


def vendor_features(ex: Extracts) -> DataFrame:
    """Per vendor: spend, orders, receipt rate, lead time and invoice behaviour."""
    hv = D.headers_with_values(ex.po_header, ex.po_item).filter(F.col("vendor_id").isNotNull())
    received = D.key_flag(ex.goods_receipt, ["po_id"], "_received")
    first_receipt = (
        ex.goods_receipt.filter(F.col("movement_type") == "101")
        .groupBy("po_id").agg(F.min("receipt_date").alias("_first_receipt"))
    )
    first_invoice = (
        ex.invoice_header.filter(F.col("po_id").isNotNull())
        .groupBy("po_id").agg(F.min("invoice_date").alias("_first_invoice"))
    )
    orders = (
        hv.join(received, "po_id", "left").join(first_receipt, "po_id", "left").join(first_invoice, "po_id", "left")
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("n_pos"),
            C.money_total("po_value").alias("spend"),
            F.log1p(F.greatest(C.money_total("po_value").cast("double"), F.lit(0.0))).alias("log_spend"),
            F.log1p(F.count(F.lit(1)).cast("double")).alias("log_orders"),
            C.percent(F.count_if(F.col("_received")), F.count(F.lit(1))).alias("gr_rate"),
            C.percent(F.count_if(F.col("_first_invoice").isNotNull()), F.count(F.lit(1))).alias("invoice_rate"),
            F.avg(F.datediff("_first_invoice", "_first_receipt")).alias("avg_invoice_delay"),
        )
    )
    lines = (
        D.flow_lines(ex.po_header, ex.po_item, ex.goods_receipt)
        .filter(F.col("vendor_id").isNotNull() & F.col("gr_date").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.avg("lead_time_days").alias("avg_lead"),
            C.percent(F.count_if(F.col("lead_time_days") <= C.ON_TIME_DAYS), F.count(F.lit(1))).alias("on_time_rate"),
        )
    )
    return orders.join(lines, "vendor_id", "left")


def segments(ex: Extracts, k: int = 4, seed: int = 11) -> DataFrame:
    """Vendors clustered into ``k`` segments by k-means on standardised features.

    Missing features (no deliveries, no invoices) are filled with the
    feature's mean over vendors before scaling.
    """
    shared_folder(ex.spark)
    feats = vendor_features(ex).checkpoint()
    means = feats.agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES]).first().asDict()
    filled = feats.fillna({c: float(means[c] or 0.0) for c in SEGMENT_FEATURES})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(filled)
    out = model.transform(filled)
    return out.select("vendor_id", F.col("segment").cast("int"), *[F.col(c).cast("double") for c in SEGMENT_FEATURES])


def vendor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors clustered by spend, orders, receipt rate, lead time and invoicing."""
    return segments(load_extracts(spark, folder))


STRATEGY_FEATURES = ["log_spend", "log_pos", "gr_rate", "invoice_rate", "lead"]


def strategy_segments(ex: Extracts, k: int = 4, seeds: int = 5) -> DataFrame:
    """Vendors in ``k`` segments of similar spend, order count, reliability and invoicing.

    Segments are numbered by falling mean spend.  Of several starts, the
    clustering with the smallest squared distances is kept.  A vendor without
    deliveries gets the mean lead time of the others.
    """
    shared_folder(ex.spark)
    vendors = vendor_features(ex).withColumn("log_pos", F.log("n_pos")).checkpoint()
    mean_lead = vendors.agg(F.avg("avg_lead")).first()[0] or 0.0
    filled = vendors.withColumn("lead", F.coalesce("avg_lead", F.lit(mean_lead)))
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=STRATEGY_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ])
    scaled = scaling.fit(filled).transform(filled).checkpoint()
    fitted = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(scaled) for seed in range(1, seeds + 1)]
    grouped = min(fitted, key=lambda model: model.summary.trainingCost).transform(scaled)
    # One row per segment.
    by_spend = Window.orderBy(F.desc("_mean"), "prediction")
    numbers = grouped.groupBy("prediction").agg(F.avg("spend").alias("_mean")).select(
        "prediction", F.row_number().over(by_spend).alias("segment")
    )
    return grouped.join(F.broadcast(numbers), "prediction").select(
        "vendor_id", "n_pos", "spend", "gr_rate", "invoice_rate", "avg_lead", "segment"
    )


def vendor_strategy_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors in four segments for sourcing strategy, numbered by falling mean spend."""
    return strategy_segments(load_extracts(spark, folder))


# -- invoice anomaly scores ----------------------------------------------------------


def anomaly_scores(ex: Extracts) -> DataFrame:
    """An unusualness score for every invoice, for payment review order.

    Three signals, each as a robust z-score (distance from the median in
    units of the median absolute deviation, computed from quantile
    summaries): the invoiced share of the order value, the days between the
    order's first receipt and the invoice, and how far the share departs
    from the same vendor's usual share.  Invoices without an order, billed
    by another vendor than the order's, or dated before any receipt add a
    fixed penalty each.  ``score`` is the sum.

    Orders are valued before invoices are joined to them, with a checkpoint in
    between.  Otherwise one task would hold the hash tables and sorts of both
    steps at once.  A second checkpoint keeps the joined invoices, which the
    medians, the spreads and the scores all read.
    """
    shared_folder(ex.spark)
    orders = D.headers_with_values(ex.po_header, ex.po_item).select(
        "po_id", F.col("vendor_id").alias("order_vendor"), "po_value", F.lit(True).alias("_has_order")
    ).checkpoint()
    first_receipt = ex.goods_receipt.filter(F.col("movement_type") == "101").groupBy("po_id").agg(
        F.min("receipt_date").alias("_first_receipt")
    )
    inv = D.unique_invoices(ex.invoice_header, "po_id", "vendor_id", "invoice_date", "invoice_amount")
    base = D.with_order_facts(inv, D.spread(orders, "po_id"), first_receipt).select(
        "invoice_id", "po_id", "vendor_id", "invoice_amount", "po_value",
        F.when(F.col("po_value") != 0, F.col("invoice_amount").cast("double") / F.col("po_value").cast("double")).alias("amount_ratio"),
        F.datediff("invoice_date", "_first_receipt").alias("days_after_receipt"),
        F.col("_has_order").isNull().alias("_no_order"),
        (F.col("vendor_id").isNotNull() & F.col("order_vendor").isNotNull() & (F.col("vendor_id") != F.col("order_vendor"))).alias("vendor_mismatch"),
        (F.col("invoice_date") < F.col("_first_receipt")).alias("_before_receipt"),
    ).checkpoint()
    stats = base.agg(
        _median("amount_ratio").alias("ratio_med"), _median("days_after_receipt").alias("days_med")
    ).first()
    ratio_med = stats.ratio_med if stats.ratio_med is not None else 1.0
    days_med = stats.days_med if stats.days_med is not None else 0
    spreads = base.agg(
        _median(F.abs(F.col("amount_ratio") - F.lit(ratio_med))).alias("ratio_mad"),
        _median(F.abs(F.col("days_after_receipt") - F.lit(days_med))).alias("days_mad"),
    ).first()
    ratio_mad = max(spreads.ratio_mad or 0.0, 1e-3)
    days_mad = max(float(spreads.days_mad or 0), 1.0)
    vendor_ratio = base.groupBy("vendor_id").agg(_median("amount_ratio").alias("_vendor_ratio"))
    scored = base.join(vendor_ratio, "vendor_id", "left")
    z_ratio = F.abs(F.col("amount_ratio") - F.lit(ratio_med)) / F.lit(ratio_mad)
    z_days = F.abs(F.col("days_after_receipt") - F.lit(days_med)) / F.lit(days_mad)
    z_vendor = F.abs(F.col("amount_ratio") - F.col("_vendor_ratio")) / F.lit(ratio_mad)
    penalty = 5.0
    score = (
        F.coalesce(z_ratio, F.lit(0.0)) + F.coalesce(z_days, F.lit(0.0)) + F.coalesce(z_vendor, F.lit(0.0))
        + F.when(F.col("_no_order"), penalty).otherwise(0.0)
        + F.when(F.col("vendor_mismatch"), penalty).otherwise(0.0)
        + F.when(F.coalesce(F.col("_before_receipt"), F.lit(False)), penalty).otherwise(0.0)
    )
    return scored.select(
        "invoice_id", "po_id", "vendor_id", "invoice_amount", "po_value", "amount_ratio",
        "days_after_receipt", "vendor_mismatch", score.alias("score"),
    )


def invoice_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """An unusualness score for every invoice, to prioritise payment reviews."""
    return anomaly_scores(load_extracts(spark, folder))
