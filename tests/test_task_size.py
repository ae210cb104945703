"""Work stays spread over tasks, so that what one task holds in memory does not grow with the extracts."""

from contextlib import redirect_stdout
from io import StringIO

import fixtures as fx
from procura.operators import documents as D
from procura.operators.flow import flow_of
from procura.plans import archive, models, prepare
from procura.sources import tables
from procura.sources.extracts import load_extracts
from procura.streaming import jobs


def tasks(df):
    return df.rdd.getNumPartitions()


def test_order_lines_stay_spread(spark, small):
    every = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks(prepare.received_order_lines(load_extracts(spark, small))) == every


def test_order_values_stay_spread(spark, small):
    ex = load_extracts(spark, small)
    every = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks(D.order_values(D.valued_items(ex.po_item))) == every


def test_flow_lines_stay_spread(spark, small):
    every = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Small extracts would be broadcast, large ones are not.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert tasks(flow_of(load_extracts(spark, small))) == every
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_delivered_lines_stay_spread_while_lead_times_are_learned(spark, small):
    every = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks(models.lead_time_predictions(load_extracts(spark, small))) >= every


def test_vendor_sums_are_not_all_made_in_one_task(spark, small, monkeypatch):
    plans = StringIO()

    def add_rows(df, folder, *split_by):
        with redirect_stdout(plans):
            df.explain()
        return write(df, folder, *split_by)

    write = tables.add_rows
    monkeypatch.setattr(tables, "add_rows", add_rows)
    jobs.streaming_vendor_spend(spark, small)
    assert "HashAggregate" in plans.getvalue() and "Coalesce" not in plans.getvalue()


def test_orders_stay_spread_while_their_documents_are_checked(spark, small):
    every = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks(archive.holdups(load_extracts(spark, small))) == every


def test_no_task_values_orders_and_joins_invoices_at_once(spark, monkeypatch):
    plans = []

    def plan(df):
        with redirect_stdout(StringIO()) as text:
            df.explain()
        plans.append(text.getvalue())

    def checkpoint(df, *args, **kwargs):
        plan(df)
        return keep(df, *args, **kwargs)

    frame = type(spark.range(0))
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    scores = models.anomaly_scores(fx.extracts(spark))
    plan(scores)
    assert sum("unit_price" in text for text in plans) == 1
    assert not any("unit_price" in text and "invoice_id" in text for text in plans)
    assert {row.invoice_id for row in scores.collect()} == {901, 903}
