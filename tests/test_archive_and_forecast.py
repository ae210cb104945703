"""Archived and remaining rows add up to the extracts; inbound forecasts beat repeating last month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procura.plans import archive, delivery
from procura.sources.extracts import load_extracts


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_every_row_is_archived_or_stays(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    orders = archive.order_archiving(spark, folder, f"{tmp_path}/archive")
    finished = orders.filter("holdup is null").select("po_id")
    ex = load_extracts(spark, folder)
    for name in archive.TABLES:
        rows = getattr(ex, name).distinct()
        written = spark.read.parquet(f"{tmp_path}/archive/{name}")
        plain = written.select(*rows.columns)
        assert plain.exceptAll(rows).isEmpty() and rows.exceptAll(plain).isEmpty()
        assert written.filter("place = 'archive'").filter("order_year is null").isEmpty()
        if name != "payment":
            assert written.filter("place = 'archive'").join(finished, "po_id", "left_anti").isEmpty()
            assert written.filter("place = 'remaining'").join(finished, "po_id", "left_semi").isEmpty()


def test_forecast_beats_repeating_the_same_week_of_last_month(spark, small):
    ex, day = load_extracts(spark, small), dt.date(2025, 7, 1)
    now = {(r.plant, r.week_start): r for r in delivery.forecast_inbound(ex, day).collect()}
    before = {(r.plant, r.week_start): r.n_received for r in delivery.forecast_inbound(ex, day - dt.timedelta(28)).collect()}
    assert len(now) == 4 * len({plant for plant, _ in now})
    off = sum(abs(r.n_expected - r.n_received) for r in now.values())
    naive = sum(abs(before.get((plant, week - dt.timedelta(28)), 0) - r.n_received) for (plant, week), r in now.items())
    assert off <= naive and all(r.n_expected >= 0 for r in now.values())


def test_forecast_ignores_what_happens_later(spark, small):
    ex, day = load_extracts(spark, small), dt.date(2025, 7, 1)
    known = ex.replace(
        po_header=ex.po_header.filter(F.col("order_date") < F.lit(day)), goods_receipt=ex.goods_receipt.filter(F.col("receipt_date") < F.lit(day))
    )
    expected = lambda e: {(r.plant, r.week_start): pytest.approx(r.n_expected) for r in delivery.forecast_inbound(e, day).collect()}
    assert {k: v.expected for k, v in expected(ex).items()} == expected(known)
