"""Reports over the six-order fixture, against hand-computed answers."""

import datetime as dt
from decimal import Decimal

import pytest

import fixtures as fx
from procura.operators.flow import flow_of
from procura.plans import delivery, kpis, spend, vendors


@pytest.fixture(scope="module")
def ex(spark):
    return fx.extracts(spark)


def test_flow_keeps_one_row_per_line(ex):
    flow = flow_of(ex)
    assert flow.count() == 7
    zones = {r.sla_zone: r.n for r in flow.groupBy("sla_zone").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert zones == {"on_time": 2, "at_risk": 3, "breach": 1, "open": 1}


def test_zone_limits_are_inclusive(ex):
    leads = {(r.po_id, r.item_no): (r.lead_time_days, r.sla_zone) for r in delivery.delivered(ex).collect()}
    assert leads[(1, 10)] == (7, "on_time")
    assert leads[(2, 10)] == (8, "at_risk")
    assert leads[(3, 10)] == (14, "at_risk")  # across 29 February
    assert leads[(4, 10)] == (15, "breach")


def test_kpi_summary(ex):
    row = kpis.summarize(ex).first()
    assert row.n_pos == 6 and row.n_items == 7
    assert row.gr_rate == pytest.approx(600 / 7)
    assert row.avg_lead_time == pytest.approx(65 / 6)
    assert row.on_time_rate == pytest.approx(100 / 3)
    assert row.total_po_value == Decimal("9126.00")
    # Summed over the flow, invoices would double (13180.00).
    assert row.invoiced_amount == Decimal("6590.00")
    assert row.open_exposure == Decimal("2536.00")


def test_kpi_report_text(ex):
    rows = {r.position: r.value for r in kpis.report_rows(kpis.summarize(ex)).collect()}
    assert rows[1] == "6" and rows[3] == "85.7%" and rows[4] == "10.8 days"
    assert rows[6] == "₹0.00 Cr"


def test_material_spend(ex):
    rows = [(r.material_id, r.spend, r.rank) for r in spend.spend_per_material(ex).orderBy("rank").collect()]
    assert rows == [
        ("PKG-CARTON", Decimal("1225.00"), 1),
        ("RM-STEEL", Decimal("1250.00"), 2),
        ("MRO-SPARE", Decimal("1301.00"), 3),
        ("RM-COPPER", Decimal("1350.00"), 4),
        ("ELE-MOTOR", Decimal("4000.00"), 5),
    ]


def test_histogram_keeps_empty_days(ex):
    rows = {r.lead_time_days: r.n_lines for r in delivery.histogram(ex).collect()}
    assert len(rows) == 26
    assert {d: n for d, n in rows.items() if n} == {7: 2, 8: 1, 14: 2, 15: 1}


def test_monthly_trend_skips_months_without_orders(ex):
    rows = [(r.month, r.po_value, r.po_count, r.rolling_avg) for r in spend.trend(ex).orderBy("month").collect()]
    assert [r[:3] for r in rows] == [
        ("2024-01", Decimal("1751.00"), 2),
        ("2024-02", Decimal("5225.00"), 1),
        ("2024-04", Decimal("1350.00"), 1),
        ("2024-05", Decimal("800.00"), 2),
    ]
    assert [r[3] for r in rows] == pytest.approx([1751, 3488, 8326 / 3, 7375 / 3])


def test_calendar_trend_fills_gaps(ex):
    rows = {r.month: (r.po_value, r.po_count) for r in spend.calendar_trend(ex).collect()}
    assert rows["2024-03"] == (Decimal("0.00"), 0)
    assert len(rows) == 5


def test_vendor_scorecard(ex):
    rows = {r.vendor_id: (r.spend, r.gr_rate, r.short_name) for r in vendors.scorecard(ex).collect()}
    assert rows[1][0] == Decimal("1751.00") and rows[1][1] == pytest.approx(200 / 3) and rows[1][2] == "Acme"
    assert rows[2] == (Decimal("6575.00"), 100.0, "Borealis")
    assert rows[3] == (Decimal("800.00"), 0.0, "3")
    assert 4 not in rows


def test_orphan_invoice_counts_in_kpis_not_in_flow(spark):
    inv = fx.invoice_rows(fx.INVOICES + [(999, 99, dt.date(2024, 6, 1), "100.00", "")])
    ex = fx.extracts(spark, invoices=inv)
    assert flow_of(ex).count() == 7
    assert kpis.summarize(ex).first().invoiced_amount == Decimal("6690.00")


def test_newest_header_version_wins(spark):
    headers = fx.header_rows() + [
        (2, 4, "PO02", "IN02", "UB", dt.date(2024, 1, 20), "INR", dt.datetime(2024, 2, 1, 9, 0, 0))
    ]
    ex = fx.extracts(spark, headers=headers)
    rows = {r.vendor_id for r in vendors.scorecard(ex).collect()}
    assert 4 in rows
    assert kpis.summarize(ex).first().n_pos == 6


def test_repeated_rows_count_once(spark):
    ex = fx.extracts(
        spark,
        headers=fx.header_rows() * 2,
        items=fx.item_rows() * 2,
        receipts=fx.receipt_rows() * 2,
        invoices=fx.invoice_rows() * 2,
    )
    row = kpis.summarize(ex).first()
    assert (row.n_pos, row.n_items, row.total_po_value, row.invoiced_amount) == (
        6, 7, Decimal("9126.00"), Decimal("6590.00")
    )


def test_negative_and_zero_lead_times_are_on_time(spark):
    receipts = [(1, 10, dt.date(2024, 1, 4)), (1, 20, dt.date(2024, 1, 5)), (2, 10, dt.date(2024, 2, 16))]
    ex = fx.extracts(spark, receipts=fx.receipt_rows(receipts))
    zones = {(r.po_id, r.item_no): r.sla_zone for r in delivery.delivered(ex).collect()}
    assert zones == {(1, 10): "on_time", (1, 20): "on_time", (2, 10): "breach"}
    assert sum(r.n_lines for r in delivery.histogram(ex).collect()) == 0


def test_kpi_summary_is_written_to_the_results_folder(spark, small):
    import glob
    import tempfile

    results = tempfile.mkdtemp(prefix="procura-results-")
    row = kpis.kpi_summary(spark, small, results_folder=results).collect()
    assert len(row) == 1 and row[0].n_pos > 0
    assert glob.glob(f"{results}/kpi_summary/run_id=*/*.parquet")
