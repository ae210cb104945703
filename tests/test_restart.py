"""Streams and incremental refreshes: stops, restarts, replays and late rows.

The extracts are cut into arrival batches by their own arrival times and
fed to the jobs in several runs; the final state must equal the batch
report over the whole extract.
"""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import check_against_sql
from procura.plans import publish
from procura.sources import tables
from procura.sources.extracts import load_extracts
from procura.streaming import jobs


def land(df, landing, name, column, cuts):
    """Write ``df`` into ``landing`` as one file per arrival slice."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col(column) > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(column) <= F.lit(hi))
        part.coalesce(1).write.parquet(f"{landing}/slice-{i}")
        yield f"{landing}/slice-{i}"


def cut_points(df, column, n):
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    step = (hi - lo) / n
    return [lo + step * k for k in range(1, n)]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="procura-restart-")


def test_invoice_dedup_in_any_order_with_redelivery(spark, small, scratch):
    ex = load_extracts(spark, small)
    sink, checkpoint, feed = f"{scratch}/sink", f"{scratch}/checkpoint", f"{scratch}/feed"
    cuts = cut_points(ex.invoice_header, "entered_at", 3)
    parts = list(land(ex.invoice_header, f"{scratch}/parts", "invoice_header", "entered_at", cuts))
    # The newest slice lands first, and again at the end under a new name.
    for i, part in enumerate([parts[2], parts[0], parts[1], parts[2]]):
        _publish(spark, part, feed, "invoice_header", i)
        jobs.run_until_caught_up(jobs.invoice_dedup_job(spark, feed, sink, checkpoint))
    out = jobs.read_invoices(spark, sink)
    assert not check_against_sql(spark, lambda s, f: out, jobs.STREAMING_INVOICE_DEDUP_SQL, small)


def test_streams_read_extracts_stored_as_folders(spark, small, scratch):
    ex = load_extracts(spark, small)
    for name in ("invoice_header", "goods_receipt"):
        getattr(ex, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for report, sql in (
        (jobs.streaming_invoice_dedup, jobs.STREAMING_INVOICE_DEDUP_SQL),
        (jobs.streaming_daily_receipts, jobs.STREAMING_DAILY_RECEIPTS_SQL),
    ):
        out = report(spark, scratch)
        assert not check_against_sql(spark, lambda s, f: out, sql, small)


def test_replayed_micro_batches_count_once(spark, small, scratch, monkeypatch):
    """Every micro-batch reaches its sink twice, as after a stop before Spark noted that it was done."""
    def twice(df, checkpoint, trigger_once, **sink):
        once = sink["foreach_batch"]
        sink["foreach_batch"] = lambda batch, batch_id: (once(batch, batch_id), once(batch, batch_id))
        return start(df, checkpoint, trigger_once, **sink)

    start = jobs._start
    monkeypatch.setattr(jobs, "_start", twice)
    for report, sql in (
        (jobs.streaming_daily_receipts, jobs.STREAMING_DAILY_RECEIPTS_SQL),
        (jobs.streaming_match_status, jobs.STREAMING_MATCH_STATUS_SQL),
        (jobs.streaming_vendor_spend, jobs.STREAMING_VENDOR_SPEND_SQL),
        (jobs.streaming_payment_clearing, jobs.STREAMING_PAYMENT_CLEARING_SQL),
        (jobs.streaming_vendor_silence, jobs.STREAMING_VENDOR_SILENCE_SQL),
    ):
        assert not check_against_sql(spark, report, sql, small)


def _publish(spark, written, feed, name, i):
    """Copy the Parquet files of ``written`` into ``feed`` as <name>-<i>-<j>.parquet."""
    os.makedirs(feed, exist_ok=True)
    for j, path in enumerate(sorted(glob.glob(f"{written}/*.parquet"))):
        shutil.copy(path, f"{feed}/{name}-{i:04d}-{j:03d}.parquet")


def feed_slices(spark, df, column, n, scratch, name):
    """Yield after each arrival slice of ``df`` lands in the feed folder."""
    cuts = cut_points(df, column, n)
    for i, part in enumerate(land(df, f"{scratch}/parts-{name}", name, column, cuts)):
        _publish(spark, part, f"{scratch}/feed", name, i)
        yield i


def test_daily_receipts_with_restarts(spark, small, scratch):
    ex = load_extracts(spark, small)
    tables, checkpoint = f"{scratch}/tables", f"{scratch}/checkpoint"
    for _ in feed_slices(spark, ex.goods_receipt, "entered_at", 3, scratch, "goods_receipt"):
        jobs.run_until_caught_up(jobs.daily_receipts_job(spark, f"{scratch}/feed", tables, checkpoint))
    out = jobs.read_daily_receipts(spark, tables)
    assert not check_against_sql(spark, lambda s, f: out, jobs.STREAMING_DAILY_RECEIPTS_SQL, small)


def test_late_movements_withdraw_silences(spark, small, scratch):
    ex = load_extracts(spark, small)
    table, checkpoint = f"{scratch}/silence", f"{scratch}/checkpoint"
    # Movements arrive in no order of their dates, so most silences seen first are shortened or withdrawn later.
    shuffled = ex.goods_receipt.withColumn("slice", F.pmod(F.xxhash64("receipt_id"), F.lit(1000)))
    for _ in feed_slices(spark, shuffled, "slice", 3, scratch, "goods_receipt"):
        jobs.run_until_caught_up(jobs.vendor_silence_job(spark, f"{scratch}/feed", ex.po_header, table, checkpoint))
    out = jobs.read_vendor_silences(spark, table)
    assert not check_against_sql(spark, lambda s, f: out, jobs.STREAMING_VENDOR_SILENCE_SQL, small)


def test_vendor_spend_moves_with_vendor_changes(spark, small, scratch):
    ex = load_extracts(spark, small)
    table, checkpoint = f"{scratch}/spend", f"{scratch}/checkpoint"
    for _ in feed_slices(spark, ex.po_header, "changed_at", 3, scratch, "po_header"):
        jobs.run_until_caught_up(jobs.vendor_spend_job(spark, f"{scratch}/feed", ex.po_item, table, checkpoint))
    out = jobs.read_vendor_spend(spark, table)
    assert not check_against_sql(spark, lambda s, f: out, jobs.STREAMING_VENDOR_SPEND_SQL, small)


def test_header_upsert_in_any_order_and_rerun(spark, small, scratch):
    headers = load_extracts(spark, small).po_header
    a = headers.filter(F.pmod(F.xxhash64("po_id", "changed_at"), F.lit(3)) == 0)
    b = headers.filter(F.pmod(F.xxhash64("po_id", "changed_at"), F.lit(3)) != 0)
    for root, order in ((f"{scratch}/ab", (a, b)), (f"{scratch}/ba", (b, a, b))):
        for batch in order:
            publish.upsert_headers(batch, root)
        out = publish.read_current_headers(spark, root)
        assert not check_against_sql(spark, lambda s, f: out, publish.CURRENT_PO_HEADER_SQL, small)


def test_incremental_flow_after_stop_and_rerun(spark, small, scratch, monkeypatch):
    ex = load_extracts(spark, small)
    root = f"{scratch}/flow"
    cuts = cut_points(ex.goods_receipt, "entered_at", 3)
    publish.refresh_flow(ex, root, upto=cuts[0])
    before = publish.read_flow(spark, root)
    rows = before.count()
    # A run that stops before it notes its marks leaves rows that readers pass over.
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "finish_run", lambda *_: None)
        publish.refresh_flow(ex, root, upto=cuts[1])
    assert publish.read_flow(spark, root).exceptAll(before).isEmpty() and publish.read_flow(spark, root).count() == rows
    publish.refresh_flow(ex, root, upto=cuts[1])
    last = publish.refresh_flow(ex, root)
    assert publish.refresh_flow(ex, root) is None
    # The last run wrote only the orders that its new rows concern.
    written = spark.read.parquet(f"{root}/flow/run={last}").select("po_id").distinct().count()
    assert 0 < written < publish.read_flow(spark, root).select("po_id").distinct().count()
    out = publish.read_flow(spark, root)
    assert not check_against_sql(spark, lambda s, f: out, publish.INCREMENTAL_FLOW_REFRESH_SQL, small)
