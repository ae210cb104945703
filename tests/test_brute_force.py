"""Reports without exact SQL, against brute-force Python over the extracts."""

import math
import unicodedata

import duckdb
import pytest

from procura.plans import invoices, prices, vendors
from procura.plans.models import lead_time_baseline, lead_time_model
from procura.sources.extracts import load_extracts
from pyspark.sql import functions as F

CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC) rn
              FROM read_parquet('{f}/po_header.parquet')) WHERE rn = 1)"""


def rows(sql):
    return duckdb.connect().execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def within_rank(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= tol


def test_lead_time_quantiles(spark, folder):
    lines = rows(f"""
      SELECT h.vendor_id, date_diff('day', h.order_date, g.d)
      FROM (SELECT DISTINCT * FROM read_parquet('{folder}/po_item.parquet')) i
      JOIN {CURRENT.format(f=folder)} h USING (po_id)
      JOIN (SELECT po_id, item_no, min(receipt_date) d FROM read_parquet('{folder}/goods_receipt.parquet')
            WHERE movement_type = '101' GROUP BY 1, 2) g USING (po_id, item_no)
      WHERE h.vendor_id IS NOT NULL""")
    by = {}
    for v, lead in lines:
        by.setdefault(v, []).append(lead)
    got = vendors.lead_time_quantiles_by_vendor(spark, folder).collect()
    assert {r.vendor_id for r in got} == set(by)
    for r in got:
        xs = sorted(by[r.vendor_id])
        assert r.n_delivered == len(xs)
        assert within_rank(xs, r.p50, 0.5) and within_rank(xs, r.p90, 0.9)


def test_unit_price_quartiles(spark, folder):
    lines = rows(f"""SELECT material_id, unit_price FROM (SELECT DISTINCT * FROM read_parquet('{folder}/po_item.parquet'))
                     WHERE material_id IS NOT NULL AND unit_price IS NOT NULL""")
    by = {}
    for m, p in lines:
        by.setdefault(m, []).append(p)
    got = prices.unit_price_percentiles(spark, folder).collect()
    assert {r.material_id for r in got} == set(by)
    for r in got:
        xs = sorted(by[r.material_id])
        assert r.n_lines == len(xs)
        assert all(within_rank(xs, v, q) for v, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)))


def test_distinct_materials_within_tolerance(spark, folder):
    exact = dict(rows(f"""
      SELECT h.vendor_id, count(DISTINCT i.material_id) FROM read_parquet('{folder}/po_item.parquet') i
      JOIN {CURRENT.format(f=folder)} h USING (po_id)
      WHERE h.vendor_id IS NOT NULL AND i.material_id IS NOT NULL GROUP BY 1"""))
    got = {r.vendor_id: r.n_materials for r in vendors.distinct_materials_per_vendor(spark, folder).collect()}
    assert set(got) == set(exact)
    off = [v for v in exact if abs(got[v] - exact[v]) > 0.05 * exact[v]]
    assert len(off) <= 0.05 * len(exact)
    for v, n in exact.items():
        assert abs(got[v] - n) <= (2 if n < 10 else 0.15 * n)


def test_components_match_union_find(spark, folder):
    edges = rows(f"""
      SELECT DISTINCT h.vendor_id, i.material_id FROM read_parquet('{folder}/po_item.parquet') i
      JOIN {CURRENT.format(f=folder)} h USING (po_id)
      WHERE h.vendor_id IS NOT NULL AND i.material_id IS NOT NULL""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, m in edges:
        parent[find(("v", v))] = find(("m", m))
    members, materials = {}, {}
    for v, m in edges:
        root = find(("v", v))
        members.setdefault(root, set()).add(v)
        materials.setdefault(root, set()).add(m)
    expected = {
        v: (min(members[root]), len(members[root]), len(materials[root]))
        for root in members for v in members[root]
    }
    got = {r.vendor_id: (r.component_id, r.n_vendors, r.n_materials)
           for r in vendors.vendor_material_components(spark, folder).collect()}
    assert got == expected


def name_key(text):
    return "".join(c for c in unicodedata.normalize("NFKC", text).casefold() if c.isalnum())


def test_vendor_duplicate_names_with_real_groups(spark, data_root):
    # The larger extract holds vendors whose names differ only in spacing.
    test_vendor_duplicate_names(spark, f"{data_root}/sf0.1", expect_groups=True)


def test_vendor_duplicate_names(spark, folder, expect_groups=False):
    master = rows(f"SELECT vendor_id, vendor_name FROM read_parquet('{folder}/vendor_master.parquet') WHERE vendor_name IS NOT NULL")
    groups = {}
    for v, n in master:
        if name_key(n):
            groups.setdefault(name_key(n), []).append(v)
    expected = {v: (name_key(n), min(groups[name_key(n)]), len(groups[name_key(n)]))
                for v, n in master if name_key(n) and len(groups[name_key(n)]) > 1}
    got = {r.vendor_id: (r.name_key, r.group_id, r.n_in_group)
           for r in vendors.vendor_duplicate_candidates(spark, folder).collect()}
    assert got == expected
    assert bool(expected) or not expect_groups


def test_duplicate_invoices(spark, folder):
    invs = rows(f"""SELECT DISTINCT invoice_id, vendor_id, vendor_ref, invoice_amount, invoice_date
                    FROM read_parquet('{folder}/invoice_header.parquet')""")
    groups = {}
    for iid, v, ref, amount, d in invs:
        if v is None or ref is None:
            continue
        key = "".join(c for c in ref.casefold() if c.isalnum())
        if key:
            groups.setdefault((v, key, amount), []).append((d, iid))
    expected = {}
    for (v, key, amount), members in groups.items():
        if len(members) > 1:
            for d, iid in members:
                expected[iid] = (key, min(m[1] for m in members), len(members), (d, iid) == min(members))
    got = {r.invoice_id: (r.norm_ref, r.group_id, r.n_in_group, r.is_first)
           for r in invoices.duplicate_invoices(spark, folder).collect()}
    assert got == expected


def test_audit_sample_sizes_and_repeatability(spark, folder):
    sizes = dict(rows(f"""
      SELECT (CASE WHEN invoice_status = 'A' THEN 'parked' ELSE 'posted' END) || '/' ||
             (CASE WHEN invoice_amount < 0 THEN 'credit' WHEN invoice_amount < 100000 THEN 'small' ELSE 'large' END), count(*)
      FROM (SELECT DISTINCT * FROM read_parquet('{folder}/invoice_header.parquet')) GROUP BY 1"""))
    first = invoices.audit_invoice_sample(spark, folder).collect()
    counts = {}
    for r in first:
        counts[f"{r.status}/{r.band}"] = counts.get(f"{r.status}/{r.band}", 0) + 1
    assert counts == {k: min(25, n) for k, n in sizes.items()}
    assert len({r.invoice_id for r in first}) == len(first)
    again = invoices.audit_invoice_sample(spark, folder).collect()
    assert sorted(r.invoice_id for r in again) == sorted(r.invoice_id for r in first)


def test_lead_time_model_beats_vendor_mean(spark, folder):
    def mae(df):
        return df.agg(F.avg(F.abs(F.col("actual_lead") - F.col("predicted_lead")))).first()[0]

    model = lead_time_model(spark, folder)
    baseline = lead_time_baseline(load_extracts(spark, folder))
    assert model.count() == baseline.count() > 0
    assert mae(model) <= mae(baseline)
