"""Building blocks: strict extract loading, result tables, global
numbering under a skewed sort key, stratified sampling, connected components."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from procura.operators.components import bipartite_components
from procura.operators.ranking import global_row_number
from procura.operators.sampling import stratified_sample
from procura.sources import schemas, tables
from procura.sources.extracts import MissingColumnsError, read_extract


def test_strict_read_fails_on_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="procura-extract-")
    spark.createDataFrame([(1, 10)], "po_id bigint, item_no int").write.parquet(f"{folder}/po_item.parquet")
    with pytest.raises(MissingColumnsError):
        read_extract(spark, f"{folder}/po_item.parquet", schemas.PO_ITEM, strict=True)


def test_newest_rows_win_and_missing_tables_are_empty(spark):
    root = tempfile.mkdtemp(prefix="procura-table-") + "/table"
    columns = "k bigint, v bigint, batch bigint"
    assert tables.read_table(spark, root, columns).count() == 0
    for batch, rows in enumerate([[(1, 10), (2, 20)], [(2, 21), (4, 40)], [(2, None)]]):
        tables.add_rows(spark.createDataFrame([(*r, batch) for r in rows], columns), root)
    got = tables.newest(tables.read_table(spark, root, columns), "k", "batch").collect()
    assert sorted(map(tuple, got)) == [(1, 10), (2, None), (4, 40)]


def test_runs_have_folders_of_their_own(spark):
    root = tempfile.mkdtemp(prefix="procura-runs-")
    first, second = tables.write_run(spark.range(3), root), tables.write_run(spark.range(5), root)
    assert (first.count(), second.count()) == (3, 5)


def test_global_numbering_with_a_hot_sort_value(spark):
    # Made-up rows: most share one date, a few others spread around it.
    day = dt.date(2024, 3, 1)
    rows = [(i, day) for i in range(5000)] + [(10_000 + i, day + dt.timedelta(days=i - 50)) for i in range(100)]
    df = spark.createDataFrame(rows, "po_id bigint, order_date date")
    ranked = global_row_number(df, [F.col("order_date").asc(), F.col("po_id").asc()], "seq", partitions=16)
    got = [r.po_id for r in ranked.orderBy("seq").collect()]
    assert got == [po for po, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert sorted(r.seq for r in ranked.select("seq").collect()) == list(range(1, len(rows) + 1))


def test_stratified_sample_with_a_huge_stratum(spark):
    df = spark.range(20_000).withColumn("s", F.when(F.col("id") < 19_990, "big").otherwise("tiny"))
    sample = stratified_sample(df, ["s"], 25, seed=3, id_col="id")
    counts = {r.s: r["count"] for r in sample.groupBy("s").count().collect()}
    assert counts == {"big": 25, "tiny": 10}
    again = stratified_sample(df, ["s"], 25, seed=3, id_col="id")
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in sample.collect())
    other = stratified_sample(df, ["s"], 25, seed=4, id_col="id")
    assert sorted(r.id for r in other.collect()) != sorted(r.id for r in sample.collect())


def test_components_follow_long_chains(spark):
    # A made-up chain v0 - m0 - v1 - m1 - ... needs many rounds to settle,
    # plus a separate pair.
    edges = [(i, f"m{i}") for i in range(12)] + [(i + 1, f"m{i}") for i in range(12)] + [(100, "x"), (101, "x")]
    df = spark.createDataFrame(edges, "vendor_id bigint, material_id string")
    got = {r.vendor_id: r.component_id for r in bipartite_components(df, "vendor_id", "material_id").collect()}
    assert got == {**{i: 0 for i in range(13)}, 100: 100, 101: 100}
