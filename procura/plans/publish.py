"""Publishing jobs: the current-header table, the incrementally refreshed
document flow, and the dashboard datasets.

Tables only grow (see :mod:`procura.sources.tables`): each run appends the rows
that changed, and readers take the newest.  A run that stops half-way changes
nothing for readers, and running it again never counts a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.operators import documents as D
from procura.operators.flow import FLOW_COLUMNS, extracts_as_of, flow_of
from procura.plans.delivery import DOCUMENT_FLOW_SQL
from procura.session import run_folder, shared_folder
from procura.sources import schemas, tables
from procura.sources.extracts import Extracts, load_extracts

HEADER_COLUMNS = [f.name for f in schemas.PO_HEADER.fields]

# Column types of the document flow table.
FLOW_SCHEMA = T.StructType(
    [
        T.StructField("po_id", T.LongType()), T.StructField("item_no", T.IntegerType()),
        T.StructField("vendor_id", T.LongType()), T.StructField("purch_org", T.StringType()),
        T.StructField("plant_hdr", T.StringType()), T.StructField("doc_type", T.StringType()),
        T.StructField("order_date", T.DateType()), T.StructField("currency", T.StringType()),
        T.StructField("po_value", schemas.MONEY_TOTAL), T.StructField("material_id", T.StringType()),
        T.StructField("material_group", T.StringType()), T.StructField("unit", T.StringType()),
        T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", schemas.MONEY),
        T.StructField("item_value", schemas.MONEY_TOTAL), T.StructField("plant_itm", T.StringType()),
        T.StructField("gr_date", T.DateType()), T.StructField("invoice_date", T.DateType()),
        T.StructField("invoice_amount", schemas.MONEY), T.StructField("invoice_status", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()), T.StructField("is_gr_posted", T.BooleanType()),
        T.StructField("is_invoiced", T.BooleanType()), T.StructField("is_sla_met", T.BooleanType()),
        T.StructField("sla_zone", T.StringType()),
    ]
)

# -- current headers -----------------------------------------------------------


# Orders per folder of the header table.  Order ids grow over time, so an
# extract's orders fall in few ranges.
ORDER_RANGE = 1_000_000
HEADER_TABLE = f"{schemas.ddl(schemas.PO_HEADER)}, po_range long"


def upsert_headers(extract: DataFrame, table_root: str) -> None:
    """Add the header versions of an extract that the table at ``table_root`` does not have yet."""
    version = ["po_range", "po_id", "changed_at"]
    placed = extract.filter("po_id is not null").dropDuplicates(["po_id", "changed_at"]).withColumn(
        "po_range", F.floor(F.col("po_id") / ORDER_RANGE).cast("long")
    )
    known = tables.read_table(extract.sparkSession, table_root, HEADER_TABLE).select(*version)
    tables.add_rows(placed.join(known, version, "left_anti").select(*HEADER_COLUMNS, "po_range"), table_root, "po_range")


def read_current_headers(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of each order in the header table, with the number of its versions."""
    versions = tables.read_table(spark, table_root, HEADER_TABLE)
    newest = versions.groupBy("po_id").agg(
        F.max_by(F.struct(*HEADER_COLUMNS), "changed_at").alias("row"), F.count_distinct("changed_at").alias("n")
    )
    return newest.select("row.*", F.col("n").cast("int").alias("n_versions"))


def current_po_header(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Upsert the header extract into the current-header table and return it."""
    root = table_root or run_folder(spark, "current_po_header")
    upsert_headers(load_extracts(spark, folder).po_header, root)
    return read_current_headers(spark, root)


CURRENT_PO_HEADER_SQL = """
WITH v AS (SELECT DISTINCT * FROM po_header),
r AS (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC) AS rn,
        count(*) OVER (PARTITION BY po_id) AS n FROM v)
SELECT po_id, vendor_id, purch_org, plant, doc_type, order_date, currency, changed_at, n::INTEGER AS n_versions
FROM r WHERE rn = 1
"""

# -- incremental document flow ---------------------------------------------------

# Arrival column of each incrementally read extract.
ARRIVAL_COLUMNS = {"po_header": "changed_at", "goods_receipt": "entered_at", "invoice_header": "entered_at"}

def _arrived(df: DataFrame, column: str, after: str | None, upto) -> DataFrame:
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(column) > F.lit(after).cast("timestamp"))
    if upto is not None:
        cond = cond & (F.col(column) <= F.lit(upto).cast("timestamp"))
    return df.filter(cond)


def refresh_flow(ex: Extracts, table_root: str, upto=None) -> int | None:
    """Bring the flow table up to date with rows that arrived since the last finished run.

    ``upto`` (a timestamp) limits the run to rows that had arrived by then;
    by default everything present is taken.  The flow of the orders that the
    new rows concern is built again, from the extracts as known by then, and
    appended; all other orders are neither built nor written.  The marks, how
    far each source is read, are written last.  Returns the run's number, or
    None if nothing had arrived.
    """
    marks_root = f"{table_root}/marks"
    runs = list(tables.finished_runs(ex.spark, marks_root).values())
    last = runs[-1] if runs else {}
    arrived = {
        name: _arrived(getattr(ex, name), column, last.get(name), upto) for name, column in ARRIVAL_COLUMNS.items()
    }
    newest = [
        df.agg(F.date_format(F.max(ARRIVAL_COLUMNS[name]), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("mark")).select(
            F.lit(name).alias("source"), "mark"
        )
        for name, df in arrived.items()
    ]
    marks = {row["source"]: row["mark"] for row in reduce(DataFrame.unionByName, newest).filter("mark is not null").collect()}
    if not marks:
        return None

    shared_folder(ex.spark)
    touched = reduce(DataFrame.unionByName, [df.select("po_id") for df in arrived.values()])
    touched = touched.filter("po_id is not null").distinct().checkpoint()
    first, final = touched.agg(F.min("po_id"), F.max("po_id")).first()

    def concerned(df: DataFrame) -> DataFrame:
        """Rows of touched orders; the bounds let the scan skip files of other orders."""
        return df.filter(F.col("po_id").between(first, final)).join(touched, "po_id", "left_semi")

    known = ex if upto is None else extracts_as_of(ex, upto)
    names = ("po_header", "po_item", "goods_receipt", "invoice_header")
    flow = flow_of(known.replace(**{name: concerned(getattr(known, name)) for name in names}))
    run = tables.new_run()
    tables.add_rows(flow.withColumn("run", F.lit(run)), f"{table_root}/flow", "run")
    tables.finish_run(ex.spark, marks_root, run, {**last, **marks})
    return run


def read_flow(spark: SparkSession, table_root: str) -> DataFrame:
    """The document flow of an incrementally refreshed table: each order as its newest finished run built it."""
    runs = list(tables.finished_runs(spark, f"{table_root}/marks"))
    written = tables.read_table(spark, f"{table_root}/flow", f"{schemas.ddl(FLOW_SCHEMA)}, run long").filter(F.col("run").isin(runs))
    newest = written.groupBy("po_id").agg(F.max("run").alias("run"))
    return written.join(newest, ["po_id", "run"]).select(*FLOW_COLUMNS)


def incremental_flow_refresh(spark: SparkSession, folder: str, table_root: str | None = None,
                             runs: int = 2) -> DataFrame:
    """Refresh the flow table in ``runs`` runs over the extracts' arrival span.

    Each run but the last takes the rows that had arrived by an evenly spaced
    moment of the span of arrival times; the last takes everything.  The
    flow then equals a full build of the document flow.
    """
    ex = load_extracts(spark, folder)
    root = table_root or run_folder(spark, "incremental_flow")
    span = ex.goods_receipt.agg(F.min("entered_at").alias("lo"), F.max("entered_at").alias("hi")).first()
    cutoffs = []
    if span.lo is not None and runs > 1:
        step = (span.hi - span.lo) / runs
        cutoffs = [span.lo + step * k for k in range(1, runs)]
    for cutoff in [*cutoffs, None]:
        refresh_flow(ex, root, upto=cutoff)
    return read_flow(spark, root)


# -- dashboard datasets -------------------------------------------------------------

DASHBOARD_INDEX = "dataset string, path string, n_rows long, run long"


def write_dashboard(ex: Extracts, output_folder: str) -> DataFrame:
    """Write the five chart datasets and the KPI summary under ``output_folder``.

    Rows are written in chart order: materials by ascending spend, days,
    months and vendors ascending.  The current headers, valued lines, distinct
    movements and invoices that they share are prepared once.  Each run has a
    folder of its own, and its index of (dataset, path, n_rows) is written last
    and returned; :func:`dashboard_index` gives the newest, so that a further
    run replaces all datasets at once.
    """
    from procura.plans import kpis, matching, spend, vendors
    from procura.plans.delivery import histogram

    root, run = output_folder.rstrip("/"), tables.new_run()
    shared_folder(ex.spark)
    shared = ex.replace(
        po_header=D.current_headers(ex.po_header).select(*HEADER_COLUMNS).checkpoint(),
        po_item=D.unique_items(ex.po_item).checkpoint(),
        goods_receipt=D.unique_movements(ex.goods_receipt, "po_id", "item_no", "movement_type", "receipt_date").checkpoint(),
    )
    datasets = {
        "kpi_summary": kpis.summarize(shared),
        "material_spend": spend.spend_per_material(shared).orderBy("rank"),
        "lead_time_histogram": histogram(shared).orderBy("lead_time_days"),
        "monthly_trend": spend.trend(shared).orderBy("month"),
        "vendor_scorecard": vendors.scorecard(shared).orderBy("vendor_id"),
        "match_summary": matching.summary_of_status(matching.match_status(shared)),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{root}/{name}/run={run}"
        df.write.parquet(path)
        rows.append((name, path, ex.spark.read.parquet(path).count(), run))
    tables.add_rows(ex.spark.createDataFrame(rows, DASHBOARD_INDEX).coalesce(1), f"{root}/index")
    return dashboard_index(ex.spark, root)


def dashboard_index(spark: SparkSession, output_folder: str) -> DataFrame:
    """The datasets of the newest run under ``output_folder``."""
    return tables.newest(tables.read_table(spark, f"{output_folder.rstrip('/')}/index", DASHBOARD_INDEX), "dataset", "run")


def dashboard_datasets(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Produce and write all dashboard datasets in one run; return their index."""
    out = output_folder or run_folder(spark, "dashboard")
    return write_dashboard(load_extracts(spark, folder), out)


# After its last run the refreshed flow is exactly the full document flow.
INCREMENTAL_FLOW_REFRESH_SQL = DOCUMENT_FLOW_SQL
