"""Shared DuckDB SQL fragments used by the reference SQL of the reports.

Each report module holds SQL that states what its report returns, written
over the extracts registered as views under their own names.  The tests run
that SQL in DuckDB and compare it with the Spark result.  The fragments here
spell out the shared rules once: current headers, distinct lines and their
values, order values, first receipts and first invoices.
"""

# Common table expressions; a report's SQL starts with ``WITH`` + these.
DOCUMENT_CTES = """
hdr AS (
  SELECT po_id, vendor_id, purch_org, plant, doc_type, order_date, currency, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC) AS rn
        FROM po_header WHERE po_id IS NOT NULL) WHERE rn = 1
),
items AS (SELECT DISTINCT * FROM po_item),
vitems AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(38,2)) AS item_value FROM items
),
ovals AS (
  SELECT po_id, count(*) AS n_lines, CAST(sum(item_value) AS DECIMAL(38,2)) AS po_value
  FROM vitems GROUP BY po_id
),
hv AS (
  SELECT hdr.*, ovals.po_value FROM hdr LEFT JOIN ovals USING (po_id)
),
grd AS (
  SELECT po_id, item_no, min(receipt_date) AS gr_date
  FROM goods_receipt WHERE movement_type = '101' GROUP BY po_id, item_no
),
fl AS (
  SELECT vitems.*, hdr.vendor_id, hdr.order_date, hdr.plant AS plant_hdr, hdr.doc_type,
         hdr.purch_org, grd.gr_date,
         CAST(date_diff('day', hdr.order_date, grd.gr_date) AS INTEGER) AS lead_time_days
  FROM vitems JOIN hdr USING (po_id) LEFT JOIN grd USING (po_id, item_no)
),
invs AS (SELECT DISTINCT ON (invoice_id) * FROM invoice_header ORDER BY invoice_id),
finv AS (
  SELECT po_id, invoice_date, invoice_amount, invoice_status
  FROM (SELECT *, row_number() OVER (PARTITION BY po_id ORDER BY invoice_date, invoice_id) AS rn
        FROM invoice_header WHERE po_id IS NOT NULL) WHERE rn = 1
)
"""

# The SLA zone of a lead time column named lead_time_days.
ZONE_SQL = """CASE WHEN lead_time_days IS NULL THEN 'open'
  WHEN lead_time_days <= 7 THEN 'on_time'
  WHEN lead_time_days <= 14 THEN 'at_risk' ELSE 'breach' END"""


def with_documents(body: str) -> str:
    """SQL of ``body`` preceded by the shared document CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
    if body.upper().startswith("SELECT"):
        return "WITH " + DOCUMENT_CTES.strip() + "\n" + body
    return "WITH " + DOCUMENT_CTES.strip() + ",\n" + body
