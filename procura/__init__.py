"""Procure-to-pay analytics on Spark.

The library links purchase-order headers, order lines, goods movements and
supplier invoices into one document flow and computes delivery, spend,
matching and data-quality reports from it.  Every report is a Spark
DataFrame built from built-in expressions, so the same code runs on a laptop
and on a cluster.

Layout:

* ``procura.sources``   -- declared schemas, extract loading, result tables
* ``procura.functions`` -- column expressions (zones, labels, text keys)
* ``procura.operators`` -- reusable DataFrame -> DataFrame building blocks
* ``procura.plans``     -- one function per report, taking (spark, folder)
* ``procura.streaming`` -- Structured Streaming jobs over arriving extracts
"""

__version__ = "0.1.0"
