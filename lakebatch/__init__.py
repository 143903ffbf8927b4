"""lakebatch: a PySpark library for a file-based activity data lake and a retail revenue report.

Two data domains:

* **Activity events** land as hourly gzipped JSON-lines files named ``YYYY-MM-DD-H.json.gz``.
  The library checks that a day is complete, loads days into a Parquet raw zone
  partitioned by ``year/month/dayofmonth``, reconciles landed against loaded counts, and
  computes activity analytics (daily counts, sessions, rankings, fork graphs, ...).
* **Retail orders**: a six-table schema (departments, categories, products, customers,
  orders, order items) with a daily product revenue report and related analytics.

Everything is expressed with Spark DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
