"""countwise: monthly incident counts by area and category, reported on Spark.

The library reads incident counts (as Parquet, CSV files, raw landed lines or
ZIP archives), computes distinct lists, grouped totals, shares, rankings,
data-quality audits and trends with the DataFrame API, exports the full report
set as CSV and Parquet folders from one scan of the input, and keeps a
submission feed merged into current tables with Structured Streaming.

Entry points that take ``(spark, root)`` live in :mod:`countwise.jobs`; the
building blocks they compose live in the sub-packages.
"""

__version__ = "0.1.0"
