"""ledgerline: retail order and log analytics as plain Spark DataFrame functions.

The library reads the shop's tables (Parquet, delimited text exports, CSV, JSON,
ORC, JDBC), cleans and types them, and computes customer, order, department and
word-count reports. Every report is a function from DataFrames to a DataFrame, so
Catalyst plans the whole job and the work runs on the cluster, never the driver.

Packages:

* ``functions``  column expressions: date and number parsing, token splitting.
* ``sources``    readers: text lines, export folders, delimited parsing, files, JDBC.
* ``sinks``      writers: CSV, Parquet, ORC, JSON, text lines, JDBC.
* ``operators``  reusable relational building blocks: lineage joins, ranked top-k,
                 sorted concatenation, global statistics, per-row user functions.
* ``plans``      the reports themselves, each a DataFrame -> DataFrame function.
* ``streaming``  Structured Streaming versions of the word count, department
                 revenue and completed-orders export.
* ``jobs``       entry points taking ``(spark, data_dir)`` that read the tables
                 from a folder of Parquet files and run one report.
"""

__version__ = "0.1.0"
