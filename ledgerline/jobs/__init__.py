"""Entry points of the form ``job(spark, data_dir) -> DataFrame``.

Each reads the tables it needs from ``data_dir`` (one Parquet table per name,
see :func:`ledgerline.tables.read_table`) and runs one report. Jobs that write
files take their output folder from the session's shared folder
(``spark.checkpoint.dir``), or from an explicit argument.
"""
