"""Predefined queries that expose every report and job as a function of ``(spark, data_dir)``.

``data_dir`` is read-only and holds the stored tables and landed feeds as ``<name>.parquet``.
Jobs that write use their own fork of the tables in the cluster's shared scratch directory.
Default periods and reference timestamps are defined in :mod:`clicktill.queries.defaults`.
"""
