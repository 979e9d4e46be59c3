"""Event analytics on Spark: one set of DataFrame operators for tables and
streams.

``eventlens.plans`` holds the jobs, each a function ``(spark, base)`` that
reads Parquet tables under ``base`` and returns a DataFrame; the other
packages hold the sources, column functions, operators, sinks and streaming
pieces they are built from.
"""
