"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They run the library's operators and jobs on the tables in :mod:`stratafit.sources.tables` with
standard settings. Output is written to a new directory under ``spark.checkpoint.dir``, or to the
``output_dir`` that the batch queries accept.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the query above it, used
to verify the result independently.
"""
