"""Runnable jobs and queries composed from operators.

In each subpackage, ``jobs`` contains end-to-end jobs that write to caller-supplied paths, and
``queries`` contains functions of ``(spark, data_dir)`` that read a directory of Parquet tables and
return one DataFrame. ``sql`` contains the equivalent DuckDB SQL, for cross-checking results.
"""
