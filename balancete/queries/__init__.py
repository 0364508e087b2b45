"""Entry points that run each plan and job on a folder of Parquet tables; see ``sources.dataset``.

A query is a function that takes a Spark session and that folder. Queries that write output create
a new table under ``spark.checkpoint.dir`` and never modify the input folder. Additional parameters
default to the dates and terms in ``defaults``.

Each module has a companion ``<module>_sql`` with reference implementations in DuckDB SQL, and the
tests compare their results.
"""
