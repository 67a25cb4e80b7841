"""Predefined queries over a station's data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries expressible in SQL have a matching ``*_SQL`` constant with the DuckDB equivalent, and the tests compare the
two results. Queries that persist data write it to a new directory under ``spark.checkpoint.dir``.
"""
