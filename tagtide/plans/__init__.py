"""Predefined queries over a data directory, each a function taking `(spark, data_dir)`.

A query passes the directory's tables (`sources.datasets`) to an operator or a job. Jobs write to
a new directory under `spark.checkpoint.dir`, and the query returns their output. Where the result
can be expressed in plain SQL, a `*_SQL` constant next to the query holds the DuckDB equivalent,
which the tests use as a reference.
"""
