"""Built-in queries over a directory of input tables stored as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job publish to a
new directory under ``spark.checkpoint.dir`` and read the result back; that directory only lasts
for the lifetime of the application. To persist results, call the job in :mod:`paceline.plans` or
:mod:`paceline.streaming` directly.

``sql/`` holds the DuckDB reference SQL for each exact query; see :mod:`paceline.queries.expected`.
"""
