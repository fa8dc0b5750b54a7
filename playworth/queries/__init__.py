"""Named queries using the standard campaign settings, each a function of ``(spark, data_dir)``.

``data_dir`` is the folder of warehouse tables. Queries write any output files to a new folder under
``spark.checkpoint.dir``; use the jobs in :mod:`playworth.plans` and :mod:`playworth.streaming` for
custom settings and output paths.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the query above it, over the
same tables. It is written for clarity rather than speed, and the tests check the query against it.
"""
