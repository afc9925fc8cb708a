"""Batch jobs, one package per subject area.

In each package, ``jobs`` holds the entry points, which take ``(spark, data_dir, warehouse_dir=None, ...)`` and return
a ``DataFrame``. The other modules hold the transformations, which take and return ``DataFrame`` objects. Each ``.sql``
file is a DuckDB reference query for the job of the same name, and the tests compare their results.
"""
