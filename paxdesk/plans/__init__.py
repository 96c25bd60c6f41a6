"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables of ``sources.schemas`` as ``<name>.parquet`` and is treated as read-only. A query
that wraps a job runs it in a new directory under ``spark.checkpoint.dir`` and returns the job's output.

The ``.sql`` files next to the queries are independent implementations in plain SQL; see ``statements``.
"""
