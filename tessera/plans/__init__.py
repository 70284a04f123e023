"""Jobs: each reads a folder of input tables, runs operators and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet``.  Jobs that change a table write a new version below the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
Where a job's result can be stated in SQL, the module keeps that SQL beside the
job as a constant ending in ``_SQL``; it runs unchanged on DuckDB over the same
tables and is used to test the job.
"""
