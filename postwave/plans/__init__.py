"""Composed jobs.  Each public ``*(spark, root)`` function reads the tables under
``root`` (``<root>/<name>.parquet``) and returns the job's result DataFrame."""
