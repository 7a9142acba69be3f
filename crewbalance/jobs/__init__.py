"""Batch jobs that write reports, ingested tables and corrections.

Where a job's `output` is optional, it defaults to a new folder under `spark.checkpoint.dir`.
"""
