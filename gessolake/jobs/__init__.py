"""Batch jobs that write tables.

Each job has the signature ``(spark, dataset, target=None)``. It leaves ``dataset`` unchanged,
writes under ``target`` (by default a new directory under ``spark.checkpoint.dir``), and returns the
written rows or a summary report.
"""
