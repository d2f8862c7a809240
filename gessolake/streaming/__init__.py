"""Streaming jobs that incrementally process new files in a dataset's tables.

Each job is a function ``(spark, dataset, target=None, *, pace)``. By default it processes the
available files, stops, and returns its saved result. Rerunning with the same ``target`` resumes
from the checkpoint. Results do not depend on arrival order, batch boundaries or restarts. Late rows
must never be dropped, so no watermarks are used.
"""
