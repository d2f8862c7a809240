"""Catalogue queries, one module per topic.

Each is a function ``(spark, dataset, *, options)`` that returns a DataFrame. ``dataset`` is a
directory of tables or a ``Catalogue``. String comparisons are exact unless documented otherwise.
"""
