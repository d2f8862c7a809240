"""Predicates for offers and their change feed. Prices are compared as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

UPSERT = "upsert"
DELETE = "delete"


def is_marked_up() -> Column:
    """Return whether the sale price exceeds the regular price; null if either is null."""
    return col("sale_price") > col("regular_price")


def is_deep_discount(ratio: float = 0.5) -> Column:
    """Return whether ``sale_price < ratio * regular_price``; null if either price is null."""
    return col("sale_price") < col("regular_price") * lit(Decimal(str(ratio)))


def cost_flag(is_highest: Column) -> Column:
    """Label an offer ``EXPENSIVE`` if ``is_highest`` is true, otherwise ``INEXPENSIVE``."""
    return when(is_highest, "EXPENSIVE").otherwise("INEXPENSIVE")


def is_upsert() -> Column:
    """Return whether the change record is an upsert rather than a delete."""
    return col("change_type") == UPSERT
