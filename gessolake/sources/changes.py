"""Validate the ``offer_change`` CDC feed and select the latest change for each offer.

Events can arrive late, out of order or more than once. Events sharing a ``change_id`` are identical.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gessolake.functions.offers import DELETE, UPSERT
from gessolake.operators.duplicates import dedupe
from gessolake.sources.schemas import OFFER_KEY

CHANGE_ORDER = ["changed_at", "change_id"]
EDIT_COLUMNS = [*OFFER_KEY, *CHANGE_ORDER, "change_type", "sale_price", "regular_price"]


def is_valid_change() -> Column:
    """Return a predicate for changes with an offer key, a timestamp and a known change type."""
    is_known_type = col("change_type").isin(UPSERT, DELETE)
    return _has_offer_key() & col("changed_at").isNotNull() & is_known_type


def _has_offer_key() -> Column:
    return col("work_id").isNotNull() & col("size_id").isNotNull()


def usable_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes, including duplicates."""
    return feed.filter(is_valid_change()).select(*EDIT_COLUMNS)


def invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid changes as received, with a rejection ``reason``."""
    reason = (
        when(~_has_offer_key(), "missing_key")
        .when(col("changed_at").isNull(), "missing_time")
        .otherwise("unknown_type")
    )
    return feed.filter(~is_valid_change().eqNullSafe(True)).withColumn("reason", reason)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each offer's latest change, including deletes. Break ties by highest ``change_id``."""
    return dedupe(changes, OFFER_KEY, CHANGE_ORDER, keep_last=True)
