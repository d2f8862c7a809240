"""Merge jobs that update tables from deliveries and from the offer change feed.

A merge writes a new snapshot of the whole dataset to ``target`` (see ``Catalogue.save_change``),
leaving the merged table's columns unchanged. A change log is saved alongside it as
``changes.parquet`` and joined to the returned rows. If the audit column's name collides with a
table column, the audit column gets a leading underscore. ``feeds`` is the dataset that contains
the delivery or change feed, if different from ``dataset``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from gessolake.functions.columns import unique_column_name
from gessolake.functions.offers import is_upsert
from gessolake.operators.duplicates import dedupe
from gessolake.operators.skew import (
    repartition_by_keys,
    lookup_join,
    aggregate_per_key,
    estimate_partition_count,
)
from gessolake.sources.catalogue import Catalogue, Dataset, Target
from gessolake.sources.changes import latest_changes, invalid_changes, usable_changes
from gessolake.sources.database import Database
from gessolake.sources.deliveries import (
    validate_lines,
    loaded_rows,
    rejected_lines,
    reject_missing_values,
)
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, KEYS, OFFER_KEY
from gessolake.workspace import cached

UNCHANGED = "unchanged"


def upsert_imported_works(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    feeds: Dataset | None = None,
) -> DataFrame:
    """Upsert delivered artwork lines into the clean works and return each row with its ``action``.

    The last line for a work overwrites all its declared columns, even with nulls. Invalid lines and
    lines without a work id are quarantined.
    """
    catalogue = Catalogue.open(spark, dataset)
    destination = catalogue.destination(target, "works")
    action_col = unique_column_name("action", catalogue.raw("artwork").columns)
    validated = validate_lines(
        Catalogue.open(spark, feeds or catalogue).raw("import_line"), ["artwork"]
    )
    with cached(reject_missing_values(validated, "artwork", "work_id")) as validated:
        lines = loaded_rows(validated, "artwork", "line_id")
        latest = dedupe(lines, ["work_id"], ["line_id"], keep_last=True)
        merged = upsert_works(catalogue.clean("artwork"), latest, action_col)
        is_changed = col(action_col) != UNCHANGED
        saved = _save_merge(
            catalogue,
            destination,
            "artwork",
            merged,
            is_changed,
            rejected_lines(validated),
        )
    return saved.withColumn(action_col, coalesce(action_col, lit(UNCHANGED)))


def upsert_works(
    works: DataFrame, updates: DataFrame, audit_col: str = "action"
) -> DataFrame:
    """Upsert ``updates`` into ``works``, both unique by work id, and record each row's action."""
    value_cols = [
        name for name in CATALOGUE_SCHEMAS["artwork"].names if name != "work_id"
    ]
    old, new = struct(*value_cols), col("_new")
    action = (
        when(isnull("_old"), "inserted")
        .when(new.isNull() | (new == old), UNCHANGED)
        .otherwise("updated")
    )
    values = {
        name: when(new.isNull(), col(name)).otherwise(new[name]) for name in value_cols
    }
    return (
        works.withColumn("_old", lit(True))
        .join(
            updates.select("work_id", struct(*value_cols).alias("_new")),
            "work_id",
            "full",
        )
        .withColumns(values | {audit_col: action})
        .drop("_old", "_new")
    )


def merge_offer_changes(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    feeds: Dataset | None = None,
) -> DataFrame:
    """Apply each offer's latest valid change to the clean offers and quarantine invalid changes.

    ``change_id`` identifies the applied change and is null for untouched offers. The feed must
    contain every change since the offers snapshot; ``stream_latest_offers`` reads it incrementally.
    """
    catalogue = Catalogue.open(spark, dataset)
    destination = catalogue.destination(target, "offers")
    table = "product_size"
    feed = Catalogue.open(spark, feeds or catalogue).raw("offer_change")
    # Deduplicating on the full join key leaves both sides already partitioned for the join.
    offers = catalogue.raw(table)
    num_partitions = estimate_partition_count(offers, OFFER_KEY)
    if table not in catalogue.clean_tables:
        offers = aggregate_per_key(offers, OFFER_KEY, partial(dedupe, keys=OFFER_KEY))
    elif num_partitions:
        offers = repartition_by_keys(offers, OFFER_KEY, num_partitions)
    change_id_col = unique_column_name("change_id", offers.columns)
    merged = apply_changes(offers, feed, change_id_col, tasks=num_partitions)
    return _save_merge(
        catalogue,
        destination,
        table,
        merged,
        isnotnull(change_id_col),
        invalid_changes(feed),
    )


def apply_changes(
    offers: DataFrame,
    feed: DataFrame,
    audit_col: str = "change_id",
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Idempotently apply the change feed to ``offers``, which must have one row per key.

    If the offers are partitioned by key, pass their partition count as ``tasks`` to co-partition
    the feed.
    """
    price_cols = ["sale_price", "regular_price"]
    latest = aggregate_per_key(
        usable_changes(feed), OFFER_KEY, latest_changes, tasks=tasks
    ).select(
        *OFFER_KEY,
        struct(*price_cols, "change_id", is_upsert().alias("keeps")).alias("_new"),
    )
    new = col("_new")
    values = {
        name: when(new.isNull(), col(name)).otherwise(new[name]) for name in price_cols
    }
    merged = offers.join(latest, OFFER_KEY, "full").filter(new.isNull() | new["keeps"])
    return merged.withColumns(values | {audit_col: new["change_id"]}).drop("_new")


def _save_merge(
    catalogue: Catalogue,
    destination: str | Database,
    table: str,
    merged: DataFrame,
    is_changed: Column,
    quarantined: DataFrame,
) -> DataFrame:
    """Save the table and its trailing audit column separately, and return them rejoined."""
    audit_col = merged.columns[-1]
    with cached(merged):
        changes = merged.filter(is_changed).select(*KEYS[table], audit_col)
        outputs = {
            table: merged.drop(audit_col),
            "changes": changes,
            "quarantine": quarantined,
        }
        saved = catalogue.save_change(
            destination, outputs, clean=catalogue.clean_tables | {table}
        )
    num_partitions = estimate_partition_count(saved[table], KEYS[table])
    return lookup_join(
        saved[table], saved["changes"], KEYS[table], "left", tasks=num_partitions
    )
