"""Jobs that remove duplicate, orphaned and unwanted rows. Undeclared columns pass through.

Each job adds a snapshot of the whole dataset to ``target`` (see ``Catalogue.save_change``). Queries
can then read ``target`` as their dataset, and the next job can use it as both dataset and target.
Passing the same ``Database`` as both updates that database in place.
"""

import logging
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, trim, when

from gessolake.functions.columns import unique_column_name
from gessolake.functions.offers import is_marked_up
from gessolake.jobs.reports import count_report
from gessolake.operators.duplicates import number_duplicates
from gessolake.operators.relations import flag_matches
from gessolake.sources.catalogue import (
    CLEANED_TABLES,
    INVALID_HOURS_COPY,
    Catalogue,
    Dataset,
    Target,
)
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, KEYS, FOREIGN_KEYS
from gessolake.workspace import cached, materialise_if_large

log = logging.getLogger(__name__)

# Orphaned rows in these tables are unusable. A work with an unknown artist or museum is still valid.
DEPENDENT_TABLES = ["product_size", "work_subject", "image_link", "museum_hours"]


def clean_catalogue(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    standalone: bool = True,
) -> DataFrame:
    """Write a clean snapshot of all eight tables and report the rows removed from each.

    If ``standalone`` is false, tables that need no cleaning are not copied.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    root = catalogue.destination(target, "clean")
    dirty = [table for table in CLEANED_TABLES if table not in catalogue.clean_tables]
    cleaned = {
        table: catalogue.clean(table)
        for table in (CATALOGUE_SCHEMAS if standalone else dirty)
    }
    saved = catalogue.save_change(root, cleaned, clean=CLEANED_TABLES)
    dfs_to_count = {
        table: {
            "n_raw": catalogue.raw(table),
            "n_clean": saved.get(table, catalogue.raw(table)),
        }
        for table in CATALOGUE_SCHEMAS
    }
    return count_report(dfs_to_count).withColumn(
        "n_removed", col("n_raw") - col("n_clean")
    )


def dedupe_work(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Deduplicate artworks by work id, saving the first by name, artist, style and museum."""
    return _save_clean(spark, dataset, "artwork", target)


def dedupe_product_size(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Deduplicate offers by work and size, saving the cheapest (null prices sort first)."""
    return _save_clean(spark, dataset, "product_size", target)


def dedupe_subject(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Deduplicate tags by work and subject and save the result."""
    return _save_clean(spark, dataset, "work_subject", target)


def dedupe_image_link(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Deduplicate image links by work, saving the first by URL, and log the remaining count."""
    links_df = _save_clean(spark, dataset, "image_link", target)
    log.info("saved %d image links", links_df.count())
    return links_df


def _save_clean(
    spark: SparkSession, dataset: Dataset, table: str, target: Target
) -> DataFrame:
    catalogue = Catalogue.open(spark, dataset)
    root = catalogue.destination(target, table)
    clean_tables = catalogue.clean_tables | {table}
    return catalogue.save_change(
        root, {table: catalogue.clean(table)}, clean=clean_tables
    )[table]


def repair_hours(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Save the opening hours without the second row for each museum and day.

    Dropped rows are written to ``removed.parquet`` in the snapshot. No rows are dropped if the
    table is already marked clean.
    """
    catalogue = Catalogue.open(spark, dataset)
    table = "museum_hours"
    root = catalogue.destination(target, "hours")
    row_num_col = unique_column_name("copy_no", catalogue.raw(table).columns)
    numbered_df = materialise_if_large(
        number_duplicates(
            catalogue.raw(table), KEYS[table], name=row_num_col, total=None
        )
    )
    is_invalid = (col(row_num_col) == INVALID_HOURS_COPY) & lit(
        table not in catalogue.clean_tables
    )
    outputs = {
        table: numbered_df.filter(~is_invalid),
        "removed": numbered_df.filter(is_invalid),
    }
    outputs = {name: df.drop(row_num_col) for name, df in outputs.items()}
    return catalogue.save_change(root, outputs, clean=catalogue.clean_tables | {table})[
        table
    ]


def delete_rows(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    table: str,
    condition: Column | str,
) -> DataFrame:
    """Save ``table`` without the rows matching ``condition``, a Column or SQL expression.

    As with SQL ``DELETE``, rows where the condition evaluates to null are kept.
    """
    catalogue = Catalogue.open(spark, dataset)
    should_delete = expr(condition) if isinstance(condition, str) else condition
    remaining_df = catalogue.raw(table).filter(~should_delete.eqNullSafe(True))
    root = catalogue.destination(target, table)
    return catalogue.save_change(
        root, {table: remaining_df}, clean=catalogue.clean_tables
    )[table]


def delete_marked_up_offers(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Delete offers whose sale price exceeds their regular price and save the result."""
    return delete_rows(
        spark, dataset, target, table="product_size", condition=is_marked_up()
    )


def delete_blank_tags(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Delete tags whose subject is null, empty or only spaces and save the result."""
    is_blank = col("subject").isNull() | (trim("subject") == "")
    return delete_rows(spark, dataset, target, table="work_subject", condition=is_blank)


def purge_orphan_rows(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Quarantine offers, tags, images and hours that reference an unknown work, size or museum.

    Orphaned rows move to ``quarantine/<table>.parquet`` in the snapshot, with a trailing ``reason``
    column (``_reason`` on a name collision) listing every foreign key violation. The report counts
    the kept and quarantined rows of each table.
    """
    catalogue = Catalogue.open(spark, dataset)
    root = catalogue.destination(target, "purged")
    outputs = {}
    with ExitStack() as stack:
        for table in DEPENDENT_TABLES:
            reason_col = unique_column_name("reason", catalogue.raw(table).columns)
            df = stack.enter_context(
                cached(_with_foreign_key_violations(catalogue, table, reason_col))
            )
            outputs[table] = df.filter(col(reason_col) == "").drop(reason_col)
            outputs[f"quarantine/{table}"] = df.filter(col(reason_col) != "")
        saved = catalogue.save_change(root, outputs, clean=catalogue.clean_tables)
    return count_report(
        {
            table: {
                "n_kept": saved[table],
                "n_quarantined": saved[f"quarantine/{table}"],
            }
            for table in DEPENDENT_TABLES
        }
    )


def _with_foreign_key_violations(
    catalogue: Catalogue, table: str, reason_col: str
) -> DataFrame:
    df, violations = catalogue.raw(table), {}
    for foreign_key in FOREIGN_KEYS:
        if foreign_key.child == table:
            match_col = unique_column_name(f"found_{foreign_key.column}", df.columns)
            parent_df = catalogue.raw(foreign_key.parent)
            df = flag_matches(
                df,
                parent_df,
                foreign_key.column,
                match_col,
                stored=catalogue.raw(table),
            )
            violations[match_col] = when(
                ~col(match_col), f"unknown_{foreign_key.column}"
            )
    return df.withColumn(reason_col, concat_ws(", ", *violations.values())).drop(
        *violations
    )
