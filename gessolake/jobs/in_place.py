"""In-place updates, as on a database server: load tables, delete rows and query between steps.

Every job in ``cleaning``, ``merging`` and ``consolidation`` runs in place when the same
``Database`` is both its dataset and its target. This module creates such a database and applies a
sequence of changes to it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gessolake.jobs import cleaning
from gessolake.jobs.reports import count_report
from gessolake.operators.ranking import top_with_ties
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.plans.discounts import marked_up_count
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.database import Database
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.workspace import materialise

Change = Callable[[SparkSession, Database, Database], DataFrame]

DELETIONS: dict[str, Change] = {
    "dedupe_work": cleaning.dedupe_work,
    "dedupe_product_size": cleaning.dedupe_product_size,
    "dedupe_subject": cleaning.dedupe_subject,
    "dedupe_image_link": cleaning.dedupe_image_link,
    "repair_hours": cleaning.repair_hours,
    "delete_marked_up_offers": cleaning.delete_marked_up_offers,
}


def change_database_in_place(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    database: str = "working_catalogue",
) -> DataFrame:
    """Load the raw tables into a database, apply each deletion and report metrics per step.

    Data files are written under ``target``. See ``DELETIONS`` for the steps and ``apply_changes``
    for the report format.
    """
    catalogue = Catalogue.open(spark, dataset)
    working_db = store_tables(
        catalogue, database, catalogue.output_folder(target, "database")
    )
    return apply_changes(working_db, DELETIONS)


def store_tables(catalogue: Catalogue, name: str, location: str) -> Database:
    """Write all eight tables to a database unchanged, overwriting any that already exist."""
    raw_dfs = {table: catalogue.raw(table) for table in CATALOGUE_SCHEMAS}
    unbucketed_db = Database(catalogue.spark, name, buckets={}).create(location)
    catalogue.save_change(unbucketed_db, raw_dfs, clean=catalogue.clean_tables)
    return Database(catalogue.spark, name).create(location)


def apply_changes(database: Database, changes: Mapping[str, Change]) -> DataFrame:
    """Apply changes in place, reporting ``compute_health_metrics`` at the start and after each.

    The baseline has ``step_no`` 0 and ``step`` ``raw``. If a change is interrupted, earlier changes
    remain committed.
    """
    reports = {"raw": compute_health_metrics(database)}
    for name, change in changes.items():
        change(database.spark, database, database)
        reports[name] = compute_health_metrics(database)
    return union_by_name(
        report_df.select(lit(step_no).alias("step_no"), lit(name).alias("step"), "*")
        for step_no, (name, report_df) in enumerate(reports.items())
    )


def compute_health_metrics(database: Database, k: int = 10) -> DataFrame:
    """Materialise metrics (``question``, ``item``, ``n``) for the tables without cleaning them.

    ``rows`` counts the rows in each table, and ``marked_up`` counts offers above their regular
    price. ``subjects`` lists the top ``k`` subjects, including ties, by row count in the join of
    artworks and tags. Duplicates cause join fan-out, so it shows how much they still inflate results.
    """
    catalogue = Catalogue(database.spark, database.read).check()
    tags_df = catalogue.raw("work_subject").select("work_id", "subject")
    work_counts_df = (
        catalogue.raw("artwork").groupBy("work_id").agg(count("*").alias("n"))
    )
    by_subject = lookup_join(tags_df, work_counts_df, "work_id").groupBy(
        col("subject").alias("item")
    )
    metrics = {
        "rows": count_report(
            {table: {"n": catalogue.raw(table)} for table in CATALOGUE_SCHEMAS},
            key="item",
        ),
        "marked_up": marked_up_count(database.spark, catalogue)
        .select("no_of_paintings")
        .toDF("n"),
        "subjects": top_with_ties(
            materialise(by_subject.agg(F.sum("n").alias("n"))), "n", k
        ),
    }
    report_df = union_by_name(
        df.withColumn("question", lit(name)) for name, df in metrics.items()
    )
    return materialise(report_df.select("question", "item", "n"))
