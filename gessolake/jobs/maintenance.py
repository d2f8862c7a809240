"""End-to-end maintenance pipeline for a dataset: load, clean, merge, delete and purge."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gessolake.functions.columns import coalesce_zero
from gessolake.jobs import cleaning, loading, merging
from gessolake.operators.relations import union_by_name
from gessolake.plans import artists, discounts, subjects
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise

STEPS = {
    "load": loading.append_delivery,
    "clean": partial(cleaning.clean_catalogue, standalone=False),
    "upsert": merging.upsert_imported_works,
    "merge": merging.merge_offer_changes,
    "delete": cleaning.delete_marked_up_offers,
    "purge": cleaning.purge_orphan_rows,
}
COUNT_METRICS = {
    "n_works": "artwork",
    "n_offers": "product_size",
    "n_tags": "work_subject",
    "n_images": "image_link",
    "n_hours": "museum_hours",
}
SUM_METRICS = {
    "n_marked_up": (discounts.marked_up_count, "no_of_paintings"),
    "top_subjects_total": (subjects.top_subjects, "no_of_paintings"),
    "top_artists_total": (artists.top_artists, "no_of_paints"),
}


def maintain_catalogue(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Apply the delivery and change feed to a stored dataset and report metrics after each step.

    Each step adds a snapshot to ``target`` for the next to read, so the purge sees imported works
    and marked-up offers from the feed are deleted. The report contains row counts and the totals of
    three queries, to show which step changed them.
    """
    snapshots = {"raw": Catalogue.open(spark, dataset).check()}
    root = snapshots["raw"].output_folder(target, "maintained")
    current = snapshots["raw"]
    for name, step in STEPS.items():
        step(spark, current, root)
        current = snapshots[name] = Catalogue.open(spark, root)

    reports = run_concurrently(
        spark, [partial(_describe, tables) for tables in snapshots.values()]
    )
    return union_by_name(
        report_df.select(lit(step_no).alias("step_no"), lit(name).alias("step"), "*")
        for step_no, (name, report_df) in enumerate(
            zip(snapshots, reports, strict=True)
        )
    )


def _describe(tables: Catalogue) -> DataFrame:
    metric_dfs = [
        tables.raw(table).select(lit(1).alias(name))
        for name, table in COUNT_METRICS.items()
    ]
    metric_dfs += [
        query(tables.spark, tables).select(col(column).alias(name))
        for name, (query, column) in SUM_METRICS.items()
    ]
    totals_df = union_by_name(metric_dfs).agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in COUNT_METRICS | SUM_METRICS
        ]
    )
    return materialise(totals_df)
