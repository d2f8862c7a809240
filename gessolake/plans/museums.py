"""Queries on museums and their collection sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct, when

from gessolake.functions.clock import count_weekdays
from gessolake.functions.columns import coalesce_zero
from gessolake.operators.ranking import top_k, top_with_ties, with_ranks
from gessolake.operators.relations import null_aware_anti_join, distinct_ids, anti_join
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import (
    count_works,
    museum_countries,
    count_works_per_museum,
)
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise_if_large


def empty_museums(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return museums not referenced by any raw artwork record."""
    catalogue = Catalogue.open(spark, dataset)
    return anti_join(catalogue.raw("museum"), catalogue.raw("artwork"), "museum_id")


def empty_museums_null_aware(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return ``empty_museums`` with ``NOT IN`` semantics: no rows if any work lacks a museum id."""
    catalogue = Catalogue.open(spark, dataset)
    return null_aware_anti_join(
        catalogue.raw("museum"), catalogue.raw("artwork"), "museum_id"
    )


def museum_directory(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return one row per non-null museum id, so duplicates do not fan out joins."""
    return Catalogue.open(spark, dataset).one_per_key("museum")


def top_museums(spark: SparkSession, dataset: Dataset, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` museums by cleaned work count, breaking ties by lowest id.

    An id missing from the museum table counts towards ``k`` but produces no row.
    """
    catalogue = Catalogue.open(spark, dataset)
    top_counts = top_k(
        count_works_per_museum(catalogue), "no_of_paintings", k, tie_break=["museum_id"]
    )
    return lookup_join(
        catalogue.raw("museum").select("museum_id", "name"), top_counts, "museum_id"
    )


def top_museums_dense(
    spark: SparkSession, dataset: Dataset, *, k: int = 5
) -> DataFrame:
    """Return museums in the top ``k`` dense ranks by cleaned work count."""
    catalogue = Catalogue.open(spark, dataset)
    top_counts = top_with_ties(
        count_works_per_museum(catalogue), "no_of_paintings", k, "dense"
    )
    return lookup_join(
        catalogue.raw("museum").select("museum_id", "name"), top_counts, "museum_id"
    )


def museum_size_tiers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each museum id with its cleaned work count and tier (dense rank, 1 is largest)."""
    work_counts = count_works_per_museum(Catalogue.open(spark, dataset), "n_works")
    return with_ranks(
        materialise_if_large(work_counts), "n_works", tier="dense_rank_desc"
    )


def museums_above_national_average(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return museums with more cleaned works than their country's average for non-empty museums."""
    catalogue = Catalogue.open(spark, dataset)
    work_counts = materialise_if_large(
        museum_countries(catalogue).join(
            count_works_per_museum(catalogue, "n_works"), "museum_id"
        )
    )
    averages = work_counts.groupBy("country").agg(
        avg("n_works").alias("national_average")
    )
    joined = lookup_join(work_counts, materialise_if_large(averages), "country")
    return joined.filter(col("n_works") > col("national_average"))


def museum_scorecard(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each museum's work, artist and style counts, top style, days open and size rank."""
    catalogue = Catalogue.open(spark, dataset)
    work_counts = count_works(catalogue, "museum_id", "artist_id", "style", name="n")
    work_counts = materialise_if_large(work_counts.filter(col("museum_id").isNotNull()))
    artist_counts = work_counts.groupBy("museum_id").agg(
        count_distinct("artist_id").alias("n_artists")
    )
    style_sort_key = when(col("style").isNotNull(), struct(-col("n"), "style"))
    style_stats = (
        work_counts.groupBy("museum_id", "style")
        .agg(F.sum("n").alias("n"))
        .groupBy("museum_id")
        .agg(
            F.sum("n").alias("n_works"),
            count("style").alias("n_styles"),
            F.min(style_sort_key)["style"].alias("top_style"),
        )
    )
    hours = catalogue.raw("museum_hours")
    day_counts = hours.groupBy("museum_id").agg(
        count_weekdays(col("day")).alias("days_open")
    )
    count_cols = [
        coalesce_zero(name).alias(name) for name in ("n_works", "n_artists", "n_styles")
    ]
    scorecards = (
        distinct_ids(catalogue.raw("museum"), "museum_id")
        .join(artist_counts, "museum_id", "left")
        .join(style_stats, "museum_id", "left")
        .join(day_counts, "museum_id", "left")
        .select(
            "museum_id",
            *count_cols,
            "top_style",
            coalesce_zero("days_open").alias("days_open")
        )
    )
    return with_ranks(materialise_if_large(scorecards), "n_works", rnk="rank_desc")
