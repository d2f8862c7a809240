"""Queries on painting styles. All counts are based on deduplicated works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from gessolake.operators.ranking import (
    top_and_bottom_k,
    rows_at_rank,
    top_k,
    top_with_ties,
)
from gessolake.operators.relations import semi_join
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import count_per_museum_row, count_works
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise, materialise_if_large


def works_per_style(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count works per style, including a group for null styles."""
    return count_works(Catalogue.open(spark, dataset), "style")


def style_holdings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count works per museum and style. A null museum id means the works are not on display."""
    return count_works(Catalogue.open(spark, dataset), "museum_id", "style")


def style_shares(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each style's share of works with a non-null style, and the total number of styles."""
    counts = materialise_if_large(works_per_style(spark, dataset).dropna())
    totals = counts.agg(
        struct(count("*").alias("styles"), F.sum("no_of_paintings").alias("works"))
    ).scalar()
    return counts.withColumns(
        {
            "n_styles": totals["styles"],
            "share": col("no_of_paintings") / totals["works"],
        }
    )


def style_popularity(spark: SparkSession, dataset: Dataset, *, k: int = 3) -> DataFrame:
    """Label the ``k`` most and the ``k`` least popular styles.

    Ties that cross the cutoff are included at the top but excluded at the bottom.
    """
    extremes = top_and_bottom_k(
        works_per_style(spark, dataset).dropna(), "no_of_paintings", k
    )
    remarks = when(col("in_head"), "Most Popular").otherwise("Least Popular")
    return extremes.select("style", remarks.alias("remarks"))


def runner_up_style(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the style or styles with the second-highest work count."""
    return rows_at_rank(
        works_per_style(spark, dataset).dropna(), "no_of_paintings", 2, "dense"
    )


def top_style_pair(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the museum-style pair with the most works, if its style is the most common overall.

    The result is empty if the top pair has a different style; see ``top_style_museum``.
    """
    catalogue = Catalogue.open(spark, dataset)
    holdings = materialise(
        style_holdings(spark, catalogue).filter(col("style").isNotNull())
    )
    top_style = top_k(_style_totals(holdings), "total", 1, tie_break=["style"]).select(
        "style"
    )
    top_pairs = top_with_ties(
        holdings.filter(col("museum_id").isNotNull()), "no_of_paintings"
    )
    matches = top_pairs.filter(col("style") == top_style.scalar())
    joined = lookup_join(
        catalogue.raw("museum").select("museum_id", "name"), matches, "museum_id"
    )
    return joined.select("name", "style", "no_of_paintings")


def top_style_museum(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the museum with the most works in the most common style, keeping ties for both.

    Null styles count as one group, so the result is empty if that group alone ranks first.
    """
    catalogue = Catalogue.open(spark, dataset)
    holdings = materialise(style_holdings(spark, catalogue))
    top_styles = top_with_ties(_style_totals(holdings), "total")
    candidates = count_per_museum_row(
        catalogue, semi_join(holdings, top_styles, "style"), "name"
    )
    return top_with_ties(candidates, "no_of_paintings").select(
        col("name").alias("museum_name"), "style", "no_of_paintings"
    )


def _style_totals(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("style").agg(F.sum("no_of_paintings").alias("total"))
