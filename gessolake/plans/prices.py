"""Queries for the highest and lowest offer prices, and each offer's position in that range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, count, lit, struct

from gessolake.functions.columns import single_bit_mask
from gessolake.functions.offers import cost_flag
from gessolake.operators.ranking import (
    rows_at_min_max,
    rows_at_min_max_per_group,
    with_ranks,
)
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise, materialise_if_large

PRICED_OFFER = ["work_id", "size_id", "sale_price"]


def highest_prices(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the maximum sale price and maximum regular price across raw offers."""
    offers = Catalogue.open(spark, dataset).raw("product_size")
    return offers.agg(
        *[F.max(name).alias(name) for name in ("sale_price", "regular_price")]
    )


def top_priced_work_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return all raw offers for the work with the highest sale price, to check for an outlier.

    Ties are broken by the lowest work id.
    """
    offers = Catalogue.open(spark, dataset).raw("product_size")
    max_price = offers.agg(F.max("sale_price")).scalar()
    work_id = (
        offers.filter(col("sale_price") == max_price).agg(F.min("work_id")).scalar()
    )
    return offers.filter(col("work_id") == work_id)


def price_extremes_flagged(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the artist, museum and canvas of the highest- and lowest-priced clean offers.

    Null prices are ignored. An offer with no match in a dimension table, such as one for a work
    not on display, is dropped and is not replaced by the next-ranked offer.
    """
    return _extreme_offers(Catalogue.open(spark, dataset), null_is_lowest=False).select(
        "full_name",
        "sale_price",
        "painting_name",
        "museum_name",
        col("city").alias("museum_city"),
        col("label").alias("canvas_label"),
        cost_flag(col("is_highest")).alias("cost_flag"),
    )


def price_extremes_ranked(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Like ``price_extremes_flagged``, but treat null prices as the lowest."""
    return _extreme_offers(Catalogue.open(spark, dataset), null_is_lowest=True).select(
        col("painting_name").alias("painting"),
        "sale_price",
        col("full_name").alias("artist"),
        col("museum_name").alias("museum"),
        "city",
        col("label").alias("canvas"),
    )


def _extreme_offers(catalogue: Catalogue, null_is_lowest: bool) -> DataFrame:
    offers = _candidate_offers(catalogue, null_is_lowest).select(*PRICED_OFFER)
    offers = rows_at_min_max(offers, "sale_price", null_is_lowest=null_is_lowest)
    works = catalogue.clean_for("artwork", offers).select(
        "work_id", col("name").alias("painting_name"), "artist_id", "museum_id"
    )
    dimensions = {
        "size_id": catalogue.raw("canvas_size").select("size_id", "label"),
        "artist_id": catalogue.raw("artist").select("artist_id", "full_name"),
        "museum_id": catalogue.raw("museum").select(
            "museum_id", col("name").alias("museum_name"), "city"
        ),
    }
    enriched = work_offers = materialise_if_large(lookup_join(offers, works, "work_id"))
    for join_key, dimension in dimensions.items():
        enriched = lookup_join(enriched, dimension, join_key, profile=work_offers)
    return enriched


def _candidate_offers(catalogue: Catalogue, null_is_lowest: bool) -> DataFrame:
    """Return clean offers, deduplicating only works that could have the min or max price.

    If each of a work's offers hashes to a different bit by size id, the work has no duplicates and
    deduplication cannot change its price range. Works priced strictly inside the overall range of
    these duplicate-free works can therefore be pruned.
    """
    raw_offers = catalogue.raw("product_size")
    price = col("sale_price")
    if "product_size" in catalogue.clean_tables:
        return raw_offers
    work_stats = raw_offers.groupBy("work_id").agg(
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        bool_or(price.isNull() & lit(null_is_lowest)).alias("lowest_anyway"),
        (bit_count(bit_or(single_bit_mask(F.hash("size_id")))) == count("*")).alias(
            "is_certain"
        ),
    )
    work_stats = materialise(work_stats)
    bounds_expr = struct(F.min("low").alias("low"), F.max("high").alias("high"))
    bounds = work_stats.filter("is_certain").agg(bounds_expr).scalar()
    is_within_bounds = (col("low") > bounds["low"]) & (col("high") < bounds["high"])
    candidates = work_stats.filter(
        col("lowest_anyway") | ~is_within_bounds.eqNullSafe(True)
    )
    return catalogue.clean_for(
        "product_size", materialise(candidates.select("work_id"))
    )


def museum_price_extremes(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the highest- and lowest-priced clean offers for each museum."""
    catalogue = Catalogue.open(spark, dataset)
    offers = catalogue.clean("product_size").select(*PRICED_OFFER)
    displayed_works = catalogue.clean("artwork").select("work_id", "museum_id").dropna()
    joined = lookup_join(
        offers, displayed_works, "work_id", profile=catalogue.raw("product_size")
    )
    return rows_at_min_max_per_group(joined, ["museum_id"], "sale_price").select(
        "museum_id", *PRICED_OFFER, cost_flag(col("is_highest")).alias("cost_flag")
    )


def rank_all_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each raw offer with its price ranks, the total offer count and the price range.

    Null prices rank lowest.
    """
    return with_ranks(
        Catalogue.open(spark, dataset).raw("product_size"),
        "sale_price",
        rank_desc="rank_desc",
        rank_asc="rank_asc",
        dense_rank_desc="dense_rank_desc",
        n_offers="n_rows",
        min_price="min_value",
        max_price="max_value",
    )


def offers_in_price_range(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each raw offer with its difference from the minimum and maximum sale prices."""
    offers = Catalogue.open(spark, dataset).raw("product_size").select(*PRICED_OFFER)
    price = col("sale_price")
    bounds = offers.agg(
        struct(F.min(price).alias("low"), F.max(price).alias("high"))
    ).scalar()
    return offers.withColumns(
        {"above_lowest": price - bounds["low"], "below_highest": bounds["high"] - price}
    )


def offers_with_work_top_price(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each raw offer with its work's maximum sale price across all sizes.

    Offers with a null work id are treated as one group.
    """
    offers = Catalogue.open(spark, dataset).raw("product_size").select(*PRICED_OFFER)
    max_prices = offers.groupBy("work_id").agg(
        F.max("sale_price").alias("work_top_price")
    )
    return lookup_join(offers, max_prices, "work_id", nulls_match=True)
