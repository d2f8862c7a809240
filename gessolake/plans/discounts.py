"""Queries comparing sale prices with regular prices. All read raw offers, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from gessolake.functions.offers import is_deep_discount, is_marked_up
from gessolake.sources.catalogue import Catalogue, Dataset


def marked_up_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return offers whose sale price exceeds their regular price."""
    return _read_offers(spark, dataset).filter(is_marked_up())


def marked_up_count(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count marked-up offers with a non-null ``work_id``, and the distinct works among them."""
    return marked_up_offers(spark, dataset).agg(
        count("work_id").alias("no_of_paintings"),
        count_distinct("work_id").alias("no_of_distinct_works"),
    )


def deep_discounts(
    spark: SparkSession, dataset: Dataset, *, ratio: float = 0.5
) -> DataFrame:
    """Return offers whose sale price is strictly below ``ratio`` times their regular price."""
    return _read_offers(spark, dataset).filter(is_deep_discount(ratio))


def implausible_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return offers whose sale price is implausible.

    That is, over twice the regular price, or null or non-positive with a positive regular price.
    """
    sale_price = col("sale_price")
    regular_price = col("regular_price")
    is_unpriced = sale_price.isNull() | (sale_price <= 0)
    return _read_offers(spark, dataset).filter(
        (sale_price > regular_price * 2) | ((regular_price > 0) & is_unpriced)
    )


def offer_savings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return every offer with its saving on the regular price, negative for a mark-up."""
    saving = col("regular_price") - col("sale_price")
    return _read_offers(spark, dataset).withColumn("saving", saving)


def discount_rates(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each offer's discount percentage, or null if the regular price is null or zero."""
    saving = (col("regular_price") - col("sale_price")).cast("double")
    percent_off = try_divide(saving * 100, col("regular_price").cast("double"))
    return _read_offers(spark, dataset).select(
        "work_id", "size_id", percent_off.alias("percent_off")
    )


def offers_per_price_band(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count offers per size and band: marked up, full price, discount, deep discount, unpriced."""
    sale_price = col("sale_price")
    regular_price = col("regular_price")
    band = (
        when(is_marked_up(), "marked_up")
        .when(sale_price == regular_price, "full_price")
        .when(is_deep_discount(), "deep_discount")
        .when(sale_price < regular_price, "discount")
        .otherwise("unpriced")
    )
    offers = _read_offers(spark, dataset)
    return offers.groupBy("size_id", band.alias("band")).agg(
        count("*").alias("n_offers")
    )


def _read_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    return Catalogue.open(spark, dataset).raw("product_size")
