"""Canvas size queries: offer counts and prices per size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gessolake.functions.offers import is_deep_discount, is_marked_up
from gessolake.operators.ranking import (
    rows_at_max,
    histogram,
    lower_medians,
    top_k,
    top_with_ties,
    with_ranks,
)
from gessolake.operators.relations import distinct_ids, semi_join, union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise, materialise_if_large


def priciest_canvas(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the canvas size of the highest-priced raw offer, listing each tied size once."""
    catalogue = Catalogue.open(spark, dataset)
    top_offers = _top_priced_offers(catalogue).filter(col("sale_price").isNotNull())
    return semi_join(_size_labels(catalogue), top_offers, "size_id")


def top_priced_canvases(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the label (``canva``) and ``sale_price`` of every raw offer ranked first by price."""
    catalogue = Catalogue.open(spark, dataset)
    labelled_offers = lookup_join(
        _top_priced_offers(catalogue), _size_labels(catalogue), "size_id"
    )
    return labelled_offers.select(col("label").alias("canva"), "sale_price")


def priciest_canvas_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return ``top_priced_canvases`` with the study's column names, ``canva_size`` and ``price``."""
    return top_priced_canvases(spark, dataset).toDF("canva_size", "price")


def offers_per_canvas(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return every offered canvas size with its label and raw offer count."""
    catalogue = Catalogue.open(spark, dataset)
    return _size_labels(catalogue).join(_offer_counts(catalogue), "size_id")


def most_offered_sizes(
    spark: SparkSession, dataset: Dataset, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` size ids by raw offer count, breaking ties by smallest id."""
    return top_k(
        _offer_counts(Catalogue.open(spark, dataset)), "n_offers", k, ["size_id"]
    )


def rarest_canvas_sizes(
    spark: SparkSession, dataset: Dataset, *, k: int = 3
) -> DataFrame:
    """Return the sizes with the ``k`` lowest counts of catalogued works on offer, by dense rank."""
    catalogue = Catalogue.open(spark, dataset)
    offers = semi_join(
        catalogue.clean("product_size").select("work_id", "size_id"),
        catalogue.raw("artwork"),
        "work_id",
        profile=catalogue.raw("product_size"),
    )
    counts = offers.groupBy("size_id").agg(count("*").alias("no_of_paintings"))
    matched_counts = counts.join(
        distinct_ids(_size_labels(catalogue), "size_id"), "size_id"
    )
    rarest_sizes = top_with_ties(
        materialise(matched_counts), "no_of_paintings", k, "dense", lowest=True
    )
    return lookup_join(_size_labels(catalogue), rarest_sizes.drop("rnk"), "size_id")


def price_tiers_within_size(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return every raw offer with its ascending dense rank by price within its size, nulls first.

    ``n_tiers`` and ``size_max_price`` give the size's highest tier and price.
    """
    offers = Catalogue.open(spark, dataset).raw("product_size")
    return with_ranks(
        offers.select("work_id", "size_id", "sale_price"),
        "sale_price",
        ["size_id"],
        tier="dense_rank_asc",
        n_tiers="n_values",
        size_max_price="max_value",
    )


def size_price_summary(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Summarise clean offers per size id: mark-ups, deep discounts, min, median and max price."""
    price_counts = histogram(
        Catalogue.open(spark, dataset).clean("product_size"),
        "sale_price",
        ["size_id"],
        count_if(is_marked_up()).alias("n_marked_up"),
        count_if(is_deep_discount()).alias("n_deep_discount"),
    )
    medians = lower_medians(price_counts, "sale_price", ["size_id"])
    return (
        union_by_name([price_counts, medians])
        .groupBy("size_id")
        .agg(
            F.sum("n").alias("n_offers"),
            F.sum("n_marked_up").alias("n_marked_up"),
            F.sum("n_deep_discount").alias("n_deep_discount"),
            F.min("sale_price").alias("min_price"),
            F.max("median").alias("median_price"),
            F.max("sale_price").alias("max_price"),
        )
    )


def offer_price_outliers(
    spark: SparkSession, dataset: Dataset, *, factor: int = 10
) -> DataFrame:
    """Return raw offers priced more than ``factor`` times above or below their size's exact median.

    These are mostly placeholders and typos, which would distort a mean but not a median.
    """
    offers = (
        Catalogue.open(spark, dataset)
        .raw("product_size")
        .select("work_id", "size_id", "sale_price")
        .dropna(subset=["size_id", "sale_price"])
    )
    medians = lower_medians(
        histogram(offers, "sale_price", ["size_id"]), "sale_price", ["size_id"]
    )
    price = col("sale_price")
    median = col("median_price")
    outlier_side = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    offers_with_median = lookup_join(
        offers, materialise_if_large(medians.toDF("size_id", "median_price")), "size_id"
    )
    return offers_with_median.withColumn("side", outlier_side).filter(
        col("side").isNotNull()
    )


def _size_labels(catalogue: Catalogue) -> DataFrame:
    return catalogue.raw("canvas_size").select("size_id", "label")


def _top_priced_offers(catalogue: Catalogue) -> DataFrame:
    return rows_at_max(
        catalogue.raw("product_size").select("size_id", "sale_price"), "sale_price"
    )


def _offer_counts(catalogue: Catalogue) -> DataFrame:
    offers_with_size = catalogue.raw("product_size").filter(col("size_id").isNotNull())
    return offers_with_size.groupBy("size_id").agg(count("*").alias("n_offers"))
