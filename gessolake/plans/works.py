"""Queries on individual paintings and their images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_get, bit_or, col, count, count_distinct, lit

from gessolake.functions.text import is_non_empty
from gessolake.operators.relations import null_aware_anti_join, union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset


def undisplayed_works(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the title of each raw artwork record with a null museum id."""
    works = Catalogue.open(spark, dataset).raw("artwork")
    return works.filter(col("museum_id").isNull()).select(
        col("name").alias("paintings")
    )


def displayed_without_style(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return raw artwork records that have a museum id but a null style."""
    works = Catalogue.open(spark, dataset).raw("artwork")
    return works.filter(col("museum_id").isNotNull() & col("style").isNull())


def works_by_unknown_artists(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return raw works whose artist is ``NOT IN`` the artist table; empty if it has a null id."""
    catalogue = Catalogue.open(spark, dataset)
    return null_aware_anti_join(
        catalogue.raw("artwork"), catalogue.raw("artist"), "artist_id"
    )


def incomplete_works(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return works missing an image, a subject or a priced offer, with a presence flag for each.

    Each table sets one bit in a per-work bitmask, so a single aggregation replaces three joins.
    """
    catalogue = Catalogue.open(spark, dataset)
    flag_sources = {
        "is_work": catalogue.raw("artwork"),
        "has_image": catalogue.raw("image_link").filter(is_non_empty(col("url"))),
        "has_subject": catalogue.raw("work_subject").filter(
            is_non_empty(col("subject"))
        ),
        "has_price": catalogue.raw("product_size").filter(
            col("sale_price").isNotNull()
        ),
    }
    bits = union_by_name(
        df.select("work_id", lit(1 << bit_index).alias("bit"))
        for bit_index, df in enumerate(flag_sources.values())
    )
    flags = [
        (bit_get(bit_or("bit"), lit(bit_index)) == 1).alias(name)
        for bit_index, name in enumerate(flag_sources)
    ]
    is_complete = col("has_image") & col("has_subject") & col("has_price")
    work_flags = bits.filter(col("work_id").isNotNull()).groupBy("work_id").agg(*flags)
    return work_flags.filter(col("is_work") & ~is_complete).drop("is_work")


def wall_labels(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the title, artist and venue of each clean work with a matching artist and museum."""
    catalogue = Catalogue.open(spark, dataset)
    raw_works = catalogue.raw("artwork")
    works = catalogue.clean("artwork").select(
        "work_id", col("name").alias("title"), "artist_id", "museum_id"
    )
    museums = catalogue.one_per_key("museum").select(
        "museum_id", col("name").alias("museum_name"), "city"
    )
    artists = catalogue.one_per_key("artist").select("artist_id", "full_name")
    displayed_works = lookup_join(works, museums, "museum_id", profile=raw_works)
    return lookup_join(displayed_works, artists, "artist_id", profile=raw_works).select(
        "work_id", "title", "full_name", "museum_name", "city"
    )


def image_link_count(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count image links after deduplication."""
    return (
        Catalogue.open(spark, dataset)
        .clean("image_link")
        .agg(count("*").alias("n_rows"))
    )


def shared_images(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return image URLs used by more than one work, such as placeholder images."""
    links = (
        Catalogue.open(spark, dataset)
        .raw("image_link")
        .filter(is_non_empty(col("url")))
    )
    works_per_url = links.groupBy("url").agg(count_distinct("work_id").alias("n_works"))
    return works_per_url.filter(col("n_works") > 1)
