"""Artist queries: how many works each artist has and where they are displayed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, when

from gessolake.functions.columns import coalesce_zero
from gessolake.functions.text import concat_sorted_distinct
from gessolake.operators.ranking import (
    top_with_ties,
    top_with_ties_per_group,
    with_ranks,
)
from gessolake.operators.relations import distinct_ids, semi_join, anti_join
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import count_works, museum_countries, works_in_countries
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise_if_large


def top_artists(spark: SparkSession, dataset: Dataset, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` artists by number of clean works, including ties.

    Null and unmatched artist ids are ranked but omitted from the result, so it can have fewer
    than ``k`` rows.
    """
    catalogue = Catalogue.open(spark, dataset)
    counts = count_works(catalogue, "artist_id", name="no_of_paints")
    ranked_artists = lookup_join(
        catalogue.raw("artist"), top_with_ties(counts, "no_of_paints", k), "artist_id"
    )
    return ranked_artists.select("artist_id", "full_name", "no_of_paints")


def artist_ranking(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return every artist id with its number of clean works and its rank.

    Unattributed works are excluded, whereas ``top_artists`` ranks them as one additional artist.
    """
    counts = count_works(
        Catalogue.open(spark, dataset), "artist_id", name="n_works"
    ).dropna()
    return with_ranks(materialise_if_large(counts), "n_works", rnk="rank_desc")


def exhibited_artists(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return artists with at least one displayed work in the raw artwork table."""
    catalogue = Catalogue.open(spark, dataset)
    displayed_works = catalogue.raw("artwork").filter(col("museum_id").isNotNull())
    return semi_join(catalogue.raw("artist"), displayed_works, "artist_id")


def artists_without_works(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return artists with no records in the raw artwork table."""
    catalogue = Catalogue.open(spark, dataset)
    return anti_join(catalogue.raw("artist"), catalogue.raw("artwork"), "artist_id")


def multi_country_artists(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return artists displayed in multiple countries, sorted by descending country count.

    ``no_of_paintings`` holds the number of countries; a null country counts as one.
    """
    catalogue = Catalogue.open(spark, dataset)
    country_counts = (
        works_in_countries(catalogue)
        .distinct()
        .groupBy("artist_id")
        .agg(count("*").alias("no_of_paintings"))
        .filter(col("no_of_paintings") > 1)
    )
    artists = catalogue.raw("artist").select("artist_id", "full_name")
    return lookup_join(artists, country_counts, "artist_id").orderBy(
        desc("no_of_paintings"), "artist_id"
    )


def multi_country_names(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return artists displayed in multiple countries, grouped by name rather than id."""
    catalogue = Catalogue.open(spark, dataset)
    names = (
        catalogue.raw("artist")
        .select("artist_id", col("full_name").alias("artist"))
        .distinct()
    )
    artist_countries = works_in_countries(catalogue).distinct()
    return (
        lookup_join(
            names, artist_countries, "artist_id", profile=catalogue.raw("artist")
        )
        .select("artist", "country")
        .distinct()
        .groupBy("artist")
        .agg(count("*").alias("no_of_countries"))
        .filter(col("no_of_countries") > 1)
        .orderBy(desc("no_of_countries"), "artist")
    )


def rank_countries_per_artist(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Dense-rank each artist's countries by displayed works, with tier 1 for the most works."""
    displayed_works = works_in_countries(Catalogue.open(spark, dataset))
    counts = displayed_works.groupBy("artist_id", "country").agg(
        count("*").alias("n_works")
    )
    # Each artist now has at most one row per country, so a standard window is safe from skew.
    window = Window.partitionBy("artist_id").orderBy(desc("n_works"))
    return counts.withColumn("tier", dense_rank().over(window).cast("long"))


def top_artists_per_country(
    spark: SparkSession, dataset: Dataset, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` artist ids per country by displayed works, including ties."""
    displayed_works = works_in_countries(Catalogue.open(spark, dataset)).filter(
        col("country").isNotNull()
    )
    counts = displayed_works.groupBy("country", "artist_id").agg(
        count("*").alias("n_works")
    )
    return top_with_ties_per_group(counts, ["country"], "n_works", k)


def artist_reach(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Summarise each artist's works, undisplayed works, museums, countries and top sale price."""
    catalogue = Catalogue.open(spark, dataset)
    max_prices = (
        catalogue.clean("product_size")
        .groupBy("work_id")
        .agg(F.max("sale_price").alias("price"))
    )
    holdings = materialise_if_large(
        catalogue.clean("artwork")
        .select("work_id", "artist_id", "museum_id")
        .join(max_prices, "work_id", "left")
        .groupBy("artist_id", "museum_id")
        .agg(count("*").alias("n"), F.max("price").alias("price"))
    )
    totals = holdings.groupBy("artist_id").agg(
        F.sum("n").alias("n_works"),
        F.sum(when(col("museum_id").isNull(), col("n"))).alias("n_undisplayed"),
        count("museum_id").alias("n_museums"),
        F.max("price").alias("top_price"),
    )
    countries = (
        lookup_join(holdings, museum_countries(catalogue), "museum_id")
        .groupBy("artist_id")
        .agg(concat_sorted_distinct("country").alias("countries"))
    )
    count_cols = [
        coalesce_zero(name).alias(name)
        for name in ("n_works", "n_undisplayed", "n_museums")
    ]
    return (
        distinct_ids(catalogue.raw("artist"), "artist_id")
        .join(totals, "artist_id", "left")
        .join(countries, "artist_id", "left")
        .select("artist_id", *count_cols, "countries", "top_price")
    )
