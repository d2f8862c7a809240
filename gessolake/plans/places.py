"""Queries on the cities and countries where museums are located.

Place names are case- and whitespace-sensitive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, grouping, lit, when

from gessolake.functions.columns import coalesce_zero
from gessolake.functions.text import has_digit, is_numeric, concat_sorted_distinct
from gessolake.operators.baskets import count_cooccurrences
from gessolake.operators.ranking import RankMethod, rows_at_rank, top_with_ties
from gessolake.operators.relations import semi_join, union_by_name, append_null_row
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import (
    count_per_museum_row,
    count_works_per_museum,
    works_in_countries,
)
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise_if_large

PLACE = ["country", "state", "city"]


def non_numeric_cities(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return museums whose city is non-numeric or null."""
    return _museum_cities(spark, dataset).filter(~is_numeric(col("city")))


def cities_with_digits(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return museums whose city is invalid because it contains a digit, e.g. a postal code."""
    return _museum_cities(spark, dataset).filter(has_digit(col("city")))


def cities_without_digits(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return museums whose city is non-null and contains no digits."""
    return _museum_cities(spark, dataset).filter(~has_digit(col("city")))


def city_spellings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count museums per distinct city value and flag numeric values."""
    return _count_museums(spark, dataset, "city").withColumn(
        "is_number", is_numeric(col("city"))
    )


def museum_places(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the distinct combinations of country, state and city."""
    return Catalogue.open(spark, dataset).raw("museum").select(*PLACE).distinct()


def museum_addresses(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each museum's one-line address, or null rather than a misleading partial address."""
    separator = lit(", ")
    address = concat("name", separator, "city", separator, "country")
    museums = Catalogue.open(spark, dataset).raw("museum")
    return museums.select("museum_id", address.alias("address"))


def cities_per_state(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the sorted list of cities with a museum for each country and state."""
    museums = Catalogue.open(spark, dataset).raw("museum")
    return museums.groupBy("country", "state").agg(
        concat_sorted_distinct("city").alias("cities")
    )


def city_shares(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return each city's museum count and its share of the country total."""
    city_counts = _count_museums(spark, dataset, "country", "city")
    country_counts = _count_museums(spark, dataset, "country").toDF(
        "country", "in_country"
    )
    joined = lookup_join(city_counts, materialise_if_large(country_counts), "country")
    return joined.withColumn("share", col("n_museums") / col("in_country")).drop(
        "in_country"
    )


def top_cities(spark: SparkSession, dataset: Dataset, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by museum count, including ties."""
    return top_with_ties(
        _count_museums(spark, dataset, "country", "city").dropna(), "n_museums", k
    )


def country_with_most_cities(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the countries with museums in the most cities, with city lists and museum counts.

    Cities that are null or contain a digit are excluded. City lists are built only for the
    top-ranked countries.
    """
    cities = _count_museums(spark, dataset, "country", "city").dropna()
    cities = materialise_if_large(cities.filter(~has_digit(col("city"))))
    top_countries = top_with_ties(cities.groupBy("country").count(), "count")
    return (
        semi_join(cities, top_countries, "country")
        .groupBy("country")
        .agg(
            concat_sorted_distinct("city").alias("cities"),
            F.sum("n_museums").alias("no_of_museums"),
        )
    )


def top_country_and_city(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return one row with the top country and city name by museum count, ties comma-separated."""
    catalogue = Catalogue.open(spark, dataset)

    def get_top_places(place_col: str) -> DataFrame:
        return top_with_ties(
            _count_museums(spark, catalogue, place_col).dropna(), "n_museums"
        )

    return union_by_name(map(get_top_places, ["country", "city"])).agg(
        concat_sorted_distinct("country").alias("countries"),
        concat_sorted_distinct("city").alias("cities"),
    )


def nth_country(
    spark: SparkSession, dataset: Dataset, *, n: int = 5, ties: RankMethod = "rank"
) -> DataFrame:
    """Return the countries at rank ``n`` by number of cleaned works on display.

    A tie at a higher rank can skip rank ``n`` and give an empty result; ``ties="dense"`` ranks
    without gaps.
    """
    catalogue = Catalogue.open(spark, dataset)
    counts = (
        count_per_museum_row(catalogue, count_works_per_museum(catalogue), "country")
        .groupBy("country")
        .agg(F.sum("no_of_paintings").alias("no_of_paintings"))
    )
    return rows_at_rank(counts, "no_of_paintings", n, ties)


def works_by_place(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Roll up counts of museums and their cleaned works by city, state, country and grand total.

    ``place_level`` distinguishes subtotal rows from rows with a null place.
    """
    catalogue = Catalogue.open(spark, dataset)
    museums = catalogue.one_per_key("museum").select("museum_id", *PLACE)
    museums_with_counts = museums.join(
        count_works_per_museum(catalogue, "n_works"), "museum_id", "left"
    )
    rollup_level = (
        when(grouping("country") == 1, "all")
        .when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        append_null_row(museums_with_counts)
        .rollup(*PLACE)
        .agg(
            rollup_level.alias("place_level"),
            count("museum_id").alias("n_museums"),
            coalesce_zero(F.sum("n_works")).alias("n_works"),
        )
        .filter((col("n_museums") > 0) | (col("place_level") == "all"))
        .select("place_level", *PLACE, "n_museums", "n_works")
    )


def countries_sharing_artists(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """For each pair of countries, count the artists displayed in both."""
    artist_countries = materialise_if_large(
        works_in_countries(Catalogue.open(spark, dataset)).distinct()
    )
    pair_counts = count_cooccurrences(artist_countries, "artist_id", "country").filter(
        col("a") < col("b")
    )
    return pair_counts.toDF("country_a", "country_b", "n_artists")


def _museum_cities(spark: SparkSession, dataset: Dataset) -> DataFrame:
    museums = Catalogue.open(spark, dataset).raw("museum")
    return museums.select(col("name").alias("museum_name"), "city")


def _count_museums(
    spark: SparkSession, dataset: Dataset, *group_cols: str
) -> DataFrame:
    museums = Catalogue.open(spark, dataset).raw("museum")
    return museums.groupBy(*group_cols).agg(count("*").alias("n_museums"))
