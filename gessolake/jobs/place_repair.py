"""Clean up museum city and country values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    when,
)

from gessolake.functions.columns import unique_column_name
from gessolake.functions.text import has_digit, is_non_empty
from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue, Dataset, Target
from gessolake.workspace import materialise


def repair_museum_places(
    spark: SparkSession, dataset: Dataset, target: Target = None
) -> DataFrame:
    """Strip postal codes from museum cities, fill in missing countries and save the table.

    A country is filled only if all non-null countries for the cleaned city agree. The saved table
    keeps its original columns, and the repair is idempotent. Changed rows are written to
    ``repaired_places.parquet`` in the snapshot for review. Returns every museum row with its
    ``city_code`` and a ``country_filled`` flag.
    """
    catalogue = Catalogue.open(spark, dataset)
    destination = catalogue.destination(target, "places")
    museums = catalogue.raw("museum")
    city_col, code_col, inferred_col = (
        unique_column_name(name, museums.columns) for name in ("town", "code", "usual")
    )
    parsed = museums.withColumns(
        dict(zip((city_col, code_col), split_city(col("city")), strict=True))
    )
    city_countries = (
        parsed.filter(is_non_empty(col(city_col)))
        .groupBy(city_col)
        .agg(
            when(F.min("country") == F.max("country"), F.min("country")).alias(
                inferred_col
            )
        )
    )
    enriched = lookup_join(
        parsed, materialise(city_countries.dropna()), city_col, "left"
    )

    country = coalesce("country", inferred_col)
    city_code = col(code_col).alias("city_code")
    is_country_filled = isnull("country") & isnotnull(inferred_col)
    repaired = enriched.withColumns({"city": col(city_col), "country": country})
    changes = enriched.filter(isnotnull(code_col) | is_country_filled).select(
        "museum_id",
        "name",
        "state",
        col("city").alias("old_city"),
        col(city_col).alias("new_city"),
        col("country").alias("old_country"),
        country.alias("new_country"),
        city_code,
    )
    outputs = {
        "museum": repaired.drop(city_col, code_col, inferred_col),
        "repaired_places": changes,
    }
    catalogue.save_change(destination, outputs, clean=catalogue.clean_tables)
    return enriched.select(
        "museum_id",
        "name",
        col(city_col).alias("city"),
        "state",
        country.alias("country"),
        city_code,
        is_country_filled.alias("country_filled"),
    )


def split_city(city: Column) -> tuple[Column, Column]:
    """Split a city into its name (words without digits) and postal code (words with digits).

    ``75 North Quay`` gives ``North Quay`` and ``75``. A missing name or code is null, and a city
    without digits is returned unchanged.
    """
    words = array_remove(split(city, " "), "")
    name = array_join(F.filter(words, lambda word: ~has_digit(word)), " ")
    code = array_join(F.filter(words, has_digit), " ")
    has_code = has_digit(city)
    return when(has_code, nullif(name, lit(""))).otherwise(city), when(has_code, code)
