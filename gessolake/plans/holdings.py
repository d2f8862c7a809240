"""Intermediate DataFrames on museum holdings, shared by several query modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gessolake.operators.skew import lookup_join
from gessolake.sources.catalogue import Catalogue
from gessolake.workspace import materialise


def count_works(
    catalogue: Catalogue, *keys: str, name: str = "no_of_paintings"
) -> DataFrame:
    """Count cleaned works grouped by ``keys``, including groups with null keys."""
    return catalogue.clean("artwork").groupBy(*keys).agg(count("*").alias(name))


def count_works_per_museum(
    catalogue: Catalogue, name: str = "no_of_paintings"
) -> DataFrame:
    """Count cleaned works per non-null museum id, including ids missing from the museum table."""
    return count_works(catalogue, "museum_id", name=name).filter(
        col("museum_id").isNotNull()
    )


def museum_countries(catalogue: Catalogue) -> DataFrame:
    """Return the distinct countries for each id in the museum table, including nulls."""
    return catalogue.raw("museum").select("museum_id", "country").distinct()


def works_in_countries(catalogue: Catalogue) -> DataFrame:
    """Return one (``artist_id``, ``country``) row per cleaned, attributed work and its country."""
    works = catalogue.clean("artwork").select("artist_id", "museum_id").dropna()
    joined = lookup_join(
        works,
        museum_countries(catalogue),
        "museum_id",
        profile=catalogue.raw("artwork"),
    )
    return joined.select("artist_id", "country")


def count_per_museum_row(
    catalogue: Catalogue, counts: DataFrame, museum_column: str
) -> DataFrame:
    """Add a museum column to per-museum counts, equivalent to joining before aggregating.

    Duplicate museum rows would fan out that join, so counts are multiplied by the number of rows.
    """
    museums = catalogue.raw("museum")
    row_counts = museums.groupBy("museum_id", museum_column).agg(
        count("*").alias("copies")
    )
    joined = lookup_join(row_counts, counts, "museum_id", profile=museums)
    return joined.withColumn("no_of_paintings", col("no_of_paintings") * col("copies"))


def museum_artist_pairs(catalogue: Catalogue) -> DataFrame:
    """Materialise the distinct non-null (``museum_id``, ``artist_id``) pairs in the raw works."""
    return materialise(
        catalogue.raw("artwork").select("museum_id", "artist_id").dropna().distinct()
    )


def enrich_works(works: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``n_offers``, ``top_price``, ``n_subjects`` and ``url`` from the cleaned tables."""
    offers_by_work = catalogue.clean("product_size").groupBy("work_id")
    subjects_by_work = catalogue.clean("work_subject").groupBy("work_id")
    for details in (
        offers_by_work.agg(
            count("*").alias("n_offers"), F.max("sale_price").alias("top_price")
        ),
        subjects_by_work.agg(count("*").alias("n_subjects")),
        catalogue.clean("image_link").select("work_id", "url"),
    ):
        works = works.join(details, "work_id", "left")
    return works.fillna(0, ["n_offers", "n_subjects"])
