"""Partition the catalogue into one self-contained dataset per country."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from gessolake.functions.columns import unique_column_name
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.parts import (
    REMAINDER,
    write_partition_metadata,
    partition_key,
    write_partitioned,
)
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import Versions, save_table
from gessolake.workspace import materialise, materialise_if_large

# Maps each table to the upstream table that determines its partitions, and their join key.
# Tables within a stage are written concurrently, after their upstream tables.
SPLIT_STAGES = [
    {
        "museum": ("countries", "museum_id"),
        "museum_hours": ("countries", "museum_id"),
        "artwork": ("countries", "museum_id"),
    },
    {
        "product_size": ("artwork", "work_id"),
        "work_subject": ("artwork", "work_id"),
        "image_link": ("artwork", "work_id"),
        "artist": ("artwork", "artist_id"),
    },
    {"canvas_size": ("product_size", "size_id")},
]


def split_catalogue_by_country(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Save one dataset per country and return the row counts of its eight tables.

    Each museum id is assigned the minimum country among its rows. Hours and clean works inherit
    their museum's partition; offers, tags and images inherit their work's. Unassigned rows go to
    the remainder partition, whose country is null. Artists and sizes are copied to every partition
    that references them, or to the remainder if none does, so no foreign key crosses partitions.

    ``open_partition(spark, target, country)`` opens a partition as a dataset, and
    ``countries.parquet`` lists the partition names. Each run replaces all partitions atomically, so
    readers see no changes from an interrupted run.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    partition_col = unique_column_name(
        "part",
        [name for table in CATALOGUE_SCHEMAS for name in catalogue.raw(table).columns],
    )
    museum_countries = (
        catalogue.raw("museum")
        .select("museum_id", "country")
        .dropna()
        .groupBy("museum_id")
    )
    museum_countries = museum_countries.agg(F.min("country").alias("country"))
    saved = {
        "countries": materialise(
            museum_countries.withColumn(partition_col, partition_key(col("country")))
        )
    }

    def write_table(
        output_dir: str, table: str, upstream_table: str, join_key: str
    ) -> DataFrame:
        df = catalogue.clean(table) if table == "artwork" else catalogue.raw(table)
        partition_lookup = (
            saved[upstream_table].select(join_key, partition_col).dropna()
        )
        if table in ("artist", "canvas_size"):
            partition_lookup = materialise_if_large(partition_lookup.distinct())
        else:
            partition_lookup = partition_lookup.filter(col(partition_col) != REMAINDER)
        assigned = lookup_join(
            df, partition_lookup, join_key, "left", profile=catalogue.raw(table)
        )
        assigned = assigned.withColumn(
            partition_col, coalesce(partition_col, lit(REMAINDER))
        )
        return write_partitioned(assigned, partition_col, output_dir, table)

    with Versions(
        spark, catalogue.output_folder(target, "countries")
    ).adding() as output_dir:
        for stage in SPLIT_STAGES:
            writes = [
                partial(write_table, output_dir, table, *rule)
                for table, rule in stage.items()
            ]
            saved |= zip(stage, run_concurrently(spark, writes), strict=True)
        countries = saved.pop("countries").select(partition_col, "country").distinct()
        countries = save_table(countries, f"{output_dir}/countries.parquet")
        write_partition_metadata(
            output_dir, partition_col, saved, catalogue.clean_tables | {"artwork"}
        )

    tagged_rows = union_by_name(
        df.select(partition_col, lit(table).alias("of")) for table, df in saved.items()
    )
    counts = tagged_rows.groupBy(partition_col).agg(
        *[count_if(col("of") == t).alias(t) for t in CATALOGUE_SCHEMAS]
    )
    country_counts = lookup_join(counts, countries, partition_col, "left")
    return country_counts.unpivot(
        "country", list(CATALOGUE_SCHEMAS), "table_name", "n_rows"
    )
