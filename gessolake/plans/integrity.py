"""Key uniqueness and referential integrity checks for the raw tables, to run before cleaning."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gessolake.functions.columns import coalesce_zero, sort_key
from gessolake.operators.duplicates import number_duplicates
from gessolake.operators.relations import null_aware_anti_join, union_by_name
from gessolake.operators.skew import aggregate_per_key
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import (
    CATALOGUE_SCHEMAS,
    KEYS,
    FOREIGN_KEYS,
    OFFER_KEY,
    ForeignKey,
)

ABSENCE_CHECKS = {
    "museum_without_work": ForeignKey("museum", "museum_id", "artwork"),
    "artist_without_work": ForeignKey("artist", "artist_id", "artwork"),
    "size_without_offer": ForeignKey("canvas_size", "size_id", "product_size"),
    "work_without_image": ForeignKey("artwork", "work_id", "image_link"),
    "unknown_artist": ForeignKey("artwork", "artist_id", "artist"),
    "unknown_museum": ForeignKey("artwork", "museum_id", "museum"),
}


def duplicate_key_report(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Report duplicate key counts per table, including how many keys have conflicting rows.

    Rows conflict if and only if a column has multiple values or a mix of nulls and non-nulls.
    This takes one aggregation per table, with no need to deduplicate first.
    """
    catalogue = Catalogue.open(spark, dataset).check()

    def build_report(table: str) -> DataFrame:
        df = catalogue.raw(table)
        row_count = col("copies")
        non_key_cols = [
            sort_key(field) for field in df.schema if field.name not in KEYS[table]
        ]
        conflict_flags = [
            (F.min(c) != F.max(c)) | count(c).between(1, count("*") - 1)
            for c in non_key_cols
        ]
        aggs = count("*").alias("copies"), reduce(
            or_, conflict_flags, lit(False)
        ).alias("conflicts")
        key_stats = aggregate_per_key(
            df, KEYS[table], lambda subset: subset.groupBy(*KEYS[table]).agg(*aggs)
        )
        return key_stats.select(
            lit(table).alias("table_name"),
            count("*").alias("n_keys"),
            count_if(row_count > 1).alias("n_repeated_keys"),
            count_if("conflicts").alias("n_conflicting_keys"),
            coalesce_zero(F.sum(row_count - 1)).alias("n_surplus_rows"),
            coalesce_zero(F.max(row_count)).alias("max_copies"),
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(build_report, table) for table in CATALOGUE_SCHEMAS]
        )
    )


def number_repeated_offers(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return duplicate offers with row numbers within each offer key. Cleaning keeps row 1."""
    offers = Catalogue.open(spark, dataset).raw("product_size")
    return number_duplicates(offers, OFFER_KEY).filter(col("n_copies") > 1)


def reference_audit(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count null ids, orphan ids and unreferenced parent ids for each foreign key.

    Child and parent ids are unioned and counted in one aggregation to avoid join skew on hot keys.
    """
    catalogue = Catalogue.open(spark, dataset).check()

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key, ref_count = col(fk.column), col("uses")
        key_stats = (
            catalogue.raw(fk.child)
            .select(key, lit(1).alias("uses"))
            .union(catalogue.raw(fk.parent).select(key, lit(0)).dropna())
            .groupBy(key)
            .agg(
                F.sum(ref_count).alias("uses"),
                (F.min(ref_count) == 0).alias("is_known"),
            )
        )
        is_orphan = key.isNotNull() & ~col("is_known")
        return key_stats.select(
            lit(fk.child).alias("child_table"),
            lit(fk.column).alias("child_column"),
            coalesce_zero(F.sum(ref_count)).alias("n_rows"),
            coalesce_zero(F.sum(when(key.isNull(), ref_count))).alias("n_null"),
            coalesce_zero(F.sum(when(is_orphan, ref_count))).alias("n_orphan_rows"),
            count_if(is_orphan).alias("n_orphan_ids"),
            count_if(ref_count == 0).alias("n_unused_ids"),
        )

    return union_by_name(map(audit_foreign_key, FOREIGN_KEYS))


def unreferenced_null_aware(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the ids missing from a related table, with the row count for each id.

    Follows SQL ``NOT IN`` semantics: one null id in the related table empties that check's result.
    """
    catalogue = Catalogue.open(spark, dataset)

    def find_missing_ids(check_name: str, fk: ForeignKey) -> DataFrame:
        ids = catalogue.raw(fk.child).select(fk.column)
        counts = ids.groupBy(fk.column).agg(count("*").alias("n_rows"))
        return null_aware_anti_join(
            counts, catalogue.raw(fk.parent), fk.column, profile=ids
        ).select(
            lit(check_name).alias("check_name"),
            col(fk.column).alias("missing_id"),
            "n_rows",
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(find_missing_ids, *check) for check in ABSENCE_CHECKS.items()],
        )
    )
