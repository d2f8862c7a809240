"""Merging of duplicate records that refer to the same painting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from gessolake.functions.columns import coalesce_zero, unique_column_name
from gessolake.operators.duplicates import dedupe
from gessolake.operators.graph import label_connected_components
from gessolake.operators.relations import distinct_ids, anti_join
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import enrich_works
from gessolake.plans.matching import duplicate_work_clusters
from gessolake.sources.catalogue import DEDUPED_TABLES, Catalogue, Dataset, Target
from gessolake.sources.schemas import KEYS
from gessolake.workspace import materialise

WORK_CHILD_TABLES = ["product_size", "work_subject", "image_link"]

# Maximum number of invalid ids to list in an error message.
MAX_EXAMPLES = 5


def merge_duplicate_works(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Merge each cluster of duplicate works, save a snapshot and summarise the remaining works.

    ``groups`` maps each ``work_id`` to a ``cluster_id``, the id of its canonical work. It defaults
    to ``duplicate_work_clusters``; manually reviewed mappings go through ``resolve_groups``.
    Offers, tags and images are reassigned to the canonical work. On a key conflict, the row with
    the smallest original work id is kept. The id mapping is written to ``replaced.parquet`` in the
    snapshot.
    """
    catalogue = Catalogue.open(spark, dataset)
    root = catalogue.destination(target, "merged-works")
    if groups is None:
        mapping_df = _build_id_mapping(duplicate_work_clusters(spark, catalogue))
    else:
        mapping_df = _build_id_mapping(resolve_groups(groups, catalogue.raw("artwork")))

    outputs = {
        table: _remap_work_ids(catalogue, table, mapping_df)
        for table in WORK_CHILD_TABLES
    }
    outputs["artwork"] = anti_join(catalogue.clean("artwork"), mapping_df, "work_id")
    outputs["replaced"] = mapping_df
    saved = catalogue.save_change(
        root, outputs, clean=catalogue.clean_tables | set(DEDUPED_TABLES)
    )

    merge_counts_df = (
        saved["replaced"].groupBy(col("replaced_by").alias("work_id")).count()
    )
    works_df = (
        saved["artwork"]
        .select("work_id")
        .dropna()
        .join(merge_counts_df, "work_id", "left")
    )
    n_records = (coalesce_zero("count") + 1).alias("n_records")
    enriched_df = enrich_works(
        works_df, Catalogue.from_frames(spark, saved, is_clean=True)
    )
    return enriched_df.select(
        "work_id", n_records, "n_offers", "n_subjects", "top_price", "url"
    )


def resolve_groups(groups: DataFrame, works_df: DataFrame) -> DataFrame:
    """Resolve each known ``work_id`` that ``groups`` links to another to its final ``cluster_id``.

    Manual mappings may conflict, so each connected component forms one cluster and chains are
    resolved transitively. The canonical id is the smallest known terminal id, or the smallest known
    id if a cycle leaves no terminal. Rows containing a null are ignored. Ids missing from
    ``works_df`` can link a chain but are not remapped. Raises ``ValueError`` if a known work would
    resolve to such an id.
    """
    edges_df = _build_id_mapping(groups)
    source_ids_df = distinct_ids(edges_df, "work_id").withColumn("leaves", lit(True))
    known_ids_df = distinct_ids(works_df, "work_id").withColumn(
        "is_unknown", lit(False)
    )
    nodes_df = materialise(
        label_connected_components(edges_df.toDF("a", "b"))
        .withColumnRenamed("node", "work_id")
        .join(source_ids_df, "work_id", "left")
        .join(known_ids_df, "work_id", "left")
        .fillna({"leaves": False, "is_unknown": True})
    )
    canonical_node = F.min(struct("leaves", "is_unknown", "work_id")).alias("end")
    canonical_df = materialise(nodes_df.groupBy("name").agg(canonical_node))
    resolved_df = lookup_join(nodes_df.filter("NOT is_unknown"), canonical_df, "name")
    missing_df = (
        resolved_df.filter("end.is_unknown")
        .select("end.work_id")
        .distinct()
        .orderBy("work_id")
    )
    if missing := [str(work_id) for [work_id] in missing_df.take(MAX_EXAMPLES)]:
        raise ValueError(
            f"works can't be merged into ids that artwork lacks: {', '.join(missing)}"
        )
    return resolved_df.select("work_id", col("end.work_id").alias("cluster_id"))


def _build_id_mapping(groups: DataFrame) -> DataFrame:
    mapping_df = groups.select(
        col("work_id").cast("long"), col("cluster_id").cast("long")
    )
    return materialise(
        mapping_df.filter("work_id != cluster_id").toDF("work_id", "replaced_by")
    )


def _remap_work_ids(
    catalogue: Catalogue, table: str, mapping_df: DataFrame
) -> DataFrame:
    """Remap a table's work ids and deduplicate. The same pass covers the standard cleaning."""
    df = catalogue.raw(table)
    old_col, new_col = (
        unique_column_name(name, df.columns) for name in ("old_id", "new_id")
    )
    remapped_df = lookup_join(
        df, mapping_df.toDF("work_id", new_col), "work_id", "left"
    )
    remapped_df = remapped_df.withColumns(
        {old_col: col("work_id"), "work_id": coalesce(new_col, "work_id")}
    )
    return dedupe(remapped_df.drop(new_col), KEYS[table], [old_col]).drop(old_col)
