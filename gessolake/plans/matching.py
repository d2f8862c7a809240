"""Entity resolution for paintings and artists, and similarity matching for museums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gessolake.functions.text import compose_accents, fold_case_and_spaces, is_non_empty
from gessolake.operators.edits import find_one_edit_pairs
from gessolake.operators.graph import assign_clusters, build_star_edges
from gessolake.operators.relations import distinct_ids
from gessolake.operators.similarity import similar_sets
from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import museum_artist_pairs
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise


def duplicate_work_clusters(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Cluster cleaned works that may be the same painting catalogued under different ids.

    Works match on artist and title, ignoring case and spacing, or on image URL. Each cluster is a
    connected component of the match graph, labelled with its minimum work id.
    """
    catalogue = Catalogue.open(spark, dataset)
    works = materialise(
        catalogue.clean("artwork")
        .filter(col("work_id").isNotNull())
        .select(
            "work_id", "artist_id", fold_case_and_spaces(col("name")).alias("title")
        )
    )
    work_ids = works.select("work_id")
    titled_works = works.filter(
        col("artist_id").isNotNull() & is_non_empty(col("title"))
    )
    images = (
        catalogue.raw("image_link")
        .select("work_id", "url")
        .filter(is_non_empty(col("url")))
    )
    title_edges = build_star_edges(titled_works, "work_id", ["artist_id", "title"])
    image_edges = build_star_edges(
        lookup_join(images, work_ids, "work_id", "left_semi"), "work_id", ["url"]
    )
    return assign_clusters(work_ids, "work_id", title_edges.union(image_edges))


def artist_name_clusters(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Cluster artist ids whose names are within edit distance 1, with no missed matches.

    Names are normalised for case, spacing and accent encoding before comparison. Each cluster is a
    connected component of the match graph, labelled with its minimum artist id.
    """
    normalised_name = fold_case_and_spaces(compose_accents(col("full_name")))
    artists = Catalogue.open(spark, dataset).raw("artist")
    names = materialise(artists.select("artist_id", normalised_name.alias("name")))
    names = names.filter(col("artist_id").isNotNull() & is_non_empty(col("name")))
    distinct_names = names.groupBy(col("name").alias("text")).agg(
        F.min("artist_id").alias("node")
    )
    exact_match_edges = build_star_edges(names, "artist_id", ["name"])
    edges = exact_match_edges.union(find_one_edit_pairs(distinct_names))
    return assign_clusters(distinct_ids(artists, "artist_id"), "artist_id", edges)


def similar_museums(
    spark: SparkSession,
    dataset: Dataset,
    *,
    threshold: float = 0.5,
    min_artists: int = 5
) -> DataFrame:
    """Return all museum pairs whose artist sets have Jaccard similarity of at least ``threshold``.

    Museums with fewer than ``min_artists`` artists are not compared.
    """
    museum_artists = museum_artist_pairs(Catalogue.open(spark, dataset)).toDF(
        "owner", "item"
    )
    pairs = similar_sets(museum_artists, threshold, min_artists)
    return pairs.toDF("museum_a", "museum_b", "n_shared", "similarity")
