"""Queries on the bipartite graph of artists and the museums that display them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gessolake.operators.graph import bipartite_page_rank
from gessolake.plans.holdings import count_works
from gessolake.sources.catalogue import Catalogue, Dataset


def network_popularity(
    spark: SparkSession,
    dataset: Dataset,
    *,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute PageRank scores for artists and museums on the artist-museum graph.

    Each edge is weighted by the number of the artist's cleaned works in that museum.
    """
    edges = count_works(
        Catalogue.open(spark, dataset), "artist_id", "museum_id"
    ).dropna()
    scores = bipartite_page_rank(
        edges.toDF("left", "right", "weight"), iterations, damping
    )
    return scores.select(
        when(col("is_left"), "artist").otherwise("museum").alias("node_type"),
        col("node").alias("node_id"),
        "score",
    )
