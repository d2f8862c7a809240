"""Cluster museums by the style distribution of their works."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import number_rows
from gessolake.plans.holdings import count_works
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import ID, columns
from gessolake.workspace import materialise, new_scratch_path, materialise_if_large

# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3


def museum_segments(
    spark: SparkSession,
    dataset: Dataset,
    *,
    k: int = 6,
    min_works: int = 5,
    seed: int = 0
) -> DataFrame:
    """Cluster museums with at least ``min_works`` styled works into ``k`` segments using k-means.

    A museum's profile is each style's share of its clean works, and ``distance`` is the Euclidean
    distance from that profile to its segment's centroid.
    """
    counts = materialise_if_large(
        count_works(Catalogue.open(spark, dataset), "museum_id", "style", name="n")
    )
    counts = counts.dropna()
    museum_sizes = counts.groupBy("museum_id").agg(F.sum("n").alias("n_works"))
    profiles = materialise(
        lookup_join(
            counts, museum_sizes.filter(col("n_works") >= min_works), "museum_id"
        )
    )
    segments = _fit_segments(profiles, k, seed)
    return _compute_centroid_distances(
        materialise(lookup_join(profiles, segments, "museum_id"))
    )


def _fit_segments(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    vectors = _to_sparse_vectors(profiles)
    k = len(vectors.select("features").distinct().take(k))
    if k < 2:
        return vectors.select("museum_id", lit(0).alias("segment"))
    estimators = [
        KMeans(k=k, seed=seed + i, predictionCol="segment") for i in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        vectors.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(vectors).select("museum_id", "segment")


def _to_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Encode each museum's style shares as a ``features`` vector with one dimension per style."""
    spark = profiles.sparkSession
    style_index = materialise(
        number_rows(profiles.select("style").distinct(), [], ["style"], "axis")
    )
    share = (col("n") / col("n_works")).alias("share")
    entry = struct((col("axis") - 1).cast("int").alias("axis"), share)
    museums = lookup_join(profiles, style_index, "style").groupBy("museum_id")
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(style_index.count()).alias("size"),
        col("entries.axis").alias("indices"),
        col("entries.share").alias("values"),
    )
    # No SQL function builds a sparse vector, so write its Parquet layout and read it as VectorUDT.
    encoded = museums.agg(sort_array(collect_list(entry)).alias("entries"))
    encoded = encoded.select(
        "museum_id", vector.alias("features")
    ).sortWithinPartitions("museum_id")
    scratch_dir = new_scratch_path(spark, "vectors")
    encoded.write.parquet(scratch_dir)
    return spark.read.schema(columns(museum_id=ID, features=VectorUDT())).parquet(
        scratch_dir
    )


def _compute_centroid_distances(profiles: DataFrame) -> DataFrame:
    """Compute exact distances over all styles using only each museum's non-zero entries."""
    share = col("n") / col("n_works")
    centroid = col("centre")
    # Each museum's shares sum to 1, so a segment's shares sum to its museum count.
    share_sums = materialise_if_large(
        profiles.groupBy("segment", "style").agg(F.sum(share).alias("total"))
    )
    segments = share_sums.groupBy("segment").agg(
        F.sum("total").alias("members"),
        (F.sum(col("total") ** 2) / F.sum("total") ** 2).alias("centre_squared"),
    )
    centroids = lookup_join(share_sums, segments, "segment").select(
        "segment",
        "style",
        (col("total") / col("members")).alias("centre"),
        "centre_squared",
    )
    squared_distance = F.max("centre_squared") + F.sum(share * (share - 2 * centroid))
    return (
        lookup_join(profiles, materialise_if_large(centroids), ["segment", "style"])
        .groupBy("museum_id", "n_works", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
