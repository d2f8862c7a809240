"""Recommend artists to museums using collection similarity and artist co-occurrence.

Two models are trained on all holdings (museum-artist pairs). Neither compares museums pairwise:

- *LSH buckets* (the ``circle`` column) group similar collections. Weighted MinHash selects two of a
  museum's shared artists as a bucket key, so the more two museums overlap, the more often they
  share a bucket. The model is the count of each artist in each bucket.
- *Artist neighbours* (the ``companion`` column) cover collections that resemble no other. The model
  lists, for each artist, the artists that most often appear in the same museums.

Each holding takes part in a bounded number of hash rounds and artist pairs, so the cost scales with
the number of holdings, however large or similar the museums are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from gessolake.operators.skew import lookup_join
from gessolake.operators.windows import number_rows
from gessolake.plans.holdings import museum_artist_pairs
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.workspace import materialise

NUM_HASH_ROUNDS = 32
MEMBERSHIP_KEY = ["museum_id", "circle"]

# The bucket that contains every museum and ranks artists by popularity alone.
GLOBAL_BUCKET = ""

# Limits both the artist pairs sampled per holding and the neighbours kept per artist.
MAX_NEIGHBOURS = 24

# Neighbour weights are shrunk as if this many additional museums showed only that artist.
SHRINKAGE = 20


def recommend_artists_to_museums(
    spark: SparkSession, dataset: Dataset, *, k: int = 5
) -> DataFrame:
    """For each museum with an attributed work, return the top ``k`` artists it doesn't show yet.

    The ``score`` is the maximum of the bucket and neighbour scores. It is at least the artist's
    popularity: the fraction of all museums that show the artist.

    The bucket score is ``appeal * affinity``. Appeal is the artist's popularity plus the fraction
    of the bucket's other museums that show the artist. Affinity is the museum's Jaccard similarity
    to the average other member, excluding one of the two artists they share by construction. The
    neighbour score is popularity plus a co-occurrence term: the summed weights from the museum's
    artists, divided by the square root of its artist count.
    """
    museum_artists = museum_artist_pairs(Catalogue.open(spark, dataset))
    n_museums = max(museum_artists.select("museum_id").distinct().count(), 1)
    museum_counts = museum_artists.groupBy("artist_id").agg(count("*").alias("reach"))
    holdings = materialise(lookup_join(museum_artists, museum_counts, "artist_id"))
    popularity = col("reach") / n_museums
    bucket_scores, neighbour_scores = run_concurrently(
        spark,
        [
            lambda: _score_by_buckets(holdings, popularity, k),
            lambda: _score_by_neighbours(holdings, popularity),
        ],
    )
    candidates = bucket_scores.unionByName(neighbour_scores).groupBy(
        "museum_id", "artist_id"
    )
    scored = materialise(candidates.agg(F.round(F.max("score"), 12).alias("score")))
    ranked = number_rows(scored, ["museum_id"], [desc("score"), "artist_id"])
    rank = col("row_no").cast("int").alias("recommendation_no")
    return ranked.filter(col("row_no") <= k).select(
        "museum_id", rank, "artist_id", "score"
    )


def _score_by_buckets(holdings: DataFrame, popularity: Column, k: int) -> DataFrame:
    bucketed = materialise(
        lookup_join(holdings, _assign_lsh_buckets(holdings), "museum_id")
    )
    bucket_share = when(
        col("circle") != GLOBAL_BUCKET, col("count") / (col("members") - 1)
    )
    base_score = (bucket_share.otherwise(0) + popularity).alias("appeal")
    counts = bucketed.groupBy("circle", "members", "artist_id", "reach").count()
    counts = materialise(counts.select("circle", "artist_id", "count", base_score))
    rankings = materialise(
        number_rows(counts, ["circle"], [desc("appeal"), "artist_id"], "place")
    )

    ranked_holdings = materialise(
        lookup_join(bucketed, rankings, ["circle", "artist_id"])
    )
    candidates = lookup_join(
        _find_missing_ranks(ranked_holdings, k), rankings, ["circle", "place"]
    )
    return candidates.selectExpr("museum_id", "artist_id", "affinity * appeal AS score")


def _assign_lsh_buckets(holdings: DataFrame) -> DataFrame:
    """Return each museum's LSH buckets, with the ``members`` and ``holdings`` counts per bucket.

    Each round hashes the artists into two bins and selects the lowest weighted hash in each. Rare
    artists are more informative about a collection, so the weighting favours them.
    """
    artist_hash = xxhash64("artist_id", "draw")
    weighted_hash = -log(shiftrightunsigned(artist_hash, 1) / 2.0**63) * sqrt("reach")
    signature = [
        min_by("artist_id", when(artist_hash.bitwiseAND(1) == bin_id, weighted_hash))
        for bin_id in (0, 1)
    ]
    bucket_keys = (
        holdings.filter(col("reach") > 1)
        .withColumn("draw", explode(sequence(lit(1), lit(NUM_HASH_ROUNDS))))
        .groupBy("museum_id", "draw")
        .agg(sort_array(array(*signature)).alias("pair"))
        .select("museum_id", concat(col("pair")[0], lit("+"), col("pair")[1]))
        .toDF(*MEMBERSHIP_KEY)
    )
    museum_sizes = materialise(holdings.groupBy("museum_id").count())
    lsh_memberships = museum_sizes.join(bucket_keys.dropna().distinct(), "museum_id")
    memberships = materialise(
        lsh_memberships.unionByName(
            museum_sizes.withColumn("circle", lit(GLOBAL_BUCKET))
        )
    )
    bucket_totals = memberships.groupBy("circle").agg(
        count("*").alias("members"), F.sum("count").alias("holdings")
    )
    valid_buckets = bucket_totals.filter(
        (col("members") > 1) | (col("circle") == GLOBAL_BUCKET)
    )
    return materialise(lookup_join(memberships.drop("count"), valid_buckets, "circle"))


def _score_by_neighbours(holdings: DataFrame, popularity: Column) -> DataFrame:
    hash_order = [xxhash64("museum_id", "artist_id"), "artist_id"]
    indexed_holdings = materialise(
        number_rows(holdings, ["museum_id"], hash_order, "seat", total="size")
    )
    weights = (
        lookup_join(
            indexed_holdings.drop("reach"),
            _find_artist_neighbours(indexed_holdings),
            "artist_id",
        )
        .groupBy("museum_id", "size", col("companion").alias("artist_id"), "reach")
        .agg(F.sum("pull").alias("pull"))
    )
    score = (popularity + col("pull") / sqrt("size")).alias("score")
    candidates = weights.join(holdings, ["museum_id", "artist_id"], "left_anti")
    return candidates.select("museum_id", "artist_id", score)


def _find_artist_neighbours(indexed_holdings: DataFrame) -> DataFrame:
    """Return each artist's neighbours with their museum count (``reach``) and weight (``pull``).

    A museum's artists are ordered pseudo-randomly, and each is paired with those that follow it in
    a circular window, which in a small museum covers all the others. Each pair is weighted by the
    fraction of the collection in the window, since co-occurrence in a large one is a weak signal.
    """
    window_size = least(col("size") - 1, lit(MAX_NEIGHBOURS))
    neighbour_positions = (
        indexed_holdings.filter(window_size > 0)
        .withColumn("step", explode(sequence(lit(0), window_size - 1)))
        .withColumn("seat", (col("seat") + col("step")) % col("size") + 1)
        .withColumn(
            "pull", window_size / (col("size") - 1) / (col("reach") + SHRINKAGE)
        )
        .select("museum_id", "seat", "artist_id", "pull")
    )
    neighbours = indexed_holdings.select(
        "museum_id", "seat", col("artist_id").alias("companion"), "reach"
    )
    pairs = neighbour_positions.join(neighbours, ["museum_id", "seat"]).groupBy(
        "artist_id", "companion", "reach"
    )
    weights = materialise(pairs.agg(F.round(F.sum("pull"), 12).alias("pull")))
    ranked = number_rows(
        weights, ["artist_id"], [desc("pull"), desc("reach"), "companion"]
    )
    return materialise(ranked.filter(col("row_no") <= MAX_NEIGHBOURS).drop("row_no"))


def _find_missing_ranks(ranked_holdings: DataFrame, k: int) -> DataFrame:
    """Return each bucket member's ``affinity`` and the top ``k`` ranks missing from its holdings.

    The n-th missing rank is n plus the number of held ranks preceded by fewer than n missing ones.
    """
    numbered = number_rows(ranked_holdings, MEMBERSHIP_KEY, ["place"], "held_no")
    missing_before = col("place") - col("held_no")
    missing_ranks = array(*[n + count_if(missing_before < n) for n in range(1, k + 1)])
    n_peers = col("members") - 1
    n_artists = count("*")
    intersection_size = F.sum(col("count") - 1)
    union_size = n_artists * n_peers + (col("holdings") - n_artists) - intersection_size
    similarity = when(col("circle") == GLOBAL_BUCKET, 1.0).otherwise(
        (intersection_size - n_peers) / union_size
    )
    members = numbered.groupBy(*MEMBERSHIP_KEY, "members", "holdings")
    members = members.agg(similarity.alias("affinity"), missing_ranks.alias("places"))
    return materialise(
        members.select(*MEMBERSHIP_KEY, "affinity", explode("places").alias("place"))
    )
