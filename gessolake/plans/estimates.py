"""Approximate queries using sketches, with a single pass over the raw rows and minimal shuffle."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

from gessolake.operators.skew import lookup_join
from gessolake.plans.holdings import museum_countries
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.schemas import PRICE

# 2^14 HyperLogLog registers have a standard error of 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 1_000

# With this many counters, the count error is below 0.03% of the total row count.
TRACKED_ARTISTS = 10_000
MERGE_PARTITIONS = 256


def approx_artists_per_country(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Estimate distinct displayed artists per country and style; a null style is the country total.

    The total is computed by merging the per-style sketches rather than rescanning the works.
    """
    catalogue = Catalogue.open(spark, dataset)
    works = catalogue.raw("artwork").select("artist_id", "museum_id", "style")
    works = works.dropna(subset=["artist_id", "museum_id"])
    sketches = (
        lookup_join(works, museum_countries(catalogue).dropna(), "museum_id")
        .groupBy("country", "style")
        .agg(hll_sketch_agg("artist_id", REGISTER_BITS).alias("artists"))
    )
    rollup_style = explode(array_distinct(array("style", lit(None))))
    return (
        sketches.select("country", rollup_style.alias("style"), "artists")
        .groupBy("country", "style")
        .agg(hll_sketch_estimate(hll_union_agg("artists")).alias("n_artists"))
    )


def approx_price_quantiles(
    spark: SparkSession,
    dataset: Dataset,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate the given sale price percentiles for each canvas size.

    The sketch stores integer cents, as ``percentile_approx`` would round large prices to doubles.
    """
    offers = (
        Catalogue.open(spark, dataset)
        .raw("product_size")
        .select("size_id", "sale_price")
    )
    sketch = kll_sketch_agg_bigint(
        (col("sale_price") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit([percent / 100 for percent in percents])
    )
    return (
        offers.dropna()
        .groupBy("size_id")
        .agg(count("*").alias("n_prices"), quantile_cents.alias("cents"))
        .select("size_id", "n_prices", posexplode("cents").alias("place", "cents"))
        .select(
            "size_id",
            lit(list(percents))[col("place")].alias("pct"),
            "n_prices",
            (col("cents") * lit(Decimal("0.01"))).cast(PRICE).alias("price"),
        )
    )


def approx_prolific_artists(
    spark: SparkSession, dataset: Dataset, *, share: float = 0.005
) -> DataFrame:
    """Return artists with at least ``share`` of all attributed records, with estimated counts.

    The threshold is 10% below ``share``, so that underestimates can't cause false negatives.
    Per-task sketches are merged in two stages, so that no single task has to merge them all.
    """
    if not 0.003 <= share <= 1:
        raise ValueError(
            "the sketch tells shares from 0.003 to 1; use artist_ranking below that"
        )
    threshold = share * 0.9
    max_items_tracked = lit(TRACKED_ARTISTS)
    sketch = call_function(
        "approx_top_k_accumulate", col("artist_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    heavy_hitters = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / threshold))
    )
    return (
        Catalogue.open(spark, dataset)
        .raw("artwork")
        .filter(col("artist_id").isNotNull())
        .select("artist_id", (spark_partition_id() % MERGE_PARTITIONS).alias("merger"))
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # Group by a constant: in a global aggregate, a task with no sketch to merge would fail.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(inline(heavy_hitters).alias("artist_id", "n_estimated"), "n_total")
        .filter(col("n_estimated") >= col("n_total") * threshold)
    )
