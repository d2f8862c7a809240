"""Item co-occurrence counts for market basket analysis."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from gessolake.session import shuffle_partitions

ITEMS_PER_TILE = 1_000


def count_cooccurrences(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Count the groups ``n`` containing each item pair ``a <= b``; ``a = b`` counts a single item.

    Each group is collected into a basket, and identical baskets are aggregated before pairs are
    generated. Item cardinality is estimated first and, if high, items are hashed into tiles. This
    limits each basket to one tile and distributes a very large group across its tile pairs. Each
    pair is generated in one order only. Nulls and duplicates are ignored.
    """
    rows = df.select(group_col, item_col).dropna()
    n_tiles = math.ceil(
        rows.agg(approx_count_distinct(item_col)).first()[0] / ITEMS_PER_TILE
    )
    basket = sort_array(collect_set(item_col)).alias("basket")
    basket_min = col("basket")[0]
    other_min = col("other")[0]
    if n_tiles <= 1:
        baskets = rows.groupBy(group_col).agg(basket).groupBy("basket").count()
        baskets = baskets.withColumn("other", col("basket"))
    else:
        tile = pmod(xxhash64(item_col), lit(n_tiles))
        tiled_baskets = (
            rows.groupBy(group_col, tile).agg(basket).select(group_col, "basket")
        )
        # Set the partition count explicitly so AQE doesn't coalesce these few but expensive rows.
        baskets = (
            tiled_baskets.join(tiled_baskets.toDF(group_col, "other"), group_col)
            .filter(basket_min <= other_min)
            .groupBy("basket", "other")
            .count()
            .repartition(shuffle_partitions(df.sparkSession), "other", "basket")
        )
    # Within the same basket, pair each item only with itself and later items.
    start = when(col("is_same"), col("place") + 1).otherwise(1)
    return (
        baskets.withColumn("is_same", basket_min == other_min)
        .select(posexplode("basket").alias("place", "one"), "other", "is_same", "count")
        .select(
            "one", explode(F.slice("other", start, size("other"))).alias("two"), "count"
        )
        .groupBy(least("one", "two").alias("a"), greatest("one", "two").alias("b"))
        .agg(F.sum("count").alias("n"))
    )
