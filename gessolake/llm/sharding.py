"""A uniform shuffle into shards of exact sizes (Gustedt, 2003).

Under a uniform permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution. That small matrix is sampled first. Each partition then
permutes its rows and splits them into chunks of the sampled sizes, the chunks are exchanged, and
each shard is permuted again. The rows are shuffled once, with no global sampling or sorting.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from gessolake.llm.corpus import (
    constant_table,
    pack_row,
    unpack_row,
    with_interval_index,
)
from gessolake.session import shuffle_partitions
from gessolake.workspace import materialise

# The matrix is broadcast, so input partitions are coalesced as needed to stay within this limit.
MAX_CELLS = 1 << 22

# Each shard is permuted in pieces so that no task has to hold an entire shard.
PIECES_PER_TASK = 8


def shard_rows(df: DataFrame, n_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one, with larger shards first, and every permutation is equally
    likely. The result is deterministic for a given seed, input and partitioning. The first
    permutation is materialised, so retried tasks assign their rows the same way.

    Assignment is independent of values: nulls, long texts and duplicates are treated like any other
    row. Empty input gives empty output. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if not 0 < n_shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    permuted = _permute_partitions(df.coalesce(MAX_CELLS // n_shards), seed)
    partition_sizes = dict(
        sorted(permuted.groupBy("origin").count().take(MAX_CELLS // n_shards))
    )
    chunk_offsets = [
        {"origin": origin, "starts": (np.cumsum(counts) - counts).tolist()}
        for origin, counts in zip(
            partition_sizes,
            communication_matrix(list(partition_sizes.values()), n_shards, seed),
        )
    ]
    matrix = constant_table(
        df.sparkSession, chunk_offsets, "origin: int, starts: array<bigint>"
    )
    sharded = with_interval_index(
        permuted.join(broadcast(matrix), "origin"),
        "shard",
        "place",
        col("starts"),
        n_shards,
    )
    return unpack_row(
        _permute_shards(sharded.drop("starts"), n_shards, seed), ["shard", "slot"]
    )


def write_shards(
    df: DataFrame, output_path: str, n_shards: int, *, seed: int = 0
) -> None:
    """Write Parquet with one ``shard=N`` directory per shard and each file sorted by ``slot``."""
    sharded = shard_rows(df, n_shards, seed=seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield, for each partition, the number of rows it sends to each shard."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    capacity = base_size + (np.arange(n_shards) < remainder)
    for size in partition_sizes:
        counts = sample_hypergeometric(rng, capacity, size)
        capacity = capacity - counts
        yield counts


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one selects each item independently, giving
    a uniform subset of roughly the right size. An undersized subset is accepted and topped up from
    the remaining items; an oversized one becomes the new population. In both cases the distribution
    stays exact.
    """
    counts = np.zeros_like(population)
    while n_draws:
        selected = rng.binomial(population, n_draws / population.sum())
        if selected.sum() > n_draws:
            population = selected
        else:
            counts = counts + selected
            population = population - selected
            n_draws = n_draws - selected.sum()
    return counts


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Tag each row with its partition id (``origin``) and a random 0-based index (``place``)."""
    # These ids hold the partition id in their upper bits and the row number in the lower 33.
    row_id = monotonically_increasing_id
    return materialise(
        df.select(pack_row(df), xxhash64(lit(seed), row_id()).alias("lot"))
        .sortWithinPartitions("lot")
        .select(
            "row",
            spark_partition_id().alias("origin"),
            (row_id() % (1 << 33)).alias("place"),
        )
    )


def _permute_shards(sharded: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Number each shard's rows in a new random order.

    The broadcast offsets table has one row per piece: a few per task, or else one per shard.
    """
    pieces_per_shard = -(
        -PIECES_PER_TASK * shuffle_partitions(sharded.sparkSession) // n_shards
    )
    sort_key = xxhash64(lit(seed), "origin", "place")
    # Pieces are ranges of the sort key, so the number of pieces does not affect the order.
    piece = shiftright(shiftright(sort_key, 32) * pieces_per_shard, 32)
    sharded = sharded.withColumns({"lot": sort_key, "piece": piece})
    piece_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    piece_sizes = sharded.groupBy("shard", "piece").count()
    offsets = piece_sizes.select("shard", "piece", piece_offset.alias("offset"))
    piece_window = Window.partitionBy("shard", "piece").orderBy(
        "lot", "origin", "place"
    )
    return sharded.join(broadcast(offsets), ["shard", "piece"]).withColumn(
        "slot", col("offset") + row_number().over(piece_window) - 1
    )
