"""Hot key detection and skew-aware joins that spread each hot key over multiple tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a shuffle,
which a deduplicated or aggregated side does not. Hot keys are therefore detected by sampling and
then salted. The sample is also used to estimate partition counts. It affects only the query plan,
never the results.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from operator import and_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from gessolake.functions.columns import named, unique_column_name
from gessolake.session import shuffle_partitions
from gessolake.workspace import estimated_bytes, is_broadcastable

# A key with fewer rows than this setting is never worth splitting.
MIN_ROWS_SETTING = "spark.gessolake.hotKey.minRows"
DEFAULT_MIN_ROWS = 10_000

# Approximate maximum number of rows per task when repartitioning a table by key.
TASK_ROWS_SETTING = "spark.gessolake.shuffle.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# The sample is sized to hold about this many rows of the smallest key worth splitting.
SAMPLES_PER_HOT_KEY = 100

# Sampling triggers a job, so skip tables smaller than minRows times this (1 MB by default).
NEGLIGIBLE_BYTES_PER_ROW = 100

# Number of most frequent keys to inspect per task. Any other key is below a task's average load.
KEYS_PER_TASK = 2
MIN_KEYS = 1_000

# Maximum number of grid cells per task when splitting one key's join output.
CELLS_PER_TASK = 8

SALT = "_salt"

_sample_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], *, fans_out: bool = False
) -> Column | None:
    """Return a predicate for keys exceeding a task's share of ``df``, or None if there are none.

    The predicate applies to any DataFrame with these key columns. Null is treated as a regular key.
    Set ``fans_out`` if each row expands into many: a key is then hot at the minimum row count.
    """
    spark, min_rows = df.sparkSession, _min_rows(df)
    keys = _hashable_keys(df, keys)
    fraction = _sample_fraction(df)
    if not keys or not fraction:
        return None
    sample_size, key_counts = _sample_keys(df, keys, fraction)
    threshold = max(
        min_rows * fraction, 0 if fans_out else sample_size / shuffle_partitions(spark)
    )
    hot_hashes = [
        key_hash for key_hash, count in key_counts.items() if count >= threshold
    ]
    return _hash_keys(df, keys).isin(hot_hashes) if hot_hashes else None


def estimate_partition_count(df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return a partition count that limits rows per task, or None if the session default suffices.

    AQE never adds partitions, and coalesces them by compressed size. Narrow rows take roughly
    40 times that space in a hash table, so the row count is estimated from the key sample instead.
    """
    spark = df.sparkSession
    keys = _hashable_keys(df, keys)
    fraction = _sample_fraction(df)
    if not keys or not fraction:
        return None
    sample_size, _ = _sample_keys(df, keys, fraction)
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    required_count = ceil(sample_size / fraction / rows_per_task)
    default_count = shuffle_partitions(spark)
    if required_count <= min(default_count, spark.sparkContext.defaultParallelism):
        return None
    return max(required_count, default_count)


def _hashable_keys(df: DataFrame, keys: Sequence[str]) -> tuple[str, ...]:
    # Exclude collated columns: strings that compare equal under a collation can hash differently.
    return tuple(
        key for key in keys if "collate" not in df.schema[key].dataType.simpleString()
    )


def _sample_fraction(df: DataFrame) -> float:
    min_rows = _min_rows(df)
    is_negligible = estimated_bytes(df) < min_rows * NEGLIGIBLE_BYTES_PER_ROW
    return 0.0 if is_negligible else min(1.0, SAMPLES_PER_HOT_KEY / min_rows)


def _min_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])


def _sample_keys(
    df: DataFrame, keys: tuple[str, ...], fraction: float
) -> tuple[int, dict]:
    """Return the sample size and the top key hashes' counts, cached for the lifetime of ``df``."""
    cache = _sample_cache.setdefault(df, {})
    if (keys, fraction) not in cache:
        counts = dict(
            df.select(*keys)
            .sample(fraction, seed=0)
            .select(_hash_keys(df, keys).alias("fingerprint"))
            .rollup("fingerprint")
            .count()
            .orderBy(desc("count"))
            .take(
                max(MIN_KEYS, KEYS_PER_TASK * shuffle_partitions(df.sparkSession)) + 1
            )
        )
        cache[keys, fraction] = counts.pop(None, 0), counts
    return cache[keys, fraction]


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let AQE choose the count if unset."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that downstream steps share one shuffle, unless a key is hot.

    With a hot key, ``df`` is returned unchanged and each step pre-aggregates before its shuffle.
    """
    return (
        repartition_by_keys(df, keys, estimate_partition_count(df, keys))
        if hot_key_condition(df, keys) is None
        else df
    )


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    profile: DataFrame | None = None,
    tasks: int | None = None,
) -> list[DataFrame]:
    """Return the rows of non-hot keys, repartitioned by key, followed by those of any hot keys.

    See ``lookup_join`` for ``profile``. ``tasks`` is a minimum partition count, for a later join.
    """
    profile = df if profile is None else profile
    is_hot = hot_key_condition(profile, keys)
    tasks = max(tasks or 0, estimate_partition_count(profile, keys) or 0)
    if is_hot is None:
        return [repartition_by_keys(df, keys, tasks)]
    return [repartition_by_keys(df.filter(~is_hot), keys, tasks), df.filter(is_hot)]


def aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    profile: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Apply an aggregation with many small groups, each within a single value of ``keys``.

    Map-side aggregation of such groups would hold a whole input split in memory for little gain.
    Rows are therefore shuffled first, and only hot keys are pre-aggregated.
    """
    parts = split_hot_keys(df, keys, profile=profile, tasks=tasks)
    return reduce(lambda acc, part: acc.union(part), map(aggregate, parts))


def add_salt(
    df: DataFrame, is_hot: Column, spread_by: Sequence[str] = (), salt_col: str = SALT
) -> DataFrame:
    """Salt hot keys using a hash of ``spread_by``, or the input partition id if it is empty.

    Neither depends on row order, so a retried task assigns the same salts.
    """
    salt_source = xxhash64(*spread_by) if spread_by else spark_partition_id()
    salt = pmod(salt_source, lit(shuffle_partitions(df.sparkSession))).cast("int")
    return df.withColumn(salt_col, when(is_hot, salt).otherwise(0))


def replicate_hot_keys(
    df: DataFrame, is_hot: Column, salt_col: str = SALT
) -> DataFrame:
    """Replicate hot key rows once per salt value, to join with the output of ``add_salt``."""
    max_salt = when(is_hot, shuffle_partitions(df.sparkSession) - 1).otherwise(0)
    return df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    profile: DataFrame | None = None,
    nulls_match: bool = False,
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``fact_df``, which may have hot keys, to ``lookup_df``.

    ``lookup_df`` is broadcast if it fits the session's broadcast threshold. Otherwise both sides
    are shuffled, with hot keys salted. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. If ``fact_df`` is expensive to compute, pass as ``profile`` a cheap DataFrame
    with a similar key distribution, such as its source table. If ``lookup_df`` also has many rows
    per key, set ``spread_by`` to columns that distinguish fact rows within a key. ``tasks`` sets
    the partition count of a shuffle join that is not null-safe; see ``estimate_partition_count``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return _join(fact_df, broadcast(lookup_df), keys, how, nulls_match)
    is_hot = hot_key_condition(
        fact_df if profile is None else profile, keys, fans_out=bool(spread_by)
    )
    salt_col = unique_column_name(SALT, fact_df.columns + lookup_df.columns)
    if is_hot is not None:
        fact_df = add_salt(fact_df, is_hot, spread_by, salt_col)
        lookup_df = replicate_hot_keys(lookup_df, is_hot, salt_col)
        keys = [*keys, salt_col]
    if tasks and not nulls_match:
        fact_df = repartition_by_keys(fact_df, keys, tasks)
        lookup_df = repartition_by_keys(lookup_df, keys, tasks)
    return _join(fact_df, lookup_df, keys, how, nulls_match).drop(salt_col)


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two materialised, deduplicated tables where a key may be hot on both sides.

    A key's cost is its number of output pairs. Expensive keys are split over a near-square grid:
    each left row is replicated across one grid row, and each right row across one grid column.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    n_left = col("_left")
    n_right = col("_right")
    key_counts = _join(
        left.groupBy(key).agg(F.count("*").alias("_left")),
        right.groupBy(key).agg(F.count("*").alias("_right")),
        [key],
        "inner",
        nulls_match=False,
    )
    n_cells = least(
        n_left / _min_rows(left) * n_right, lit(float(CELLS_PER_TASK * num_partitions))
    )
    height = F.ceil(least(sqrt(n_cells * n_left / n_right), n_cells))
    grids = key_counts.filter(n_cells > 1).select(
        key, height.alias("_height"), F.ceil(n_cells / height).alias("_width")
    )
    if grids.isEmpty():
        return _join(left, right, [key], "inner", nulls_match=False)

    cell_keys = [key, "_height", "_width"]

    def assign_grid_cells(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*map(named, df.columns)), coalesce(salt_col, lit(1)))
        replica_ids = explode(sequence(lit(0), coalesce(replica_col, lit(1)) - 1))
        salted = (
            lookup_join(df, grids, key, "left")
            .withColumn(salt_col, salt)
            .withColumn(replica_col, replica_ids)
        )
        # An explicit partition count stops AQE from coalescing these small but costly partitions.
        return salted.repartition(num_partitions, *cell_keys).hint("merge")

    salted_sides = assign_grid_cells(left, "_height", "_width"), assign_grid_cells(
        right, "_width", "_height"
    )
    return _join(*salted_sides, cell_keys, "inner", nulls_match=False).drop(
        "_height", "_width"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on same-named keys, keeping the left columns first and in their original order."""
    right_aliases = {
        key: unique_column_name(f"_right_{key}", left.columns + right.columns)
        for key in keys
    }
    conditions = [
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*right_aliases.values())
