"""Size estimation, caching and checkpointing for intermediate results.

Results are written under the shared ``spark.checkpoint.dir`` folder, so they survive executor loss.
Returned DataFrames keep reading from there, so this module never deletes the files; use the
cluster's retention policy to clean them up.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gessolake.session import shuffle_partitions

MIN_PARTITION_BYTES = 1 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gessolake-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on input file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def partitions_for(df: DataFrame) -> int:
    """Choose a partition count for shuffles that adaptive query execution cannot coalesce."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // MIN_PARTITION_BYTES,
    )
    return min(shuffle_partitions(spark), num_partitions)


def materialise(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and get accurate size stats."""
    folder = new_scratch_path(df.sparkSession, "step")
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise ``df`` unless it is small enough that recomputing it is cheaper."""
    return df if is_broadcastable(df) else materialise(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike ``materialise``, it preserves partition and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for the duration of the block.

    A job with many materialised steps then needs only enough disk space for its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
