"""Read tables as streams and write streams to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from gessolake.sources import paths
from gessolake.sources.catalogue import Catalogue
from gessolake.sources.schemas import get_schema
from gessolake.sources.sinks import Versions
from gessolake.streaming.fetching import FETCH_SETTINGS

# State grows with the number of keys ever seen, so it is kept on disk rather than on the heap.
# Values already set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size limits and trigger interval. Set ``every`` (e.g. ``"1 minute"``) to keep running."""

    bytes_per_batch: int = 256 << 30
    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(catalogue: Catalogue, table: str, pace: TriggerConfig) -> DataFrame:
    """Stream a table's existing and new files using its declared schema.

    The table may be one file, a flat folder, or a folder partitioned by any columns.
    """
    if table not in catalogue.locations:
        raise ValueError("only a dataset that lies in a folder can be streamed")
    spark = catalogue.spark
    path = catalogue.locations[table]
    schema = get_schema(table)
    is_folder = paths.is_folder(spark, path)
    # Fail fast on a missing table or invalid columns. Allow empty folders: files may arrive later.
    if not is_folder or paths.has_data_files(spark, path):
        catalogue.raw(table)
    if pace.files_per_batch:
        rate_limit = {"maxFilesPerTrigger": pace.files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": pace.bytes_per_batch}
    if not is_folder:
        # Streaming a single file requires a glob. On a folder, a glob would hide its partitions.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(path)
        .select(*schema.names)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a hot row to one task, whereas partial
    aggregation combines them before the shuffle. The aggregation emits all rows updated by a
    batch; the new ones are those whose first and last batch timestamps are equal.
    """
    aggregated = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
    )
    return aggregated.filter(col("_first") == col("_last")).drop("_first", "_last")


def save_batch(table: Versions, rows: DataFrame, batch_id: int) -> None:
    """Idempotently write ``rows`` as version ``batch_id`` of ``table``."""
    if table.has(batch_id):
        # The batch is already committed, but must still be evaluated to update the state store.
        rows.write.format("noop").mode("append").save()
    else:
        table.add(rows, batch_id)


def run_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    pace: TriggerConfig,
) -> None:
    """Pass each batch to ``apply_batch`` until the query terminates, checkpointing in ``folder``."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(**trigger)
        .foreachBatch(apply_batch)
    )
    with _temporary_defaults(stream.sparkSession, STATE_SETTINGS | FETCH_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
