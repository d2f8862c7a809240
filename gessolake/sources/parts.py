"""Partitioned datasets in which each partition can be opened as a standalone dataset.

Each table is a single partitioned folder, so one write covers any number of partitions. Partition
folders are named by a hash of the partition name, so names can be any length, be empty, or differ
only in case, on any file system.
"""

import hashlib
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2
from pyspark.sql.types import StructType

from gessolake.sources import paths
from gessolake.sources.catalogue import Catalogue
from gessolake.sources.sinks import Versions, read_folders

# Partition key used when the partition name is null.
REMAINDER = "remainder"

# Records the partition column, the table schemas without it, and which tables are already clean.
PARTITION_METADATA_FILE = "_PARTS.json"


def partition_key(name: Column) -> Column:
    """Return the non-null key that represents a partition name in paths."""
    return coalesce(sha2(name, 256), lit(REMAINDER))


def write_partitioned(
    df: DataFrame, partition_col: str, folder: str, table: str
) -> DataFrame:
    """Write a table partitioned by ``partition_col`` and return the saved rows.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    path = f"{folder}/{table}"
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
    return read_folders(df.sparkSession, [path], df.schema)


def write_partition_metadata(
    folder: str,
    partition_col: str,
    tables: Mapping[str, DataFrame],
    clean_tables: set[str],
) -> None:
    """Write the metadata that ``open_partition`` needs for tables from ``write_partitioned``."""
    schemas = {
        table: df.drop(partition_col).schema.jsonValue() for table, df in tables.items()
    }
    metadata = {"key": partition_col, "schemas": schemas, "clean": sorted(clean_tables)}
    paths.write_metadata(
        next(iter(tables.values())).sparkSession,
        f"{folder}/{PARTITION_METADATA_FILE}",
        metadata,
    )


def open_partition(
    spark: SparkSession, root: str | os.PathLike, name: str | None
) -> Catalogue:
    """Open a partition by exact name (None for the null partition) without listing the others."""
    folder = Versions(spark, os.fspath(root)).latest()
    metadata = folder and paths.read_metadata(
        spark, f"{folder}/{PARTITION_METADATA_FILE}"
    )
    if not metadata:
        raise FileNotFoundError(f"{root} holds no dataset in parts")
    key = REMAINDER if name is None else hashlib.sha256(name.encode()).hexdigest()
    schemas = {
        table: StructType.fromJson(schema)
        for table, schema in metadata["schemas"].items()
    }
    partition_paths = {
        table: f"{folder}/{table}/{metadata['key']}={key}" for table in schemas
    }
    locations = {
        table: path
        for table, path in partition_paths.items()
        if paths.exists(spark, path)
    }
    if not locations:
        raise FileNotFoundError(f"{root} has no part {name!r}")

    def read_table(table: str) -> DataFrame:
        if table not in schemas:
            raise FileNotFoundError(f"dataset {root} has no table {table!r}")
        return read_folders(
            spark, [locations[table]] if table in locations else [], schemas[table]
        )

    catalogue = Catalogue(spark, read_table)
    catalogue.clean_tables.update(metadata["clean"])
    catalogue.locations, catalogue.schemas = locations, schemas
    return catalogue
