"""Read and replace tables in a session catalog database without modifying their existing files.

New rows are first written to a staging table in a new folder. A single catalog call then points the
target table at that folder, so readers see either all old rows or all new rows, running queries
keep their files, and an interrupted write leaves the table unchanged.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gessolake.functions.columns import named
from gessolake.sources import paths

# Prefix that marks a dataset or target string as a database name.
SCHEME = "catalog:"

# Stored with a clean table's files. Holds a hash of their names, so a later INSERT invalidates it.
CLEAN_METADATA_FILE = "_CLEAN.json"


class BucketSpec(NamedTuple):
    """Bucketing configuration that lets joins on ``columns`` avoid a shuffle."""

    count: int
    columns: list[str]
    order: list[str] = []


class TableLayout(NamedTuple):
    """The location, schema and bucketing of an unpartitioned Parquet table."""

    location: str
    schema: StructType
    buckets: BucketSpec | None


class Database:
    """A named database, usable as the ``dataset`` of any job or the ``target`` of any change.

    Replaced tables keep their bucketing unless ``buckets`` is given, which overrides it for all.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        buckets: Mapping[str, BucketSpec] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.buckets = buckets
        self._folder: str | None = None

    def create(self, folder: str) -> "Database":
        """Create the database if it does not exist. This instance then writes under ``folder``."""
        self._folder = paths.qualify_path(self.spark, folder)
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"
        self.spark.sql(statement, {"name": self.name, "folder": self._folder})
        return self

    def exists(self) -> bool:
        """Return whether the database exists in the catalog."""
        return self.spark.catalog.databaseExists(self.name)

    def folder(self) -> str:
        """Return the folder that new files are written to."""
        return self._folder or self.spark.catalog.getDatabase(self.name).locationUri

    def has(self, table: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """Read a table, refreshing it first in case another session has replaced it."""
        if not self.has(table):
            raise FileNotFoundError(f"database {self.name} has no table {table!r}")
        self.spark.catalog.refreshTable(f"{self.name}.{table}")
        return self.spark.table(f"{self.name}.{table}")

    def layout(self, table: str) -> TableLayout | None:
        """Return a table's storage layout, or None if it is not an unpartitioned Parquet table."""
        metadata = self._describe(table)
        if metadata.get("provider", "").lower() != "parquet" or metadata.get(
            "partition_columns"
        ):
            return None
        buckets = None
        if "num_buckets" in metadata:
            buckets = BucketSpec(
                metadata["num_buckets"],
                metadata["bucket_columns"],
                metadata["sort_columns"],
            )
        location = paths.qualify_path(self.spark, metadata["location"])
        return TableLayout(
            location, self.spark.table(f"{self.name}.{table}").schema, buckets
        )

    @contextmanager
    def replacing(self) -> Iterator["Replacement"]:
        """Stage replacement tables and swap them in one at a time if the block succeeds."""
        replacement = Replacement(self)
        try:
            yield replacement
            for table, staging_table in replacement.scratch_names.items():
                self._hand_over(staging_table, table)
        finally:
            for staging_table in replacement.scratch_names.values():
                self._run("DROP TABLE IF EXISTS IDENTIFIER(:table)", staging_table)

    def _hand_over(self, staging_table: str, table: str) -> None:
        old_layout = self.layout(table)
        new_layout = self.layout(staging_table)
        set_location_sql = "ALTER TABLE IDENTIFIER(:table) SET LOCATION :to"
        if old_layout and (old_layout.schema, old_layout.buckets) == (
            new_layout.schema,
            new_layout.buckets,
        ):
            self._run(set_location_sql, table, to=new_layout.location)
            return
        if self._describe(table).get("type") == "MANAGED":
            # Dropping a managed table deletes its files, so point it at an unused location first.
            self._run(set_location_sql, table, to=f"{new_layout.location}-vacated")
        self._run("DROP TABLE IF EXISTS IDENTIFIER(:table)", table)
        rename_sql = "ALTER TABLE IDENTIFIER(:table) RENAME TO IDENTIFIER(:to)"
        self._run(rename_sql, staging_table, to=f"{self.name}.{table}")

    def _describe(self, table: str) -> dict:
        if not self.has(table):
            return {}
        description = self._run(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", table
        )
        return json.loads(description.first()[0])

    def _run(self, statement: str, table: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": f"{self.name}.{table}", **params})


class Replacement:
    """Staging tables written within ``Database.replacing`` that have not been swapped in yet."""

    def __init__(self, database: Database):
        self.database = database
        self.scratch_names: dict[str, str] = {}

    def write(self, table: str, df: DataFrame, path: str, *, is_clean: bool) -> None:
        """Stage ``df`` as the replacement for ``table`` at ``path``, which must not exist yet."""
        database = self.database
        old_layout = self.database.layout(table)
        buckets = (
            old_layout and old_layout.buckets
            if database.buckets is None
            else database.buckets.get(table)
        )
        writer = df.write
        if buckets:
            writer = df.repartition(buckets.count, *buckets.columns).write
            writer = writer.bucketBy(buckets.count, *buckets.columns)
            writer = writer.sortBy(*buckets.order) if buckets.order else writer
        staging_table = self.scratch_names[table] = (
            f"incoming_{table}_{uuid.uuid4().hex[:12]}"
        )
        writer.saveAsTable(f"{database.name}.{staging_table}", "parquet", path=path)
        if is_clean:
            metadata = {"files": _files_digest(database.spark, path)}
            paths.write_metadata(
                database.spark, f"{path}/{CLEAN_METADATA_FILE}", metadata
            )


def as_database(spark: SparkSession, reference: object) -> Database | None:
    """Resolve a dataset or target to a ``Database``, or return None if it doesn't refer to one."""
    if isinstance(reference, str) and reference.startswith(SCHEME):
        return Database(spark, reference.removeprefix(SCHEME))
    return reference if isinstance(reference, Database) else None


def conform_to_layout(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Reorder and cast columns to match the target table's schema."""
    fields = layout.schema
    return df.select(
        *[
            named(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in fields
        ]
    )


def is_marked_clean(spark: SparkSession, location: str) -> bool:
    """Return whether a table was saved as clean and its file list is unchanged since."""
    metadata = paths.read_metadata(spark, f"{location}/{CLEAN_METADATA_FILE}")
    return metadata is not None and metadata["files"] == _files_digest(spark, location)


def _files_digest(spark: SparkSession, location: str) -> str:
    files = spark.read.schema("unread int").parquet(location).inputFiles()
    file_names = sorted(file.rpartition("/")[2] for file in files)
    return hashlib.sha256("\n".join(file_names).encode()).hexdigest()
