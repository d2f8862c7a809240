"""Access a dataset's tables by name, either as stored (raw) or deduplicated (clean)."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gessolake.operators.duplicates import dedupe, drop_nth_duplicate
from gessolake.operators.skew import lookup_join, aggregate_per_key
from gessolake.session import run_concurrently
from gessolake.sources import paths
from gessolake.sources.database import (
    Database,
    as_database,
    conform_to_layout,
    is_marked_clean,
)
from gessolake.sources.files import read_files
from gessolake.sources.schemas import (
    CATALOGUE_SCHEMAS,
    FEED_SCHEMAS,
    KEYS,
    conform_to_schema,
    get_schema,
)
from gessolake.sources.sinks import Versions, save_table
from gessolake.workspace import new_scratch_path

DEDUPED_TABLES = ["artwork", "product_size", "work_subject", "image_link"]
CLEANED_TABLES = [*DEDUPED_TABLES, "museum_hours"]
INVALID_HOURS_COPY = 2

# Records the locations of a snapshot's unchanged tables and which tables are already clean.
# Cleaning opening hours is not idempotent: running it again would drop more rows.
SNAPSHOT_METADATA_FILE = "_SNAPSHOT.json"

# Snapshots accumulate, so use stronger compression unless the session sets a codec.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
SNAPSHOT_CODEC = "zstd"

# Marker file indicating that all tables in a folder are clean.
CLEAN_MARKER = "_CLEAN"


class Catalogue:
    """The tables of one dataset. Each table is loaded and its schema validated on first use."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        *,
        folder: str | None = None,
        is_clean: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.clean_tables = set(CLEANED_TABLES if is_clean else [])
        self.database: Database | None = None
        self.locations: dict[str, str] = {}
        # Explicit schemas for Parquet tables whose schema can't be inferred from the files alone.
        self.schemas: dict[str, StructType] = {}
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, dataset: Dataset) -> Catalogue:
        """Open a folder of ``<table>.parquet`` entries, its latest snapshot, or a database."""
        if isinstance(dataset, Catalogue):
            return dataset
        if database := as_database(spark, dataset):
            return cls.from_database(spark, database.name)
        root = os.fspath(dataset)
        return cls.from_files(spark, Versions(spark, root).latest() or root, "parquet")

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str,
        *,
        multi_line: bool = True,
    ) -> Catalogue:
        """Open a folder of ``<table>.csv``, ``.json``, ``.orc`` or ``.parquet`` entries."""
        folder = paths.qualify_path(spark, os.fspath(folder))
        metadata = (
            paths.read_metadata(spark, f"{folder}/{SNAPSHOT_METADATA_FILE}") or {}
        )
        default_locations = {
            table: paths.table_path(folder, table, file_format)
            for table in CATALOGUE_SCHEMAS | FEED_SCHEMAS
        }
        locations = default_locations | metadata.get("unchanged", {})
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in metadata.get("schemas", {}).items()
        }

        def read_table(table: str) -> DataFrame:
            path = locations[table]
            if not paths.exists(spark, path):
                raise FileNotFoundError(f"dataset {folder} has no table {table!r}")
            if table in schemas:
                return spark.read.schema(schemas[table]).parquet(path)
            return read_files(
                spark, table, path, path.rpartition(".")[2], multi_line=multi_line
            )

        is_clean = paths.exists(spark, f"{folder}/{CLEAN_MARKER}")
        catalogue = cls(spark, read_table, folder=folder, is_clean=is_clean)
        catalogue.clean_tables.update(metadata.get("clean", []))
        catalogue.locations, catalogue.schemas = locations, schemas
        return catalogue

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        *,
        is_clean: bool = False,
    ) -> Catalogue:
        """Build a catalogue from existing DataFrames. Only the tables a job reads are required."""

        def read_table(table: str) -> DataFrame:
            if table not in frames:
                raise FileNotFoundError(f"dataset has no table {table!r}")
            return frames[table]

        return cls(spark, read_table, is_clean=is_clean)

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: str, *, is_clean: bool = False
    ) -> Catalogue:
        """Open the tables and views of a database in the session catalog.

        Tables saved as clean are detected automatically; ``is_clean`` treats all tables as clean.
        """
        db = Database(spark, database)
        catalogue = cls(spark, db.read, is_clean=is_clean)
        catalogue.database, table_names = db, list(CATALOGUE_SCHEMAS | FEED_SCHEMAS)
        layouts = run_concurrently(
            spark, [partial(db.layout, table) for table in table_names]
        )
        for table, layout in zip(table_names, layouts, strict=True):
            if layout:
                catalogue.locations[table], catalogue.schemas[table] = (
                    layout.location,
                    layout.schema,
                )
                if is_marked_clean(spark, layout.location):
                    catalogue.clean_tables.add(table)
        return catalogue

    def has(self, table: str) -> bool:
        """Return whether the dataset contains the table."""
        try:
            self.raw(table)
        except FileNotFoundError:
            return False
        return True

    def raw(self, table: str) -> DataFrame:
        """Return all rows and columns of a table as stored."""
        if table not in self._opened:
            get_schema(table)
            self._opened[table] = conform_to_schema(table, self._read(table))
        return self._opened[table]

    def clean(self, table: str) -> DataFrame:
        """Return a table after deduplication.

        Works, offers, tags and images keep the row that sorts first for each key. Opening hours
        drop only the second row per museum and day. Artists, museums and canvas sizes are
        unchanged.
        """
        df = self.raw(table)
        if table in self.clean_tables:
            return df
        if table == "museum_hours":
            return drop_nth_duplicate(df, KEYS[table], n=INVALID_HOURS_COPY)
        if table in ("product_size", "work_subject"):
            # These tables are usually joined on work id next, and that join can reuse this shuffle.
            return aggregate_per_key(df, ["work_id"], partial(dedupe, keys=KEYS[table]))
        return dedupe(df, KEYS[table]) if table in DEDUPED_TABLES else df

    def one_per_key(self, table: str) -> DataFrame:
        """Return one row per non-null key, for joins that must not fan out."""
        return dedupe(self.raw(table).dropna(subset=KEYS[table]), KEYS[table])

    def clean_for(self, table: str, works: DataFrame) -> DataFrame:
        """Filter a table to the work ids in ``works`` (null-safe), then deduplicate those rows."""
        work_ids = works.select("work_id").distinct()
        df = lookup_join(
            self.raw(table), work_ids, "work_id", "left_semi", nulls_match=True
        )
        return df if table in self.clean_tables else dedupe(df, KEYS[table])

    def check(self) -> Catalogue:
        """Open all eight catalogue tables, raising an error if any lacks a required column."""
        run_concurrently(
            self.spark, [partial(self.raw, table) for table in CATALOGUE_SCHEMAS]
        )
        return self

    def create_views(self) -> None:
        """Register each table as the temporary views ``<table>`` and ``clean_<table>``."""
        for table in CATALOGUE_SCHEMAS:
            self.raw(table).createOrReplaceTempView(table)
            self.clean(table).createOrReplaceTempView(f"clean_{table}")

    def output_folder(self, target: str | None, purpose: str) -> str:
        """Resolve a job's output folder: ``target`` if given, else a new shared scratch folder.

        Rejects a target that is a source table's location, its parent folder or a path inside it.
        A snapshot root folder is allowed, since jobs only append to it.
        """
        if target is None:
            return new_scratch_path(self.spark, purpose)
        if as_database(self.spark, target):
            raise ValueError(
                "this job changes no table, so its target must be a folder"
            )
        target = os.fspath(target)
        target_path = paths.qualify_path(self.spark, target)
        for location in self.locations.values():
            parent, _, name = location.rpartition("/")
            table_prefix = f"{parent}/{name.partition('.')[0]}."
            if target_path == parent or f"{target_path}/".startswith(
                (table_prefix, f"{location}/")
            ):
                raise ValueError(f"target {target} would write into the source dataset")
        return target

    def destination(self, target: Target, purpose: str) -> str | Database:
        """Resolve a change's target to an ``output_folder`` or a database, created if missing."""
        database = as_database(self.spark, target)
        if database is None:
            return self.output_folder(target, purpose)
        return (
            database
            if database.exists()
            else database.create(new_scratch_path(self.spark, purpose))
        )

    def save_change(
        self,
        root: str | Database,
        frames: Mapping[str, DataFrame],
        *,
        clean: Iterable[str],
    ) -> dict[str, DataFrame]:
        """Write a new snapshot containing ``frames`` to ``root`` and return the saved DataFrames.

        A DataFrame named after a table replaces it; any other, such as quarantined rows, is saved
        alongside the tables. ``clean`` lists the tables that are clean after the change. The
        snapshot references the existing files of unchanged tables and copies only those without
        files, such as views. For a folder, the whole change is committed atomically.

        For a database, the snapshot is written to its folder and the new tables are then swapped in
        one at a time. If the database is the source dataset, other tables are left untouched.
        """
        if isinstance(root, Database):
            return self._save_to_database(root, frames, set(clean))
        tables_to_copy = [
            name
            for name in CATALOGUE_SCHEMAS | FEED_SCHEMAS
            if name not in self.locations | dict(frames)
        ]
        outputs = {
            table: self.raw(table) for table in tables_to_copy if self.has(table)
        } | dict(frames)
        save = partial(
            save_table, compression=self.spark.conf.get(CODEC_SETTING, SNAPSHOT_CODEC)
        )
        saved = self._add_snapshot(
            root, outputs, clean, lambda _, df, path: save(df, path)
        )
        return {name: saved[name] for name in frames}

    def _save_to_database(
        self, database: Database, frames: Mapping[str, DataFrame], clean: set[str]
    ) -> dict[str, DataFrame]:
        outputs = dict(frames)
        if self.database and self.database.name.lower() == database.name.lower():
            # Preserve each table's layout unless the database specifies new bucketing.
            for table in (
                CATALOGUE_SCHEMAS.keys() & frames.keys()
                if database.buckets is None
                else ()
            ):
                layout = database.layout(table)
                if layout is None:
                    raise ValueError(
                        f"{database.name}.{table} is no unpartitioned Parquet table, so it can't "
                        "be replaced at a stroke; save the change to a folder or another database"
                    )
                outputs[table] = conform_to_layout(frames[table], layout)
        else:
            outputs = {
                table: self.raw(table) for table in CATALOGUE_SCHEMAS if self.has(table)
            } | outputs

        with database.replacing() as replacement:

            def write_table(name: str, df: DataFrame, path: str) -> DataFrame | None:
                if name in CATALOGUE_SCHEMAS:
                    return replacement.write(name, df, path, is_clean=name in clean)
                return save_table(df, path)

            saved = self._add_snapshot(database.folder(), outputs, clean, write_table)
        return {
            name: database.read(name) if name in CATALOGUE_SCHEMAS else saved[name]
            for name in frames
        }

    def _add_snapshot(
        self,
        root: str,
        frames: Mapping[str, DataFrame],
        clean: Iterable[str],
        write_table: Callable,
    ) -> dict[str, DataFrame]:
        with Versions(self.spark, root).adding() as folder:
            write_actions = [
                partial(write_table, name, df, paths.table_path(folder, name))
                for name, df in frames.items()
            ]
            saved = dict(
                zip(frames, run_concurrently(self.spark, write_actions), strict=True)
            )
            unchanged = {
                table: path
                for table, path in self.locations.items()
                if table not in frames
            }
            schemas = {
                t: self.schemas[t].jsonValue() for t in unchanged if t in self.schemas
            }
            metadata = {
                "unchanged": unchanged,
                "schemas": schemas,
                "clean": sorted(clean),
            }
            paths.write_metadata(
                self.spark, f"{folder}/{SNAPSHOT_METADATA_FILE}", metadata
            )
        return saved


Dataset = str | os.PathLike | Catalogue | Database
Target = str | os.PathLike | Database | None
