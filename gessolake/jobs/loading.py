"""Jobs that ingest delivered CSV lines into typed tables and quarantine invalid lines.

Loaded tables have exactly their declared columns. Rejected lines keep their source, raw text and
rejection reason.
"""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gessolake.functions.columns import coalesce_zero
from gessolake.jobs.reports import count_report
from gessolake.operators.relations import union_by_name, pad_groups
from gessolake.operators.skew import lookup_join
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset, Target
from gessolake.sources.csv_folder import read_lines
from gessolake.sources.deliveries import (
    BAD_VALUE,
    LOADED,
    MALFORMED,
    validate_lines,
    is_rejected,
    line_outcomes,
    loaded_rows,
    rejected_lines,
)
from gessolake.sources.paths import qualify_path, table_path
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, COUNT, TEXT, columns
from gessolake.sources.sinks import Versions, read_folders, save_table
from gessolake.workspace import cached, materialise

QUARANTINE = "quarantine"
LEDGER = "ledger"
FILE_KEY = ["file_name", "table_name"]
LEDGER_SCHEMA = columns(
    file_name=TEXT, table_name=TEXT, n_loaded=COUNT, n_rejected=COUNT
)


def load_catalogue(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Load a full delivery into a new dataset of eight tables and ``quarantine.parquet``.

    The report is computed from the written data. For each table it counts loaded rows, rejected
    lines by reason, and null fields in the loaded rows.
    """
    source = Catalogue.open(spark, dataset)
    output_dir = source.output_folder(target, "loaded")
    saved = _save_tables(_stage_validated_lines(source.raw("import_line")), output_dir)

    def get_row_stats(table: str) -> DataFrame:
        n_nulls = sum(
            col(name).isNull().cast("int") for name in CATALOGUE_SCHEMAS[table].names
        )
        return saved[table].select(
            lit(table).alias("table_name"),
            lit(LOADED).alias("reason"),
            n_nulls.alias("nulls"),
        )

    lines_df = union_by_name(
        [
            *map(get_row_stats, CATALOGUE_SCHEMAS),
            saved[QUARANTINE].select("table_name", "reason"),
        ]
    )
    status_counts = [
        count_if(col("reason") == status).alias(f"n_{status}")
        for status in (LOADED, MALFORMED, BAD_VALUE)
    ]
    return (
        pad_groups(lines_df, "table_name", CATALOGUE_SCHEMAS)
        .groupBy("table_name")
        .agg(*status_counts, coalesce_zero(F.sum("nulls")).alias("n_null_fields"))
    )


def load_artwork_rows(
    spark: SparkSession, dataset: Dataset, target: str | None = None
) -> DataFrame:
    """Load only the artwork lines and return each line's status and loaded values."""
    source = Catalogue.open(spark, dataset)
    output_dir = source.output_folder(target, "loaded")
    with cached(validate_lines(source.raw("import_line"), ["artwork"])) as validated_df:
        loaded_df = materialise(loaded_rows(validated_df, "artwork", "line_id"))
        rejected_df = save_table(
            rejected_lines(validated_df), table_path(output_dir, QUARANTINE)
        )
    save_table(loaded_df.drop("line_id"), table_path(output_dir, "artwork"))
    return line_outcomes("artwork", loaded_df, rejected_df)


def load_csv_folder(
    spark: SparkSession, dataset: str, target: str | None = None
) -> DataFrame:
    """Load a directory of CSV files into eight typed tables and quarantine invalid lines.

    Files are read from ``<table>.csv`` or ``<table>/`` and must have a header and one record per
    line. The report counts rows written per table and occurrences of each rejected line per file.
    """
    source_dir = qualify_path(spark, os.fspath(dataset))
    output_dir = Catalogue.from_files(spark, source_dir, "csv").output_folder(
        target, "loaded"
    )
    if qualify_path(spark, output_dir).startswith(f"{source_dir}/"):
        raise ValueError(f"target {target} would write into the source folder")
    saved = _save_tables(
        _stage_validated_lines(read_lines(spark, source_dir)), output_dir
    )
    loaded_counts_df = count_report(
        {table: {"n_lines": saved[table]} for table in CATALOGUE_SCHEMAS}
    )
    group_cols = ["table_name", col("reason").alias("status"), "file_name", "line_text"]
    rejected_counts_df = (
        saved[QUARANTINE].groupBy(*group_cols).agg(count("*").alias("n_lines"))
    )
    return union_by_name(
        [rejected_counts_df, loaded_counts_df.withColumn("status", lit(LOADED))]
    )


def append_delivery(
    spark: SparkSession,
    dataset: Dataset,
    target: Target = None,
    *,
    feeds: Dataset | None = None,
) -> DataFrame:
    """Append delivered rows in a new snapshot and report row counts before and after.

    Artwork lines update works, so they are left to ``upsert_imported_works``. Undeclared columns
    are null in the new rows. Tables with no new rows are not copied; tables with new rows are no
    longer marked clean.
    """
    catalogue = Catalogue.open(spark, dataset)
    root = catalogue.destination(target, "appended")
    lines_df = Catalogue.open(spark, feeds or catalogue).raw("import_line")
    validated_df = _stage_validated_lines(
        lines_df.filter(col("table_name") != "artwork")
    )
    table_names_df = (
        validated_df.filter(col("status") == LOADED).select("table_name").distinct()
    )
    appended = {
        table: union_by_name([catalogue.raw(table), loaded_rows(validated_df, table)])
        for [table] in table_names_df.take(len(CATALOGUE_SCHEMAS))
    }
    outputs = appended | {QUARANTINE: rejected_lines(validated_df)}
    saved = catalogue.save_change(
        root, outputs, clean=catalogue.clean_tables - appended.keys()
    )
    return count_report(
        {
            table: {
                "n_before": catalogue.raw(table),
                "n_after": saved.get(table, catalogue.raw(table)),
            }
            for table in CATALOGUE_SCHEMAS
        }
    )


class ResumableLoad:
    """An incremental batch load that ingests each delivered file exactly once.

    Each batch commits its rows, rejected lines and ledger entries atomically. A run can therefore
    be interrupted at any point: uncommitted files remain pending for the next run.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.instalments = Versions(spark, f"{target}/instalments")

    def run(self, lines_df: DataFrame, max_files: int | None = None) -> None:
        """Load all pending files, or the first ``max_files`` of them by name."""
        self.load(lines_df, self.pending(lines_df), max_files)

    def pending(self, lines_df: DataFrame) -> DataFrame:
        """Return a materialised DataFrame of the delivered files not yet in the ledger."""
        files_df = (
            lines_df.filter(col("table_name").isin(*CATALOGUE_SCHEMAS))
            .select(*FILE_KEY)
            .distinct()
        )
        return materialise(files_df.join(self.ledger(), FILE_KEY, "left_anti"))

    def load(
        self, lines_df: DataFrame, files_df: DataFrame, max_files: int | None = None
    ) -> None:
        """Load ``pending`` files as one batch. ``max_files`` pushes a filter down to the scan."""
        if max_files is not None:
            files_df = files_df.orderBy(*FILE_KEY).limit(max_files)
            lines_df = lines_df.filter(
                col("file_name").isin([row[0] for row in files_df.take(max_files)])
            )
        if files_df.isEmpty():
            return
        validated_df = _stage_validated_lines(
            lookup_join(lines_df, files_df, FILE_KEY, "left_semi")
        )
        ledger_df = validated_df.groupBy(*FILE_KEY).agg(
            count_if(col("status") == LOADED).alias("n_loaded"),
            count_if(is_rejected()).alias("n_rejected"),
        )
        with self.instalments.adding() as batch_dir:
            _save_tables(validated_df, batch_dir, {LEDGER: ledger_df})

    def ledger(self) -> DataFrame:
        """Return the loaded and rejected line counts for every committed file."""
        return read_folders(self.spark, self._parts(LEDGER), LEDGER_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """Return all rows loaded so far into a catalogue table or ``quarantine``."""
        return read_folders(self.spark, self._parts(name), None)

    def catalogue(self) -> Catalogue:
        """Return the loaded tables as a ``Catalogue`` that other jobs can read."""
        return Catalogue(self.spark, self.table)

    def _parts(self, name: str) -> list[str]:
        return [
            table_path(batch_dir, name)
            for batch_dir in self.instalments.finished().values()
        ]


def load_catalogue_resumable(
    spark: SparkSession,
    dataset: Dataset,
    target: str | None = None,
    *,
    pilot_files: int = 5,
) -> DataFrame:
    """Load the delivered files not yet in ``target`` and return the full ledger.

    An initial load commits a pilot batch of ``pilot_files`` files first, so problems with the
    target surface before most of the work is done. Read the tables through ``ResumableLoad``.
    """
    source = Catalogue.open(spark, dataset)
    loader = ResumableLoad(spark, source.output_folder(target, "loaded"))
    lines_df = source.raw("import_line")
    pending_df = loader.pending(lines_df)
    if pilot_files and not loader.instalments.finished():
        loader.load(lines_df, pending_df, pilot_files)
        pending_df = pending_df.join(loader.ledger(), FILE_KEY, "left_anti")
    loader.load(lines_df, pending_df)
    return loader.ledger()


def _stage_validated_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines once and stage them partitioned by table to allow partition pruning."""
    validated_df = validate_lines(lines_df).withColumn(
        "line_text", when(is_rejected(), col("line_text"))
    )
    return materialise(validated_df, partition_by=["table_name"])


def _save_tables(
    validated_df: DataFrame,
    output_dir: str,
    extra_tables: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    tables = {table: loaded_rows(validated_df, table) for table in CATALOGUE_SCHEMAS}
    tables |= {QUARANTINE: rejected_lines(validated_df), **(extra_tables or {})}
    writes = [
        partial(save_table, df, table_path(output_dir, name))
        for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(validated_df.sparkSession, writes), strict=True)
    )
