"""Import and export all eight tables as directories of CSV, JSON Lines, ORC or Parquet files.

A directory has one ``<table>.<format>`` entry per table, either a file or a directory of files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gessolake.jobs.reports import count_report
from gessolake.session import run_concurrently
from gessolake.sources.catalogue import Catalogue, Dataset
from gessolake.sources.files import write_files
from gessolake.sources.paths import table_path
from gessolake.sources.schemas import CATALOGUE_SCHEMAS
from gessolake.sources.sinks import save_table


def load_tables(
    spark: SparkSession,
    dataset: str,
    target: str | None = None,
    *,
    file_format: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Load a dataset of ``file_format`` files into typed Parquet tables and return row counts.

    Nothing is written unless every table exists and has its required columns. If no CSV value
    contains a line break, ``multi_line=False`` lets Spark split a large file across tasks.
    """
    catalogue = Catalogue.from_files(
        spark, dataset, file_format, multi_line=multi_line
    ).check()
    output_dir = catalogue.output_folder(target, "loaded")
    writes = [
        partial(save_table, catalogue.raw(name), table_path(output_dir, name))
        for name in CATALOGUE_SCHEMAS
    ]
    saved = zip(CATALOGUE_SCHEMAS, run_concurrently(spark, writes), strict=True)
    return count_report({table: {"n_rows": df} for table, df in saved})


def export_tables(
    spark: SparkSession,
    dataset: Dataset,
    target: str,
    *,
    file_format: str = "csv",
    compression: str | None = None,
) -> DataFrame:
    """Export the stored tables as files that ``load_tables`` can read and return row counts.

    CSV and JSON use several times the storage of the tables unless ``compression`` specifies a
    codec such as ``gzip``. On load, the codec is inferred from each file's extension.
    """
    catalogue = Catalogue.open(spark, dataset).check()
    output_dir = catalogue.output_folder(target, "exported")

    def export_table(table: str) -> None:
        path = table_path(output_dir, table, file_format)
        write_files(catalogue.raw(table), path, file_format, compression=compression)

    run_concurrently(
        spark, [partial(export_table, table) for table in CATALOGUE_SCHEMAS]
    )
    return count_report(
        {table: {"n_rows": catalogue.raw(table)} for table in CATALOGUE_SCHEMAS}
    )
