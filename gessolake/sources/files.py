"""Read and write catalogue tables as CSV, JSON Lines, ORC or Parquet using their declared schemas.

All values survive a round trip, except that CSV reads empty strings back as null.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, json_object_keys
from pyspark.sql.types import StructField, StructType

from gessolake.sources.paths import first_file
from gessolake.sources.schemas import (
    TEXT,
    conform_to_schema,
    require_columns,
    get_schema,
)

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    "csv": CSV_DIALECT,
    "json": {"ignoreNullFields": False},
    "orc": {},
    "parquet": {},
}

# Compressed text files are not splittable, so limit the number of records per file.
COMPRESSED_TEXT_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "zlib.compress.level": "BEST_SPEED",
}

# JSON input with more distinct keys than this is rejected as non-tabular.
MAX_COLUMNS = 10_000


def write_files(
    df: DataFrame, path: str, file_format: str, *, compression: str | None = None
) -> None:
    """Write a table to a new folder, in the dialect that ``read_files`` expects."""
    _check_format(file_format)
    options = WRITE_OPTIONS[file_format]
    if compression:
        options = options | {"compression": compression}
        options |= COMPRESSED_TEXT_OPTIONS if file_format in ("csv", "json") else {}
    df.write.format(file_format).options(**options).save(path)


def read_files(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table, failing on missing required columns or malformed records.

    Types are not inferred: extra CSV and JSON columns are read as strings. ``multi_line`` makes
    CSV files unsplittable, so disable it if no values contain line breaks.
    """
    _check_format(file_format)
    if file_format == "csv":
        return conform_to_schema(table, _read_csv(spark, table, path, multi_line))
    if file_format == "json":
        return _read_json(spark, table, path)
    fingerprint = first_file(spark, path)
    schema = (
        _stored_schema(spark, path, file_format, fingerprint) if fingerprint else None
    )
    return conform_to_schema(table, spark.read.load(path, file_format, schema))


@lru_cache(maxsize=256)
def _stored_schema(
    spark: SparkSession, path: str, file_format: str, witness: tuple
) -> StructType:
    """Return the file schema, cached because reading it triggers a Spark job.

    ``witness`` is a file fingerprint that invalidates the cached schema when it changes.
    """
    return spark.read.load(path, file_format).schema


def _read_csv(
    spark: SparkSession, table: str, path: str, multi_line: bool
) -> DataFrame:
    options = CSV_DIALECT | {"multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    declared = {field.name: field for field in get_schema(table)}
    schema = StructType(
        [declared.get(name, StructField(name, TEXT)) for name in header]
    )
    # With enforceSchema disabled, each file's header is validated against the first file's.
    return spark.read.options(**options, mode="FAILFAST", enforceSchema=False).csv(
        path, schema
    )


def _read_json(spark: SparkSession, table: str, path: str) -> DataFrame:
    # Records may omit null fields, so the columns are the union of keys across all records.
    keys = (
        spark.read.text(path)
        .select(explode_outer(json_object_keys("value")))
        .distinct()
    )
    column_names = sorted(
        key for [key] in keys.take(MAX_COLUMNS + 2) if key is not None
    )
    if len(column_names) > MAX_COLUMNS:
        raise ValueError(f"table {table!r} has more than {MAX_COLUMNS} columns")
    if column_names:
        require_columns(table, column_names)
    declared = get_schema(table)
    extra_fields = [
        StructField(name, TEXT) for name in column_names if name not in declared.names
    ]
    schema = StructType([*declared, *extra_fields])
    return spark.read.options(mode="FAILFAST").json(path, schema)


def _check_format(file_format: str) -> None:
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(WRITE_OPTIONS)}"
        )
