"""Validate raw CSV lines (the ``import_line`` feed) and parse them into typed rows.

A line is ``malformed`` if its quoting or field count is wrong, and a ``bad_value`` if an id or
price is not a plain numeric literal that fits its column type. Whitespace is not trimmed.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from gessolake.functions.csv_line import parse_value, split_fields, unquote
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, TEXT

HEADER = "header"
LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

LINEAGE_COLUMNS = ["line_id", "table_name", "file_name", "line_no"]


def validate_lines(
    lines: DataFrame, tables: Iterable[str] = CATALOGUE_SCHEMAS
) -> DataFrame:
    """Return the lines for ``tables`` with a ``status`` and their fields as string columns."""
    field_counts = {table: len(CATALOGUE_SCHEMAS[table]) for table in tables}
    expected_count = create_map(*map(lit, chain(*field_counts.items())))[
        col("table_name")
    ]
    status = (
        when(col("line_no") == 1, HEADER)
        .when(~array_size("fields").eqNullSafe(expected_count), MALFORMED)
        .when(_has_bad_value(field_counts), BAD_VALUE)
        .otherwise(LOADED)
    )
    field_columns = {
        f"field_{i}": unquote(get("fields", i))
        for i in range(max(field_counts.values()))
    }
    return (
        lines.filter(col("table_name").isin(*field_counts))
        .select(
            *LINEAGE_COLUMNS,
            "line_text",
            split_fields(col("line_text")).alias("fields"),
        )
        .withColumns(field_columns)
        .withColumn("status", status)
        .drop("fields")
    )


def _has_bad_value(tables: Iterable[str]) -> Column:
    """Return a predicate for invalid numbers. Tables share one check per position and data type."""
    tables_by_field = defaultdict(list)
    for table in tables:
        for i, field in enumerate(CATALOGUE_SCHEMAS[table]):
            if field.dataType != TEXT:
                tables_by_field[f"field_{i}", field.dataType].append(table)
    conditions = [
        col("table_name").isin(names)
        & isnotnull(column)
        & parse_value(col(column), dtype).isNull()
        for (column, dtype), names in tables_by_field.items()
    ]
    return reduce(or_, conditions)


def reject_missing_values(
    validated_lines: DataFrame, table: str, column: str
) -> DataFrame:
    """Reject a table's loaded lines as ``missing_<column>`` where ``column`` is null."""
    is_missing = _is_loaded(table) & isnull(
        f"field_{CATALOGUE_SCHEMAS[table].names.index(column)}"
    )
    status = when(is_missing, f"missing_{column}").otherwise(col("status"))
    return validated_lines.withColumn("status", status)


def _is_loaded(table: str) -> Column:
    return (col("table_name") == table) & (col("status") == LOADED)


def is_rejected() -> Column:
    """Return a predicate for validated lines that are neither loaded nor headers."""
    return ~col("status").isin(LOADED, HEADER)


def loaded_rows(
    validated_lines: DataFrame, table: str, *lineage_columns: str
) -> DataFrame:
    """Return a table's loaded lines as typed rows, followed by any ``lineage_columns``."""
    typed_columns = [
        col(f"field_{i}").try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(CATALOGUE_SCHEMAS[table])
    ]
    return validated_lines.filter(_is_loaded(table)).select(
        *typed_columns, *lineage_columns
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their lineage, raw text and rejection ``reason``."""
    reason = col("status").alias("reason")
    return validated_lines.filter(is_rejected()).select(
        *LINEAGE_COLUMNS, "line_text", reason
    )


def line_outcomes(table: str, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row per loaded or rejected line, with its ``status`` and any loaded values."""
    loaded_outcomes = loaded.select(
        "line_id", lit(LOADED).alias("status"), *CATALOGUE_SCHEMAS[table].names
    )
    rejected_outcomes = rejected.select("line_id", col("reason").alias("status"))
    return loaded_outcomes.unionByName(rejected_outcomes, allowMissingColumns=True)
