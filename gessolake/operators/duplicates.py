"""Deterministic deduplication.

Rows with the same key are ordered by their remaining columns from left to right, nulls first, so
the result is independent of input order and partitioning. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct
from pyspark.sql.types import StructField

from gessolake.functions.columns import is_sortable, named, sort_key, unique_column_name
from gessolake.operators.windows import number_rows


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    keep_last: bool = False
) -> DataFrame:
    """Keep the first row per key in sort order, or the last if ``keep_last`` is set.

    Columns in ``order`` are compared first. Map-side aggregation reduces each key to one row per
    task before the shuffle, regardless of the number of duplicates.
    """
    fields = _ordering_fields(df, keys, order)
    if not fields:
        return df.distinct()
    row = struct(*[named(field.name) for field in fields])
    if all(is_sortable(field.dataType) for field in fields):
        selected_row = F.max(row) if keep_last else F.min(row)
    else:
        ordering = struct(*[sort_key(field) for field in fields])
        selected_row = max_by(row, ordering) if keep_last else min_by(row, ordering)
    deduped = df.groupBy(*keys).agg(selected_row.alias("_row"))
    return deduped.select(
        *[
            name if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        ]
    )


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    name: str = "copy_no",
    total: str | None = "n_copies",
) -> DataFrame:
    """Add a row number and a row count per key. Row 1 is the one ``dedupe`` keeps by default."""
    ordering = [sort_key(field) for field in _ordering_fields(df, keys, order)] or keys
    return number_rows(df, keys, ordering, name, total=total)


def drop_nth_duplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), n: int = 2
) -> DataFrame:
    """Drop only the ``n``-th row of each key. Unlike ``dedupe``, this is not idempotent."""
    row_num_col = unique_column_name("copy_no", df.columns)
    return (
        number_duplicates(df, keys, order, row_num_col, None)
        .filter(col(row_num_col) != n)
        .drop(row_num_col)
    )


def _ordering_fields(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[StructField]:
    remaining_cols = [
        name for name in df.columns if name not in keys and name not in order
    ]
    return [df.schema[name] for name in [*order, *remaining_cols]]
