"""Shared helpers for corpus operators: table access, document keys and column expressions.

A document is identified by ``doc_id`` and ``text``. Null text is treated as empty, and a null id
sorts before all others. Rows with the same id but different texts are distinct documents.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from gessolake.functions.columns import named, unique_column_name
from gessolake.operators.duplicates import dedupe
from gessolake.sources import paths
from gessolake.workspace import MIN_PARTITION_BYTES, estimated_bytes


def read_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """Read ``<dataset>/<table>.parquet``."""
    return spark.read.parquet(paths.table_path(dataset, table))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it is too small for its scan to use all available cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = estimated_bytes(df) // MIN_PARTITION_BYTES
    return (
        df.repartition(min(num_partitions, cores))
        if 1 < num_partitions < 4 * cores
        else df
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Sanitise text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def document_key() -> Column:
    """Return a compact, non-null document key that sorts by ``doc_id``, then by text hash."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def keep_documents(docs: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and semi-join them to the single column of ``keys``."""
    key_col = unique_column_name("_key", docs.columns)
    # Match the key types exactly so the join reuses the deduplication shuffle.
    deduped = dedupe(
        docs.withColumn(key_col, key.cast(keys.schema[0].dataType)), [key_col]
    )
    return deduped.join(keys.toDF(key_col), key_col, "left_semi").drop(key_col)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Select the fields of ``row``, then ``added_cols``, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*[col("row")[name].alias(name) for name in fields], *added_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a table of model parameters. Unlike ``createDataFrame``, starts no Python worker."""
    rows_literal = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def with_interval_index(
    df: DataFrame, output_col: str, value_col: str, starts: Column, max_intervals: int
) -> DataFrame:
    """Add ``output_col``, the index of the last element of ``starts`` that is <= ``value_col``.

    ``starts`` must be ascending and have at most ``max_intervals`` elements. The binary search is
    unrolled so that it stays within Spark's code generation.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max(max_intervals - 1, 1).bit_length())):
        candidate = col(output_col) + (1 << bit)
        can_advance = get(starts, candidate) <= col(value_col)
        df = df.withColumn(
            output_col, when(can_advance, candidate).otherwise(col(output_col))
        )
    return df
