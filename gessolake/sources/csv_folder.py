"""Read a folder of CSV files as raw lines, splitting large files for parallel reads."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from gessolake.operators.skew import lookup_join
from gessolake.sources import paths
from gessolake.sources.schemas import FEED_SCHEMAS
from gessolake.workspace import materialise

# The first path segment gives the table name: artwork.csv, artwork/... or table_name=artwork/...
TABLE_NAME_PATTERN = r"^(?:table_name=)?([^/.]*)"

_SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` into the ``import_line`` schema, including empty lines.

    ``file_name`` is the path relative to the folder. Spark reads large files in splits and provides
    no line numbers, so they are derived from a running total of split line counts within each file.
    ``line_id`` is unique but does not imply any ordering.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    depth = len(re.findall("[^/]+", paths.qualify_path(spark, folder)))
    lines = materialise(
        spark.read.text(folder, recursiveFileLookup=True).select(
            monotonically_increasing_id().alias("line_id"),
            regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("line_id").alias("first"), count("*").alias("n")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *_SPLIT_KEYS,
        (running_total - col("n") + 1 - col("first")).alias("shift"),
        regexp_extract("file_name", TABLE_NAME_PATTERN, 1).alias("table_name"),
    )
    numbered_lines = lookup_join(lines, materialise(offsets), _SPLIT_KEYS)
    numbered_lines = numbered_lines.withColumn("line_no", col("line_id") + col("shift"))
    return numbered_lines.select(*FEED_SCHEMAS["import_line"].names)
