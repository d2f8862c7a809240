"""Look up a batch's keys in a large table using partition pruning and predicate pushdown.

Rows are bucketed by key hash and stored in hash order in small Parquet pages. A lookup opens only
the buckets for the batch's keys and pushes their hashes down to the scan, which skips all other
pages. It therefore reads about one page per key, regardless of key distribution.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from gessolake.functions.columns import unique_column_name
from gessolake.operators.relations import union_by_name
from gessolake.operators.skew import lookup_join
from gessolake.sources import paths
from gessolake.sources.sinks import read_folders

# A bucket is roughly one file. A key lookup reads one page from each file in its bucket.
BUCKET_ROWS, PAGE_ROWS = 1_000_000, 500

# Keys are pushed down in bounded IN lists; longer lists would nest too deeply in Parquet's filter.
KEYS_PER_LIST, KEYS_PER_SCAN = 256, 2_048

# Above this limit, a batch's buckets are fully scanned instead of collecting all keys to the driver.
MAX_LISTED_KEYS = 65_536

# By default, Spark pushes down only the min and max of an IN list with more than ten values.
FETCH_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST)}

LAYOUT_METADATA_FILE = "_LAYOUT.json"


class HashedRows:
    """A write-once table, bucketed and sorted by the hash of its first column."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = paths.read_metadata(spark, f"{folder}/{LAYOUT_METADATA_FILE}")
        if layout is None:
            raise ValueError(
                f"{folder} is not laid out by key; start the stream on a new target"
            )
        self.stored = StructType.fromJson(layout["schema"])
        self.schema, self.hash_name = self.stored[:-1], self.stored.names[-1]
        self.size = layout["size"]
        self.buckets = layout["buckets"]
        self.empty = set(layout["empty"])
        self.prefix = f"{folder}/{layout['column']}="

    @classmethod
    def save(cls, rows: DataFrame, folder: str, size: int) -> "HashedRows":
        """Write about ``size`` rows in hash buckets, rebalancing skewed buckets across tasks."""
        spark = rows.sparkSession
        num_buckets = max(1, -(-size // BUCKET_ROWS))
        hash_col, bucket_col = (
            unique_column_name(name, rows.columns) for name in ("key_hash", "bucket")
        )
        hashed = rows.withColumn(hash_col, xxhash64(rows.columns[0]))
        bucketed = hashed.withColumn(bucket_col, _bucket(col(hash_col), num_buckets))
        writer = (
            bucketed.hint("rebalance", bucket_col)
            .sortWithinPartitions(bucket_col, hash_col)
            .write
        )
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
            bucket_col
        ).parquet(folder)

        non_empty = {
            int(path.rpartition("=")[2])
            for path in paths.matching(spark, f"{folder}/*=*")
        }
        layout = {
            "schema": hashed.schema.jsonValue(),
            "size": size,
            "column": bucket_col,
        }
        layout |= {
            "buckets": num_buckets,
            "empty": sorted(set(range(num_buckets)) - non_empty),
        }
        paths.write_metadata(spark, f"{folder}/{LAYOUT_METADATA_FILE}", layout)
        return cls(spark, folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""
        return self._scan(spark, range(self.buckets))

    def scans_for(
        self, hashes: DataFrame, collected_hashes: list[int] | None
    ) -> list[DataFrame]:
        """Return disjoint scans that cover all rows with the given key hashes.

        ``collected_hashes`` is a driver-side copy of ``hashes``, or None if there are too many.
        """
        spark = hashes.sparkSession
        if collected_hashes is None:
            bucket_ids = hashes.select(_bucket(hashes[0], self.buckets)).distinct()
            return [
                self._scan(
                    spark, [bucket_id for [bucket_id] in bucket_ids.take(self.buckets)]
                )
            ]
        if len(collected_hashes) * PAGE_ROWS >= self.size:
            return [self._scan(spark, map(self._bucket_of, collected_hashes))]
        return [
            self._scan(
                spark,
                map(self._bucket_of, chunk),
                _build_in_predicate(self.hash_name, chunk),
            )
            for chunk in _split_into_chunks(sorted(collected_hashes), KEYS_PER_SCAN)
        ]

    def _scan(
        self, spark: SparkSession, buckets: Iterable[int], test: str = "true"
    ) -> DataFrame:
        folders = [
            f"{self.prefix}{bucket_id}"
            for bucket_id in sorted(set(buckets) - self.empty)
        ]
        return (
            read_folders(spark, folders, self.stored).filter(test).drop(self.hash_name)
        )

    def _bucket_of(self, key_hash: int) -> int:
        return (key_hash % 2**64 >> 32) * self.buckets >> 32


def fetch_matching_rows(
    tables: Sequence[HashedRows], batch: DataFrame, schema: StructType
) -> DataFrame:
    """Return rows whose key occurs in a materialised or cached ``batch``. Matching is null-safe."""
    key_field = schema[0]
    empty_df = read_folders(batch.sparkSession, [], schema)
    if not tables:
        return empty_df
    keys = batch.select(col(key_field.name).cast(key_field.dataType)).distinct()
    hashes = keys.select(xxhash64(key_field.name))
    first_hashes = [key_hash for [key_hash] in hashes.take(MAX_LISTED_KEYS + 1)]
    collected_hashes = (
        list(set(first_hashes)) if len(first_hashes) <= MAX_LISTED_KEYS else None
    )
    candidates = union_by_name(
        [
            empty_df,
            *[
                scan
                for table in tables
                for scan in table.scans_for(hashes, collected_hashes)
            ],
        ]
    )
    return lookup_join(candidates, keys, key_field.name, "left_semi", nulls_match=True)


def _bucket(key_hash: Column, buckets: int) -> Column:
    """Assign buckets by hash range, so a key never matches a page in another bucket."""
    return shiftright(shiftrightunsigned(key_hash, 32) * buckets, 32)


def _build_in_predicate(column: str, values: list[int]) -> str:
    in_lists = (
        ", ".join(map(str, chunk))
        for chunk in _split_into_chunks(values, KEYS_PER_LIST)
    )
    return " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists)


def _split_into_chunks(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
