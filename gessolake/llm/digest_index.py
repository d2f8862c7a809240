"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per
digest and checked against the index with a sort-merge anti-join, and new digests are appended. Only
the batch's digests are shuffled, never the texts or the index itself, regardless of its size.
"""

import hashlib
import string
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from gessolake.llm.corpus import keep_documents, text_or_empty
from gessolake.operators.skew import lookup_join
from gessolake.session import shuffle_partitions
from gessolake.sources import paths
from gessolake.workspace import materialise, new_scratch_path, partitions_for


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest of the text after lowercasing ASCII letters only."""
    text = text_or_empty(text)
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(ascii_lowered), 256))


class DigestIndex:
    """Persistent mapping from each ingested text's digest to the id of the retained document.

    The index is stored in ``folder`` and can be reopened from any session. ``buckets`` applies only
    on creation; when a bucket grows too large for one task, use ``copy_to`` to rebucket the index.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)
        existing_paths = paths.matching(spark, f"{folder}/buckets-*")
        new_path = f"{folder}/buckets-{buckets or shuffle_partitions(spark)}"
        location = paths.qualify_path(
            spark, existing_paths[0] if existing_paths else new_path
        )
        self.buckets = int(location.rpartition("-")[2])
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        if not existing_paths:
            paths.create_marker(spark, f"{location}/_INDEX")
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )

    def close(self) -> None:
        """Drop the index table from the session catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index a batch's new texts and return the deduplication result for each document.

        Returns ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (the batch's row count for that
        digest) and ``kept``. Indexed texts keep their existing ``keep_id``; among new duplicates,
        the largest id is retained. The operation is idempotent: rerunning a batch, such as after a
        crash, adds only missing entries and returns the same result.

        Texts are hashed in full, and null text is treated as empty. A null id ranks below all
        others. Rows with the same id and digest all count towards ``group_size`` but are reported
        once. An empty batch is a no-op, and extra columns are ignored.
        """
        doc_id = col("doc_id").cast("long").alias("doc_id")
        doc_digests = materialise(
            docs.groupBy(doc_id, text_digest().alias("digest")).count()
        )
        groups = doc_digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
        )
        self._append(self.unknown(groups).select("digest", "keep_id"))
        retained = materialise(
            groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return lookup_join(doc_digests, retained, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", is_kept
        )

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def copy_to(self, folder: str, buckets: int | None = None) -> None:
        """Merge all entries into the index in ``folder``, creating it with ``buckets`` if needed.

        Each batch adds a file per bucket; copying to a new index compacts them to one per bucket.
        An interrupted copy is safe to retry. If a digest is in both indexes, the target's is kept.
        """
        if paths.qualify_path(self.spark, folder) == self.folder:
            raise ValueError("an index can't be copied to its own folder")
        with closing(
            DigestIndex(self.spark, folder, buckets or self.buckets)
        ) as target:
            target._append(target.unknown(self.entries()))

    def _append(self, entries: DataFrame) -> None:
        """Append the entries as one sorted file per bucket."""
        entries.repartition(self.buckets, "digest").write.insertInto(self.table)


def find_exact_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Run ``DigestIndex.admit`` on the index at ``index_path``, or on a new scratch index."""
    spark = docs.sparkSession
    folder = index_path or new_scratch_path(spark, "digest-index")
    with closing(DigestIndex(spark, folder, partitions_for(docs))) as digest_index:
        return digest_index.admit(docs)


def drop_exact_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Return the full rows of the documents retained by ``find_exact_copies``.

    Each text appears once. Among rows with the same id and digest, the smallest row is kept.
    """
    retained = find_exact_copies(docs, index_path).filter("kept")
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    return keep_documents(docs, retained.select(struct("doc_id", "digest")), key)
