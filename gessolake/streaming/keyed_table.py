"""A merge-on-read table with incremental batch updates and lookups by key."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gessolake.operators.relations import union_by_name
from gessolake.sources.sinks import Versions, read_folders
from gessolake.streaming.fetching import HashedRows, fetch_matching_rows


class KeyedTable:
    """A table that writes one version per batch and merges versions on read using ``resolve``.

    Compaction is tiered: every ``compact_every``-th batch merges the versions since the last
    compaction, every ``compact_every``-th compaction merges those results, and so on. After
    n batches, a read opens about log n versions and each row has been written about log n times.

    ``resolve`` must reduce any set of rows to those to retain, regardless of order. The first
    column is the lookup key. Do not change ``compact_every`` for an existing table.
    """

    def __init__(
        self,
        versions: Versions,
        resolve: Callable[[DataFrame], DataFrame],
        compact_every: int = 4,
    ):
        if compact_every < 2:
            raise ValueError("a compaction takes at least two batches")
        self.versions = versions
        self.resolve = resolve
        self.compact_every = compact_every

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Replaying a committed batch is a no-op."""
        if self.versions.has(batch_id):
            return
        to_compact = self._parts(
            before=batch_id, since=batch_id + 1 - self._span(batch_id)
        )
        row_count = batch.count() + sum(
            version.read(batch.sparkSession).count() for version in to_compact
        )
        merged = union_by_name(
            [batch, *[version.read(batch.sparkSession) for version in to_compact]]
        )
        with self.versions.adding(batch_id) as folder:
            HashedRows.save(self.resolve(merged), folder, row_count)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        spark = self.versions.spark
        latest_version = max(self.versions.finished(), default=-1)
        version_dfs = [
            version.read(spark) for version in self._parts(before=latest_version + 1)
        ]
        if len(version_dfs) > 1:
            return self.resolve(union_by_name(version_dfs))
        return (
            version_dfs[0]
            if version_dfs
            else read_folders(spark, [], self.versions.schema)
        )

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the state of a materialised or cached batch's keys before it was applied."""
        return self.resolve(
            fetch_matching_rows(
                self._parts(before=batch_id), batch, self.versions.schema
            )
        )

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's version, including itself."""
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span

    def _parts(self, before: int, since: int = 0) -> list[HashedRows]:
        """Return the versions that cover the batches in ``[since, before)``."""
        versions = []
        while before > since:
            versions.append(
                HashedRows(self.versions.spark, self.versions.latest(before))
            )
            before -= self._span(before - 1)
        return versions
