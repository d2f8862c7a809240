"""Table sinks that never overwrite, move or delete files.

A write-once table is a plain Parquet folder (``save_table``). A table that is replaced, appended to
or resumed uses a ``Versions``: each write goes to a new subfolder, which becomes visible only
once its commit marker exists. An interrupted write therefore has no effect on readers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gessolake.sources import paths

COMMIT_MARKER = "_FINISHED"
VERSION_DIGITS = 9


def save_table(df: DataFrame, target: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and return the saved rows."""
    df.write.mode("errorifexists").parquet(target, compression=compression)
    return read_folders(df.sparkSession, [target], df.schema)


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet folders. Given a schema but no folders, return an empty DataFrame."""
    if folders:
        return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)
    if schema is None:
        raise FileNotFoundError("the table has no finished version")
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


class Versions:
    """Table versions stored as numbered subfolders of ``root``, visible only once committed.

    Read only the latest version when each is a full snapshot, or all versions when each appends
    rows. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = schema

    def finished(self, before: int | None = None, since: int = 0) -> dict[int, str]:
        """Map committed versions to their folders, oldest first, optionally within a range.

        Only folders that share the range's leading digits are checked, so a narrow range stays
        cheap regardless of the number of versions.
        """
        requested = range(
            max(since, 0), 10**VERSION_DIGITS if before is None else before
        )
        folders = {}
        if not requested:
            return folders
        prefix = commonprefix(
            [
                f"{version:0{VERSION_DIGITS}d}"
                for version in (requested[0], requested[-1])
            ]
        )
        version_glob = prefix + "[0-9]" * (VERSION_DIGITS - len(prefix))
        for marker in paths.matching(
            self.spark, f"{self.root}/v{version_glob}-*/{COMMIT_MARKER}"
        ):
            folder = marker.rpartition("/")[0]
            version = int(folder.rpartition("/v")[2].partition("-")[0])
            if version in requested:
                folders.setdefault(version, folder)
        return folders

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return bool(
            paths.matching(self.spark, f"{self._prefix(version)}*/{COMMIT_MARKER}")
        )

    def latest(self, before: int | None = None) -> str | None:
        """Return the folder of the latest committed version, if any."""
        previous = self.finished(before, since=before - 1) if before else {}
        return next(reversed((previous or self.finished(before)).values()), None)

    @contextmanager
    def adding(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder for ``version`` (by default the next) and commit it on success."""
        if version is None:
            version = max(self.finished(), default=-1) + 1
        folder = self._prefix(version) + uuid.uuid4().hex[:12]
        yield folder
        paths.create_marker(self.spark, f"{folder}/{COMMIT_MARKER}")

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as ``version`` (by default the next) and return the saved rows."""
        with self.adding(version) as folder:
            return save_table(df, folder)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version."""
        folder = self.latest(before)
        return read_folders(self.spark, [folder] if folder else [], self.schema)

    def read_all(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the union of all committed versions, optionally within a range."""
        return read_folders(
            self.spark, list(self.finished(before, since).values()), self.schema
        )

    def _prefix(self, version: int) -> str:
        return f"{self.root}/v{version:0{VERSION_DIGITS}d}-"
