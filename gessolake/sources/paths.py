"""File system helpers that use the Hadoop API to work on any storage Spark can read."""

import json
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def table_path(dataset: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or folder within a dataset."""
    return f"{dataset}/{table}.{file_format}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def first_file(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    """Return the name, size and mtime of the first data file at or directly under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")):
            return (
                (name, entry.getLen(), entry.getModificationTime())
                if entry.isFile()
                else None
            )
    return None


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It becomes visible atomically, even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, normalised URI suitable for comparing paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def write_metadata(spark: SparkSession, path: str, content: object) -> None:
    """Write a small value as JSON, failing if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(json.dumps(content, indent=1).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON written by ``write_metadata``, or return None if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any data files, searching recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listFiles(hadoop_path, True)
    prefix_length = len(qualify_path(spark, folder))
    while entries.hasNext():
        relative_path = entries.next().getPath().toString()[prefix_length:]
        if "/_" not in relative_path and "/." not in relative_path:
            return True
    return False
