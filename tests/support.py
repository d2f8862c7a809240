"""Test helpers for building small inputs and comparing results."""

import json
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gessolake import Catalogue
from gessolake.definitions import get_sql_definition, with_shared_views
from gessolake.sources.paths import create_marker
from gessolake.sources.schemas import CATALOGUE_SCHEMAS, FEED_SCHEMAS, PRICE, get_schema
from gessolake.sources.sinks import COMMIT_MARKER

# Maps each test case to its (Spark session, dataset) fixture names.
CASES = {
    "sample": ("spark", "sample_dataset"),
    "odd": ("large_scale", "odd_dataset"),
    "empty": ("spark", "empty_dataset"),
}


def arrow_table(schema, records):
    """Build an Arrow table from tuples in column order or dicts that may omit columns."""
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    price_cols = [field.name for field in schema if field.dataType == PRICE]
    row_dicts = [
        r | {c: Decimal(str(r[c])) for c in price_cols if r.get(c) is not None}
        for r in row_dicts
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(spark, schema_or_ddl, records):
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(arrow_table(schema, records), schema)


def catalogue(spark, **tables):
    """Build an in-memory catalogue. Omitted tables are empty."""
    return Catalogue(
        spark, lambda name: frame(spark, get_schema(name), tables.get(name, []))
    )


def write_dataset(folder, **tables):
    """Append a Parquet file to every table in a dataset. Omitted tables get an empty file."""
    for name, schema in (CATALOGUE_SCHEMAS | FEED_SCHEMAS).items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(folder)


def stored(dataset, table):
    """Read a table's rows without Spark, using the latest committed snapshot if there is one."""
    snapshots = [marker.parent for marker in Path(dataset).glob(f"v*/{COMMIT_MARKER}")]
    return to_tuples(
        pq.read_table(f"{max(snapshots, default=dataset)}/{table}.parquet")
    )


@contextmanager
def counting_rows(spark, folder):
    """Count rows read, written and shuffled by tasks in the block. Counts are populated on exit.

    ``task_memory`` is the highest peak execution memory of any task, in bytes.
    """
    sc = spark.sparkContext._jsc.sc()
    log_dir = Path(folder, uuid.uuid4().hex)
    counts = Counter()
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["written"] += metrics["Output Metrics"]["Records Written"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts["task_memory"] = max(
                counts["task_memory"], metrics["Peak Execution Memory"]
            )


def files_under(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def to_multiset(records):
    """Count rows for order-independent comparison, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in record
        )
        for record in records
    )


def rows(df):
    return to_multiset(df.collect())


def column(df, name):
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(name).collect()), key=lambda v: (v is not None, v)
    )


def run_sql(dataset, statement):
    with duckdb.connect() as conn:
        for path in Path(dataset).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def query(dataset, statement):
    """Run a SQL statement with the shared views available and return its rows."""
    return to_tuples(run_sql(dataset, with_shared_views(statement)))


def expected_rows_from_sql(job, dataset):
    """Run the job's SQL definition and return its rows as a multiset."""
    return to_multiset(to_tuples(run_sql(dataset, get_sql_definition(job))))


def assert_same_table(actual, expected):
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(to_tuples(actual))
    expected_rows = to_multiset(to_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def run_with_shuffle_loss(spark, action, num_losses=12):
    """Run an action while repeatedly dropping all shuffle output, and return its result."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        for _ in range(num_losses):
            wait([future], timeout=0.25)
            map_output_tracker.removeOutputsOnExecutor(executor_id)
    return future.result()


class SimulatedCrash(Exception):
    """Injected failure that aborts a run."""


def crash_before_commit(*folders, finish=False):
    """Simulate a crash between writing and committing a version in any of the folders."""

    def create_marker_or_crash(spark, path):
        should_crash = any(folder in path for folder in folders)
        if finish or not should_crash:
            create_marker(spark, path)
        if should_crash:
            raise SimulatedCrash(path)

    return patch("gessolake.sources.paths.create_marker", create_marker_or_crash)


def crash_after_commit(*folders):
    """Simulate a crash immediately after committing a version in any of the folders."""
    return crash_before_commit(*folders, finish=True)


def reference_components(nodes, edges):
    """Compute connected components by set union, returning (node, minimum node, size) rows."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return to_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
