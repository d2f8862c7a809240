import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from gessolake import build_session
from gessolake.operators.skew import MIN_ROWS_SETTING
from tests.odd_catalogue import generate_edge_case_tables
from tests.plan_rules import assert_scalable
from tests.support import CASES, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def every_saved_step_scales():
    """Enforce the plan rules on every write and checkpoint, including intermediate steps."""
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: write(assert_scalable(df)))
        )
        patch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        yield


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session that forces large-table plans: no auto-broadcast, and any key can be hot.

    Its time zone has a DST transition within the edge-case data, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "1")
    return session


@pytest.fixture(params=["spark", "large_scale"])
def any_scale(request):
    """Parametrize a test over both sessions. Results must not depend on the query plan."""
    return request.getfixturevalue(request.param)


def sample_folder(name):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not Path(root, name).is_dir():
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(root, name))


@pytest.fixture(scope="session")
def tiny_dataset():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dataset():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture(params=CASES)
def case(request):
    """Return (session, dataset) for typical data, edge cases on large-scale plans, or no data."""
    return tuple(map(request.getfixturevalue, CASES[request.param]))
