"""Shared fixtures: a local Spark session and data directories for end-to-end query tests."""

import os
from functools import partial

import duckdb
import pytest
from pyspark.sql import SparkSession

from clickstat.sources import models
from clickstat.sources.tables import SCHEMAS, small_table
from tests.awkward_tables import write_edge_case_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{EDGE_CASE_DATASET},sf0.001",
        help=f"Comma-separated folders of TEST_DATA_DIR; '{EDGE_CASE_DATASET}' is built by the tests.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Query planning and codegen dominate the runtime on tiny tables.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Keep multiple partitions in tiny shuffles so that cross-partition logic is tested.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # This zone has a DST transition during the logged week, which must not shift any timestamp.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["in the plan", "in a table"])
def any_model_size(request, monkeypatch):
    """Run a test twice: with defaults, and with no model terms inlined in the query plan."""
    if request.param == "in a table":
        monkeypatch.setattr(models, "MAX_INLINE_TERMS", 0)


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir):
    if request.param == EDGE_CASE_DATASET:
        return awkward_dir
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    yield connection
    connection.close()
