"""A shared Spark session, and fixtures that exercise large-scale code paths on small inputs."""

import os

import pytest
from pyspark.sql import SparkSession

from eventlens.operators.slicing import MIN_SLICE_ROWS
from eventlens.session import configure
from eventlens.sinks.versioned_table import MAX_REWRITE_BYTES
from eventlens.storage import Location
from eventlens.streaming.run import StreamRun

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def tables():
    """Return the path to the smallest test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    """Return the path to a dataset large enough to test sketches and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def run(folder):
    return StreamRun(folder / "output", folder / "checkpoint")


@pytest.fixture
def setting(spark):
    """Override Spark configuration values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting):
    """Force key slicing, partial state versions and multiple Arrow batches on small inputs."""
    setting(MIN_SLICE_ROWS, 2)
    setting(MAX_REWRITE_BYTES, 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test once with the default settings and once with large-scale code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
