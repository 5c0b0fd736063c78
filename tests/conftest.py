"""Shared Spark session and data directory fixtures."""

import os

import pytest

from feedaudit import session_builder
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = (
        session_builder("feedaudit tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # On small tables the optimizing JIT compiler costs more time than it saves.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty("derby.stream.error.file", str(derby_log))
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    overridden_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables covering about thirty clients."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write every table with no rows and return the directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))
