"""Shared pytest fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelstar.session import get_session
from reelstar.sources.namespace import Namespace
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def namespace(spark: SparkSession, tmp_path) -> Namespace:
    """Create an empty warehouse namespace."""
    return Namespace(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small input tables with nulls, duplicates, ties, skewed keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the shared sample dataset, which is large enough to train the models."""
    return get_sample_dir("sf0.01")
