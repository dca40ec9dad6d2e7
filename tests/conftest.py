"""Shared fixtures for the Spark session and forum datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.forums import make_skewed_tables, write_forum
from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with a large UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_forum() -> str:
    """Return the path to a realistic forum dataset of about 12,000 questions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_forum(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small forum dataset with edge cases, ties and skewed keys."""
    return write_forum(tmp_path_factory.mktemp("awkward"), make_skewed_tables())


@pytest.fixture(scope="session")
def empty_forum(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a forum dataset containing only stop words and tracked terms."""
    tables = make_skewed_tables()
    lookup_tables = {name: tables[name] for name in ("stop_words", "tracked_terms")}
    return write_forum(tmp_path_factory.mktemp("empty"), lookup_tables)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs to use the query plans for large inputs."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default size thresholds and once with all of them exceeded."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
