import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tailback import build_session
from tests import awkward_data
from tests.builders import StreamFixture


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session at UTC+05:45 to expose any dependence on the session time zone."""
    session = build_session(
        "tailback-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> Iterator[StreamFixture]:
    """Provide an appendable message log. Queries that read it use only two state partitions."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield StreamFixture(tmp_path)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01").resolve())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = awkward_data.generate_tables(seed=7)
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
