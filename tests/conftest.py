import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from stridelake.session import start_session
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake
from tests.odd_export import generate_edge_case_tables
from tests.support import append_to_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        "stridelake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """An empty lake whose root needs quoting in SQL and escaping in a URI."""
    return Lake.open(spark, str(tmp_path / "team's lake 100%"), f"test_{uuid4().hex}")


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Export:
    return Export(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Export:
    return Export(
        spark,
        append_to_export(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Export:
    return Export(spark, append_to_export(tmp_path_factory.mktemp("empty"), {}))
