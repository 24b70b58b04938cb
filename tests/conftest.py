import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridflow.session import build_session
from gridflow.sources.tables import Warehouse
from tests.roughen import write_dirty_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in an unusual time zone to expose timezone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_data(tiny_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a shuffled copy of the tiny dataset with extra nulls, duplicates, ties and district skew."""
    return write_dirty_dataset(tiny_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE partition coalescing so that even small inputs span multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
