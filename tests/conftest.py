import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, builders
from trunkline.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with a half-hour offset and DST, to catch time zone dependent results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "trunkline-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run many short queries, so the optimising (C2) JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A warehouse with two weeks of realistic traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small warehouse that consists mostly of edge cases."""
    return builders.write_warehouse(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse with empty tables."""
    return builders.write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def dimension_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse with a few basic dimension rows and no traffic."""
    return builders.write_warehouse(
        tmp_path_factory.mktemp("dimensions"), builders.DIMENSIONS
    )


@pytest.fixture
def session_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override the shared session's config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
