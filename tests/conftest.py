import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caretrail.frames import create_local_df
from caretrail.session import build_session
from caretrail.sources.outputs import OutputFolder
from tests.helpers import CLUSTER_LIKE_CONF
from tests.records import (
    generate_edge_case_dataset,
    generate_dataset_with_signal,
    write_input_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Skip the JVM's optimizing JIT compiler; its overhead outweighs the benefit on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return write_input_dataset(
        tmp_path_factory.mktemp("planted"), **generate_dataset_with_signal()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: create_local_df(spark, list(rows), ddl)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_LIKE_CONF)
