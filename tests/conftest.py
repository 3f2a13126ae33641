from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sessionlift.operators.joins import BROADCAST_BYTES_CONF
from sessionlift.session import build_session, using_settings
from tests.awkward_data import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    with using_settings(
        spark, {BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def fixed_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive query execution so that small partitions are not coalesced and physical plans are final."""
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield
