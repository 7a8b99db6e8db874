"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.slicing import MIN_HOT_ROWS_SETTING
from tallyhouse.session import CHECKPOINT_DIR_SETTING, build_session
from tallyhouse.sources.store import TableStore
from tests import awkward_tables
from tests.frames import settings_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone far from UTC, since no result may depend on the time zone."""
    session = build_session(
        "tallyhouse-tests",
        master="local[*]",
        conf={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the directory of a sample dataset with a few hundred products."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Generate the rows of small tables with edge-case values and hot keys."""
    return awkward_tables.generate_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession,
    awkward: dict[str, list[dict]],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Write the edge-case tables as Parquet files and return their directory."""
    return awkward_tables.write(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that groups of a few dozen rows are split."""
    with settings_of(spark, {MIN_HOT_ROWS_SETTING: "32"}):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    """Create an empty table store."""
    return TableStore(spark, str(tmp_path / "store"))
