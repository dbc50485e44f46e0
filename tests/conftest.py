from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from quirework import settings
from quirework.scratch import remove_scratch
from quirework.session import build_session
from tests import archives
from tests.plans import get_query_plan

TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn1g -XX:MetaspaceSize=400m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
}

# Thresholds low enough that a few dozen rows hit the code paths for data too large for one task.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: "0",
    settings.ROWS_PER_KEY.key: "8",
    settings.PAIR_ROWS_PER_KEY.key: "6",
    settings.VECTORS_PER_BLOCK.key: "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200",
    # Results must also be independent of the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with build_session("quirework-tests", "local[*]", TEST_SPARK_SETTINGS) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session
        remove_scratch(session)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure: Callable[[dict[str, str]], None]) -> None:
    configure(TIGHT_LIMITS)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df) -> None:
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium_archive(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("odd"), **archives.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return archives.write_archive(tmp_path_factory.mktemp("empty"))
