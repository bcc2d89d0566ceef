"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from lakewright.operators import skew
from lakewright.session import build_session
from lakewright.sources.catalog import Namespace
from lakewright.sources.files import unique_name
from tests.support import settings

# The suite runs thousands of tiny jobs, which benefit from neither the optimising JIT nor a large young generation.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lakewright-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    """Return an empty namespace. Its location contains a space to verify that paths are not parsed as URIs."""
    return Namespace(spark, unique_name("test"), str(tmp_path / "name space"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans: disable automatic broadcast joins and lower the hot key threshold to 100 rows."""
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 0.2)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Return the path to the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Return the path to a sample dataset large enough for nearly every report to return rows."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    """Parametrize over the small sample dataset and, if available, its variant with extra nulls and duplicates."""
    data_dir = data_root / request.param
    if request.param == "odd" and not data_dir.exists():
        pytest.skip("there are no odd tables")
    return str(data_dir)
