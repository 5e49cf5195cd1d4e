"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import to_multiset
from trayledger.catalog import QUERIES
from trayledger.session import get_session
from trayledger.site import Site
from trayledger.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with DST, which must not affect any result."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with nulls, ties, shared credentials and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def make_site(spark: SparkSession, tmp_path: Path) -> Callable[..., Site]:
    """Return a factory that builds a Site from rows keyed by table name."""
    site_ids = count()
    return lambda **tables: Site(
        spark, write_tables(tmp_path / f"site{next(site_ids)}", **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values until the end of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def ask(
    spark: SparkSession, make_site: Callable[..., Site]
) -> Callable[..., list[tuple]]:
    """Return a query runner that takes rows keyed by table name and sorts its result, nulls first."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        rows = to_multiset(
            QUERIES[query_name](spark, make_site(**tables).data_dir)
        ).elements()
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
