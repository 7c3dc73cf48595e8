import os
from pathlib import Path

import pytest

from mastwatch.catalog import discover_queries
from mastwatch.session import build_session
from mastwatch.sources.store import TableStore
from tests.awkward_data import write_edge_case_warehouse
from tests.builders import write_warehouse
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # DST skips 02:00 on 2024-03-10 in this zone, exposing any use of the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on a small warehouse and return its sorted rows with doubles rounded."""

    def run_query(
        query: str, *columns: str, where: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        result_df = discover_queries()[query](
            spark, write_warehouse(tmp_path / query, **tables)
        )
        rows = collect_sorted_rows(result_df.filter(where), *columns)
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "out put"))


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing + area"


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
