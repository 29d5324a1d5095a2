from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtrail.session import build_session
from playtrail.sources.table import Table
from playtrail.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables
from tests.task_log import build_event_log_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **build_event_log_conf(tmp_path_factory.mktemp("events")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("playtrail-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def broken_table(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager[None]]:
    """Within ``with broken_table(table_name)``, writes to that table fail just before they are committed."""
    original_publish = Table.publish

    @contextmanager
    def inject_commit_failure(table_name: str) -> Iterator[None]:
        def publish_or_fail(table: Table, *args, **kwargs) -> None:
            if Path(table.path).name == table_name:
                raise OSError("made-up fault")
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "publish", publish_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
