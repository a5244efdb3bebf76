import os
from contextlib import contextmanager

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.rows import write_tables
from tillroll.operators import sizing
from tillroll.session import build_session
from tillroll.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also compare all results on sample and empty tables",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    """Directory of sample tables with about 32,000 logged orders."""
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Directory of sample tables with about 320,000 logged orders."""
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, boundary values and malformed strings."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    """Directory with an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that injects a failure after a table ingests a batch but before it is published."""
    original_publish = Warehouse._publish

    @contextmanager
    def interrupt_before_publish(table: str):
        def publish_or_raise(self, name, folder, version):
            if name == table and version.batches:
                raise InterruptedError
            original_publish(self, name, folder, version)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Warehouse, "_publish", publish_or_raise)
            yield

    return interrupt_before_publish


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def task_rows(monkeypatch):
    """Lower the target rows per task so that small inputs need more tasks than the session has partitions."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 1000)
    return sizing.TASK_ROWS
