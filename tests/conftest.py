import os
from dataclasses import replace
from pathlib import Path

import pytest

from darkhours import Settings, build_session
from darkhours.session import configured
from darkhours.sources.warehouse import Warehouse
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Return a directory of small input tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    builders.write_tables(data_dir, awkward.generate_tables())
    return data_dir


@pytest.fixture(scope="session")
def stormy_dir(tmp_path_factory) -> Path:
    """Return a directory of small input tables with enough signal to train a model."""
    data_dir = tmp_path_factory.mktemp("stormy")
    builders.write_tables(data_dir, builders.make_stormy_tables())
    return data_dir


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the test's warehouse on each call to simulate a restart."""
    settings = Settings(base_path=str(tmp_path / "warehouse"))
    return lambda **overrides: Warehouse(spark, replace(settings, **overrides))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs keep multiple shuffle partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
