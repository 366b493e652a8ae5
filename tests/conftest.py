import os
from pathlib import Path

import pytest

from hearthbook.session import build_session
from hearthbook.sources.warehouse import Warehouse
from tests import awkward_books
from tests.support import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_books.write(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def query_warehouse(monkeypatch, warehouse):
    """Patch queries to use the test warehouse so that their auxiliary tables can be inspected."""
    monkeypatch.setattr(Warehouse, "scratch", lambda *_, **__: warehouse)
    return warehouse


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory.

    ``frame(schema, "a b", (1, 2), ..., c=3)`` populates the named columns and constants; all other columns are null.
    """
    return lambda schema, names="", *rows, **constants: make_frame(
        spark, schema, names, rows, constants
    )
