import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark():
    from searchlens.session import build_session

    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": warehouse,
            "spark.checkpoint.dir": os.path.join(warehouse, "_checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
