import os
import tempfile

import pytest

from flightmart.session import build_session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="flightmart-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "local[4]", 4, app_name="flightmart-tests",
        **{
            "spark.ui.showConsoleProgress": "false",
            "spark.flightmart.warehouse": os.path.join(scratch_dir, "warehouse"),
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "spark-warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
