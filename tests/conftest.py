import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


def _build_session(**kw):
    from epiboard.session import build_session
    return build_session(**kw)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="epiboard-tests-")
    session = _build_session(
        app_name="epiboard-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.checkpoint.dir": f"{work}/shared",
              "spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
