import os
import tempfile

import pytest

from filefeed.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
