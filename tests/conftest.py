import datetime as dt
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
from regscope.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app_name="regscope-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="regscope-test-")


T0 = dt.datetime(2024, 1, 1)


def at_ms(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)
