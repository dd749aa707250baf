import os
import tempfile

import pytest

from lojastar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lojastar-tests-")
    session = build_session(
        "lojastar-tests",
        master="local[4]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
