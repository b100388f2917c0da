import os
import tempfile

import pytest

from rosterline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rosterline-tests-", dir="/tmp")
    session = build_session("rosterline-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    folder = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(folder), folder
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rosterline-case-", dir="/tmp")
