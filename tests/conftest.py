import os
import tempfile

import pytest

from lexiclip.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lexiclip-tests-")
    session = build_session(master="local[4]", app="lexiclip-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/shared"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lexiclip-test-")
