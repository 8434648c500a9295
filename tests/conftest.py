import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from peerrank.session import local_session, ship_package

    scratch = tempfile.mkdtemp(prefix="peerrank-tests-")
    session = local_session("peerrank-tests", cores=8, shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoint",
        "spark.peerrank.workDir": f"{scratch}/work",
    })
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="peerrank-case-")
