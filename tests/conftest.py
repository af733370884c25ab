import os
import tempfile

import pytest

from carepath.session import local_session


def data_dir(name: str) -> str:
    """A folder of extract tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="carepath-tests-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=8, app="carepath-tests", checkpoint_dir=ck)
    yield s
    s.stop()
