import os

import pytest

from vaultkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", "vaultkit-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
