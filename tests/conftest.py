import os

import pytest

from propspark.session import local_session

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])


def data_root(sf: str = "sf0.001") -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session("propspark-tests", cores="*", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.001")
