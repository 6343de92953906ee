import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from lookalike.session import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")
    ) else os.path.join(data_dir, "odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
