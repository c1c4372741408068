import os
from pathlib import Path

import pytest

from tests.banks import make_edge_case_bank, write_bank
from tests.support import LARGE_INPUT_CONF, create_local_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("awkward"), **make_edge_case_bank())


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield
