"""Shared fixtures: a local Spark session, the sample tables and a small synthetic market dataset."""

import pytest

from alphaloom.session import start_session
from alphaloom.sources.storage import Location
from tests import made_up
from tests.support import LOCAL_SETTINGS, sample_dir


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on the tables in this folder instead of the usual ones",
    )


@pytest.fixture(scope="session")
def spark():
    return start_session(LOCAL_SETTINGS)


@pytest.fixture(scope="session")
def sample_tables(request):
    return request.config.getoption("--tables") or sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(request, spark, tmp_path_factory):
    return request.config.getoption("--tables") or made_up.write_market_data(
        tmp_path_factory.mktemp("market")
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))
