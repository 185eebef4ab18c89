import os
from pathlib import Path

import pytest

from migration_lens import Estate, build_session
from tests.odd_estate import generate_edge_case_tables
from tests.support import write_estate


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of jobs that are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A half-hour offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample estates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_estate(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_estate(spark, tmp_path_factory) -> str:
    return write_estate(
        tmp_path_factory.mktemp("odd_estate"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_estate", "odd_estate"])
def any_estate(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def estate_of(spark, tmp_path_factory):
    """Return a factory that builds an estate from dict rows. Omitted tables and columns are empty."""
    return lambda **tables: Estate(
        spark, write_estate(tmp_path_factory.mktemp("estate"), **tables)
    )
