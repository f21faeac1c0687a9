"""One local Spark session and the input tables, shared by all tests."""

import os

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.schemas import SCHEMAS
from tests import awkward_tables

pytest.register_assert_rewrite("tests.comparison", "tests.plan_shapes")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Quick compilation suits thousands of small queries better than thorough.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from UTC and with summer time, to show that no result depends on the zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session", params=["sample", "corrupted", "blank", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    """The sample tables, and each of their awkward copies in turn."""
    if request.param == "sample":
        return sample_dir
    write = getattr(awkward_tables, f"write_{request.param}")
    return write(sample_dir, tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="session")
def table(spark):
    """Builds an input table from rows given as dicts; columns that are left out are null."""
    return lambda name, *rows: spark.createDataFrame(list(rows), SCHEMAS[name])
