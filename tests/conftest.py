import os

import pytest

from hoopledger.plans.steps import import_tables
from hoopledger.session import build_session, settings
from hoopledger.sources.store import Store
from tests.helpers import LARGE_SCALE_CONF
from tests.hostile_season import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hoopledger-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Tests sum stage metrics, which Spark would otherwise start evicting after 1,000 stages.
            "spark.ui.retainedStages": "1000000",
            # A time zone with daylight saving exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def filled_dir(request):
    """Parametrize over the sample season and the edge-case season, the latter with large-scale plans."""
    if request.param == "hostile_dir":
        request.getfixturevalue("large_scale_plans")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def seeded(store, tiny_dir):
    """Return a store seeded with the smallest sample's teams, players and box scores."""
    with store.transaction() as tx:
        import_tables(tx, tiny_dir)
    return store


@pytest.fixture
def large_scale_plans(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield
