import os

import pytest

from roomcast.operators.ordered import SKEW_THRESHOLD_SETTING
from roomcast.session import CHECKPOINT_SETTING, build_session, ship_library
from roomcast.sources.storage import Folder
from roomcast.sources.warehouse import Warehouse
from tests.building import write_tables
from tests.odd_tables import make_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset, so that time zone dependencies fail tests."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def new_scratch(spark):
    """Return a function listing the test's leftover scratch folders, except the shipped package."""
    scratch_root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    ship_library(spark)
    existing_folders = set(Folder(spark, scratch_root).glob("roomcast-*"))
    return (
        lambda: set(Folder(spark, scratch_root).glob("roomcast-*")) - existing_folders
    )


@pytest.fixture
def setting(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole keys", "sliced keys"])
def crowding(request, setting):
    """Run a test twice, the second time treating any key with more than ten rows as skewed."""
    if request.param == "sliced keys":
        setting(SKEW_THRESHOLD_SETTING, "10")
