import os

import pytest

from lotledger.operators.slicing import HOT_KEY_ROWS_SETTING
from lotledger.session import build_session, temporary_settings
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use a distant one with DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def sliced(spark):
    """Treat a key with a few dozen rows as a hot key, so that small inputs are sliced."""
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        yield


@pytest.fixture
def locations(tmp_path):
    """Return the output and checkpoint paths for a streaming job."""
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")
