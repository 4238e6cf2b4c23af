import os

import pytest

from backpay.operators import components, joins, ordered, quantiles
from backpay.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="class")
def tiny_limits():
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "BLOCK_ROWS", 4)
        patch.setattr(joins, "HOT_ROWS", 3)
        patch.setattr(joins, "BROADCAST_ROWS", 2)
        patch.setattr(quantiles, "RANKED_ROWS", 1)
        patch.setattr(components, "LINKS_PER_TASK", 60)
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"
