import os

import pytest

from patronage.session import build_session
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return shop.write_input_tables(
        tmp_path_factory.mktemp("odd"), **shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return shop.write_input_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in shop.INPUT_SCHEMAS}
    )
