import os

import pytest

from mobilog.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the input tables at one scale: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("mobilog-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
