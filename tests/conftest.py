import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from emporium.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="emporium-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "local[4]",
        8,
        extra={
            "spark.emporium.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
        },
    )
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()
