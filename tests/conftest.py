import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from posada.session import build_session
    ckpt = tempfile.mkdtemp(prefix="posada-tests-")
    session = build_session(master="local[4]", app_name="posada-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": ckpt,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="posada-test-")
