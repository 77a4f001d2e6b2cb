import os
import tempfile

import pytest

from dimforge.session import build_session

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]",
        app_name="dimforge-tests",
        checkpoint_dir=work,
        shuffle_partitions=8,
        extra={
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": os.pathsep.join([REPO, os.path.join(REPO, "tests")]),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
