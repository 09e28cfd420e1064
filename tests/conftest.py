import os
import tempfile

import pytest

from salesight.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="salesight-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="salesight-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    """A fresh scratch folder per test; tables written by a test go below it."""
    return tempfile.mkdtemp(prefix="salesight-test-")
