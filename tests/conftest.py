import os
import tempfile

import pytest

from adcohort.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="adcohort-tests", extra_conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="adcohort-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="adcohort-test-")
