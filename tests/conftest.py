import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from marginwatch.session import build_session

    conf = {
        # Small hot-key threshold so that tests exercise the salted paths.
        "spark.marginwatch.skew.maxRowsPerKey": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.marginwatch.outputDir": tempfile.mkdtemp(prefix="mw-out-"),
    }
    session = build_session("local[4]", app_name="marginwatch-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mw-ckpt-"))
    yield session
    session.stop()
