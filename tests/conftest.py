"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from leadlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leadlake-tests-")
    session = local_session("leadlake-tests", cores=4, shuffle_partitions=4, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()
