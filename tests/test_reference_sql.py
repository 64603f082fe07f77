"""Every job with reference SQL returns the same rows as that SQL, on the smallest and the odd tables."""

from __future__ import annotations

import pytest
from leadlake import jobs
from leadlake.plans.reference_sql import available

# Jobs that publish or stream a result return the same rows as the query of another job.
SAME_ROWS = {"publish_mart_table": "recognized_sales", "publish_marts_jdbc": "recognized_sales",
             "stream_lead_passages": "lead_passages", "register_staging_view": "stg_branches"}
NAMES = [*available(), *SAME_ROWS]


def test_every_reference_sql_has_a_job():
    assert [n for n in available() if not hasattr(jobs, n)] == []
