"""Physical plans stay on the JVM: no Python UDFs, no Cartesian products, no nested-loop joins,
and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from support import data_dir
from leadlake import jobs

BATCH_JOBS = [
    "stg_lead_log", "stg_lead_log_first_match", "stg_cases", "case_value_candidates", "first_paid_transaction",
    "recognized_sales", "open_cases_without_payment", "lead_passages", "lead_passages_first_exit",
    "auction_outcomes", "disputed_leads", "award_amounts", "latest_dispute_per_lead", "monthly_sales_by_branch",
    "funnel_outcomes_by_month", "passage_duration_by_outcome", "auction_results_by_month", "disputes_by_branch",
    "log_actions_by_user_day", "top_log_authors", "approx_leads_per_author_month", "approx_offer_quantiles",
    "source_quality_report", "stg_payments", "bad_bundle_tokens",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_slow_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} uses {op}"


def test_log_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.approx_leads_per_author_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,id_usuario:bigint,id_cliente:bigint,data:timestamp_ntz>" in text


def test_paid_filter_reaches_the_scan(spark):
    text = plan_text(jobs.paid_volume_by_platform(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Pago)]" in text
