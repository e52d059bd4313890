"""Physical-plan checks: filters reach the scan, no Python UDFs or cartesian products."""

import pytest

from cohortwise.operators import discounts as dc
from cohortwise.plans import billing_jobs as bj
from cohortwise.plans import funnel_jobs as fj
from cohortwise.plans import quality_jobs as qj


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def event_funnel(spark, tables_dir):
    return fj.event_funnel_job(spark, tables_dir, publish_as=None)  # the plan behind the stored table


def plan_discounts(spark, tables_dir):
    return dc.plan_discounts(*bj.billing_tables(spark, tables_dir))


@pytest.mark.parametrize("job", [event_funnel, fj.named_event_funnel_job, fj.funnel_report_job, fj.first_ever_funnel_job,
                                 fj.rank_events_job, fj.event_count_narrowing_job, qj.daily_event_counts_job,
                                 plan_discounts, bj.subscription_versions_job, bj.subscription_base_job,
                                 bj.account_mrr_by_month_job])
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_funnel_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(event_funnel(spark, sf001))
    pushed = text.split("PushedFilters:")[1].split("ReadSchema:")[0]
    assert "IsNotNull(user_id)" in pushed
    assert "In(event_type" in pushed or "EqualTo(event_type" in pushed
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_funnel_joins_on_user_and_day(spark, sf001):
    text = plan_text(event_funnel(spark, sf001))
    assert "event_date" in text and "Generate explode(sequence" in text


def test_named_funnel_reads_only_its_codes(spark, sf001):
    text = plan_text(fj.named_event_funnel_job(spark, sf001))
    for scan in text.split("PushedFilters:")[1:]:
        assert "event_type" in scan.split("ReadSchema:")[0]


def test_first_ever_funnel_reads_the_log_three_times(spark, sf001):
    funnel = fj.first_ever_funnel_job(spark, sf001)
    funnel.collect()  # the final plan reuses the anchors
    text = plan_text(funnel).split("Initial Plan")[0]
    assert text.count("FileScan parquet") <= 3


def test_models_read_the_stored_plan_discounts(spark, sf001):
    bj.subscription_versions_job(spark, sf001)
    assert "/plan_discounts/" in spark.table("plan_discounts").inputFiles()[0]
    assert "rate_plan_charge.parquet" not in plan_text(bj.subscription_versions_job(spark, sf001))
