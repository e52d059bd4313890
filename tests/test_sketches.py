"""Approximate counts and quantiles against their exact values."""

from pyspark.sql import functions as F

from cohortwise.operators import reporting as rp
from cohortwise.plans import funnel_jobs as fj
from cohortwise.plans import quality_jobs as qj


def test_approx_daily_users_within_5_percent(spark, sf001):
    approx = qj.approx_daily_users_job(spark, sf001)
    exact = qj.daily_event_counts_job(spark, sf001).select("event_date", "event_type", "users")
    j = approx.withColumnRenamed("users", "est").join(exact, ["event_date", "event_type"], "full").collect()
    assert all(r["est"] is not None and abs(r["est"] - r["users"]) <= 0.05 * r["users"] for r in j)


def test_approx_funnel_report_within_3_percent(spark, sf001):
    approx = qj.approx_funnel_report_job(spark, sf001)
    funnel = fj.event_funnel_job(spark, sf001, publish_as=None)
    exact = rp.funnel_step_counts(rp.with_entry_dimensions(funnel, "week"), ["entry_week"])
    rows_a = {r["entry_week"]: r for r in approx.collect()}
    rows_e = {r["entry_week"]: r for r in exact.collect()}
    assert rows_a.keys() == rows_e.keys()
    for w, e in rows_e.items():
        for k in range(1, 5):
            assert abs(rows_a[w][f"event_{k}_count"] - e[f"event_{k}_count"]) <= 0.03 * e[f"event_{k}_count"]


def test_quantile_ranks(spark, sf001):
    got = {r["step"]: r for r in qj.conversion_time_quantiles_job(spark, sf001).collect()}
    funnel = fj.event_funnel_job(spark, sf001, publish_as=None)
    for k in (2, 3, 4):
        secs = sorted(r[0] for r in funnel.where(F.col(f"event{k}_time").isNotNull()).select(
            (F.unix_micros(f"event{k}_time") - F.unix_micros("event1_time")).alias("s")).collect())
        secs = [s // 1_000_000 for s in secs]
        n = len(secs)
        assert got[k]["users"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            v = got[k][col]
            lo = sum(1 for s in secs if s < v)
            hi = sum(1 for s in secs if s <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
