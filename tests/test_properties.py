"""Properties of the funnel and revenue models on generated event logs
(all rows are made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortwise.operators import funnel as fn
from cohortwise.operators import reporting as rp
from cohortwise.plans import billing_jobs as bj
from cohortwise.sources.schemas import USER_EVENTS

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
STEPS = (20, 60, 44, 0)
event = st.tuples(st.integers(1, 6), st.sampled_from([20, 60, 44, 0, 10]), st.integers(0, 12 * 24 * 60))


def frame(spark, evs):
    rows = [(i, u, t, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m)) for i, (u, t, m) in
            enumerate(evs, 1)]
    return spark.createDataFrame(rows, USER_EVENTS)


def counts(df, window):
    f = fn.event_funnel(df, STEPS, "2025-03-01 00:00:00", "2025-03-05 23:59:59.999999", window)
    r = rp.funnel_step_counts(f, []).collect()[0]
    return [r[f"event_{k}_count"] for k in range(1, 5)], sorted(tuple(x) for x in f.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_funnel_laws(spark, evs):
    df = frame(spark, evs)
    c1, rows1 = counts(df, 1)
    c3, _ = counts(df, 3)
    assert c1 == sorted(c1, reverse=True)
    assert all(a <= b for a, b in zip(c1, c3))
    for r in rows1:
        assert all(t is None or t >= r[1] for t in r[2:])
    # repeated deliveries do not change the funnel
    _, rows_dup = counts(frame(spark, evs + evs[: len(evs) // 2]), 1)
    assert rows_dup == rows1


def test_mrr_is_never_negative(spark, sf001):
    spans = bj.version_spans_job(spark, sf001)
    assert spans.where("mrr < 0").count() == 0
    assert spans.where("gross_mrr >= 0 AND mrr > CAST(gross_mrr AS DOUBLE) + 1e-9").count() == 0


def test_deltas_sum_to_last_mrr_on_unbroken_chains(spark, sf001):
    deltas = bj.version_deltas_job(spark, sf001)
    spans = bj.version_spans_job(spark, sf001)
    # chains where every version's predecessor is present as a span
    broken = deltas.where("version > 1 AND previous_mrr IS NULL").select("subscription_id").distinct()
    ok = deltas.join(broken, "subscription_id", "left_anti")
    sums = {r[0]: r[1] for r in ok.groupBy("subscription_id").agg({"mrr_delta": "sum"}).collect()}
    last = {r["subscription_id"]: r["mrr"] for r in
            spans.join(broken, "subscription_id", "left_anti").orderBy("version").collect()}
    for sub, total in sums.items():
        assert abs(total - last[sub]) < 1e-6
