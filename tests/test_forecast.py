"""Cohort forecast: the arithmetic against a brute-force Python version, and a
held-out check that replaying the log at an earlier day forecasts the later
counts better than the counts seen so far.  All rows are made up for the test."""

import datetime as dt
import random

import pytest

from cohortwise.functions.dates import utc_date
from cohortwise.operators.forecast import forecast_young_cohorts
from cohortwise.operators.funnel import event_funnel
from cohortwise.operators.reporting import funnel_step_counts
from cohortwise.plans.funnel_jobs import funnel_conversion_forecast_job

WINDOW = 3
AS_OF = dt.date(2025, 3, 10)


def t(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


# user, entry, step 2, step 3, step 4 (None = not reached); odd rows include a
# step 3 without step 2, and a young cohort with no conversions at all.
FUNNEL = [
    (1, t(1), t(1, 13), t(2), t(4)),
    (2, t(1), t(3), None, None),
    (3, t(2), t(2, 14), t(2, 15), t(2, 16)),
    (4, t(2), None, t(3), None),
    (5, t(3), t(4), t(5), None),
    (6, t(5), t(5, 13), t(6), t(8)),
    (7, t(5), t(8), t(8, 13), None),
    (8, t(8), t(8, 13), None, None),
    (9, t(9), None, None, None),
    (10, t(9), t(10), None, None),
    (11, t(10), None, None, None),
    (12, t(11), t(11, 13), None, None),
]


def brute_force(rows):
    def reach(r, k):
        times = r[1:k + 1]
        if any(x is None for x in times):
            return None
        return (max(times).date() - r[1].date()).days

    mature = [r for r in rows if (AS_OF - r[1].date()).days >= WINDOW]
    entrants = len(mature)
    factors = {}
    for k in range(1, 5):
        days = [reach(r, k) for r in mature if reach(r, k) is not None]
        final = len(days)
        for d in range(WINDOW + 1):
            completion = sum(1 for x in days if x <= d) / final if final else 1.0
            factors[(k, d)] = (completion, final / entrants)
    out = {}
    for day in sorted({r[1].date() for r in rows}):
        age = (AS_OF - day).days
        if not 0 <= age < WINDOW:
            continue
        cohort = [r for r in rows if r[1].date() == day]
        n = len(cohort)
        for k in range(1, 5):
            seen = sum(1 for r in cohort if reach(r, k) is not None and reach(r, k) <= age)
            completion, rate = factors[(k, age)]
            not_yet = 1 - rate * completion
            forecast = seen + ((n - seen) * rate * (1 - completion) / not_yet if not_yet else 0)
            out[(day, k)] = (seen, min(forecast, out[(day, k - 1)][1]) if k > 1 else forecast)
    return out


def test_forecast_matches_brute_force(spark):
    funnel = spark.createDataFrame(
        FUNNEL, "user_id long, event1_time timestamp, event2_time timestamp, event3_time timestamp, "
                "event4_time timestamp")
    got = forecast_young_cohorts(funnel, WINDOW, AS_OF).collect()
    expected = brute_force(FUNNEL)
    assert {r["entry_date"] for r in got} == {d for d, _ in expected}
    for r in got:
        assert r["days_observed"] == (AS_OF - r["entry_date"]).days
        for k in range(1, 5):
            seen, forecast = expected[(r["entry_date"], k)]
            assert r[f"event_{k}_count"] == seen
            assert r[f"forecast_event_{k}_count"] == pytest.approx(forecast)


def test_forecast_never_exceeds_entrants_or_rises(spark, data_root):
    rows = funnel_conversion_forecast_job(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        counts = [r[f"forecast_event_{k}_count"] for k in range(1, 5)]
        assert counts[0] == r["event_1_count"] and counts == sorted(counts, reverse=True)


def synthetic_log(seed: int = 7):
    """Signups over 40 days; each later step follows within 0..4 days with fixed odds."""
    rng = random.Random(seed)
    rows, eid = [], 0
    start = dt.datetime(2025, 1, 1)
    for user in range(1, 1201):
        at = start + dt.timedelta(days=rng.randrange(40), seconds=rng.randrange(86_400))
        steps = [(20, at)]
        last = at
        for code, odds in ((60, 0.8), (44, 0.6), (0, 0.7)):
            if rng.random() > odds:
                break
            last = last + dt.timedelta(hours=rng.choice([1, 5, 20, 30, 50]))
            steps.append((code, last))
        for code, when in steps:
            eid += 1
            rows.append((eid, user, code, when, when + dt.timedelta(minutes=5)))
    return rows


def test_forecast_beats_observed_on_held_out_days(spark, tmp_path):
    rows = synthetic_log()
    df = spark.createDataFrame(rows, "id long, user_id long, event_type int, created_at timestamp, "
                                     "received_at timestamp")
    df.write.parquet(str(tmp_path / "user_events.parquet"))
    as_of = dt.date(2025, 1, 30)
    fc = funnel_conversion_forecast_job(spark, str(tmp_path), as_of=as_of, start="2025-01-01", window_days=7)
    later = funnel_conversion_forecast_job(spark, str(tmp_path), as_of=dt.date(2025, 2, 28),
                                           start="2025-01-01", window_days=7)
    assert later.count() == 0
    full = event_funnel(spark.read.parquet(str(tmp_path / "user_events.parquet")), (20, 60, 44, 0),
                        "2025-01-01 00:00:00", "2025-02-28 23:59:59.999999", 7)
    final = {r["entry_date"]: r for r in funnel_step_counts(
        full.withColumn("entry_date", utc_date("event1_time")), ["entry_date"]).collect()}
    got = fc.collect()
    assert len(got) == 7
    err_forecast = err_seen = 0.0
    for r in got:
        truth = final[r["entry_date"]]
        assert r["event_1_count"] == truth["event_1_count"]
        for k in (2, 3, 4):
            err_forecast += abs(r[f"forecast_event_{k}_count"] - truth[f"event_{k}_count"])
            err_seen += abs(r[f"event_{k}_count"] - truth[f"event_{k}_count"])
    assert err_forecast < 0.6 * err_seen
