"""Hand-worked funnel case: steps 20, 60, 44, 0; entry range 2016-01-01 00:00 to
2016-03-01 00:00 (instants, inclusive); 7-day window.  All rows are made up
for the test."""

import pytest
from pyspark.sql import functions as F

from cohortwise.operators import events as ev
from cohortwise.operators import funnel as fn
from cohortwise.operators import reporting as rp
from cohortwise.operators.sketches import conversion_time_quantiles
from cohortwise.plans.funnel_jobs import event_count_narrowing_job
from cohortwise.sources.schemas import USER_EVENTS
from tests.conftest import nts, ts

STEPS = (20, 60, 44, 0)
START, END = "2016-01-01 00:00:00", "2016-03-01 00:00:00"

RAW = [
    (1, 20, "2016-01-01 10:00"), (1, 60, "2016-01-02 10:00"), (1, 44, "2016-01-03 10:00"), (1, 0, "2016-01-04 10:00"),
    (2, 20, "2016-01-05 10:00"), (2, 0, "2016-01-05 11:00"), (2, 44, "2016-01-05 12:00"), (2, 60, "2016-01-05 13:00"),
    (3, 20, "2016-01-10 10:00"), (3, 44, "2016-01-11 10:00"),
    (4, 20, "2016-01-01 00:01"), (4, 60, "2016-01-08 23:59"), (4, 44, "2016-01-09 00:00"),
    (5, 20, "2015-12-01 09:00"), (5, 60, "2015-12-02 09:00"), (5, 20, "2016-02-01 09:00"),
    (6, 20, "2016-03-01 09:00"),
    (7, 0, "2016-01-15 09:00"),
    (8, 20, "2016-01-20 08:00"), (8, 20, "2016-01-20 08:00"), (8, 60, "2016-01-20 08:00"),
    (9, 20, "2016-02-10 09:00"), (9, 60, "2016-02-10 10:00"), (9, 44, "2016-02-11 10:00"),
    (None, 20, "2016-01-02 09:00"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i, u, t, ts(c), ts(c)) for i, (u, t, c) in enumerate(RAW, 1)]
    return spark.createDataFrame(rows, USER_EVENTS)


def by_user(df):
    return {r["user_id"]: tuple(r[c] for c in df.columns[1:]) for r in df.collect()}


def test_event_funnel_rows(events):
    got = by_user(fn.event_funnel(events, STEPS, START, END, 7))
    assert set(got) == {1, 2, 3, 4, 5, 8, 9}
    assert got[1] == (nts("2016-01-01 10:00"), nts("2016-01-02 10:00"), nts("2016-01-03 10:00"), nts("2016-01-04 10:00"))
    assert got[2] == (nts("2016-01-05 10:00"), nts("2016-01-05 13:00"), nts("2016-01-05 12:00"), nts("2016-01-05 11:00"))
    assert got[3] == (nts("2016-01-10 10:00"), None, nts("2016-01-11 10:00"), None)
    assert got[4] == (nts("2016-01-01 00:01"), nts("2016-01-08 23:59"), None, None)
    assert got[5] == (nts("2016-02-01 09:00"), None, None, None)
    assert got[8] == (nts("2016-01-20 08:00"), nts("2016-01-20 08:00"), None, None)
    assert got[9] == (nts("2016-02-10 09:00"), nts("2016-02-10 10:00"), nts("2016-02-11 10:00"), None)


def test_counts_and_rates(events):
    funnel = fn.event_funnel(events, STEPS, START, END, 7)
    r = rp.funnel_report(funnel, []).collect()[0]
    assert [r[f"event_{k}_count"] for k in range(1, 5)] == [7, 5, 3, 2]
    assert [r[f"conversion_rate{i}"] for i in range(1, 7)] == pytest.approx([2 / 7, 3 / 7, 5 / 7, 3 / 5, 2 / 5, 2 / 3])


def test_rates_null_on_zero_divisor(events):
    funnel = fn.event_funnel(events, STEPS, START, END, 7)
    daily = rp.funnel_report(funnel.withColumn("d", F.to_date("event1_time")), ["d"])
    row = daily.where(F.col("d") == "2016-01-10").collect()[0]
    assert [row[f"event_{k}_count"] for k in range(1, 5)] == [1, 0, 0, 0]
    assert row["conversion_rate4"] is None and row["conversion_rate5"] is None and row["conversion_rate6"] is None


def test_past_window(events):
    funnel = rp.with_entry_dimensions(fn.event_funnel(events, STEPS, START, END, 7), None, 7, "2016-02-08")
    got = {r["user_id"]: r["past_window"] for r in funnel.collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False, 8: True, 9: False}


def test_first_ever_funnel_uses_first_signup(events):
    got = by_user(fn.first_ever_funnel(events, STEPS, "2016-01-01", "2016-02-29"))
    assert got[5][:2] == (nts("2015-12-01 09:00"), nts("2015-12-02 09:00"))
    assert 6 not in got


def test_first_event_rows_keep_ties(events):
    rows = ev.first_event_rows(events, 20).where(F.col("user_id") == 8).collect()
    assert len(rows) == 2


def test_users_missing_anchor(events):
    assert [r["user_id"] for r in ev.users_missing_anchor(events, 20, 0).collect()] == [7]


def test_ordered_funnel_requires_order(events):
    got = by_user(fn.ordered_event_funnel(events, STEPS, START, END, 7))
    # user 2 did 60 last, so 44 and 0 (earlier) do not follow it
    assert got[2] == (nts("2016-01-05 10:00"), nts("2016-01-05 13:00"), None, None)
    assert got[1][3] == nts("2016-01-04 10:00")


def test_window_sweep_is_monotone(events):
    sweep = fn.funnel_window_sweep(events, STEPS, START, END, 14).orderBy("window_days").collect()
    assert len(sweep) == 15
    for a, b in zip(sweep, sweep[1:]):
        for k in range(1, 5):
            assert a[f"event_{k}_count"] <= b[f"event_{k}_count"]
    assert [sweep[7][f"event_{k}_count"] for k in range(1, 5)] == [7, 5, 3, 2]


def test_rank_events_ties_share_rank(events):
    ranks = {r["id"]: r["event_rank"] for r in ev.rank_events(events, 20).where(F.col("user_id") == 5).collect()}
    assert sorted(ranks.values()) == [1, 2]
    ranks8 = [r["event_rank"] for r in ev.rank_events(events, 20).where(F.col("user_id") == 8).collect()]
    assert ranks8 == [1, 1]


def test_reports_keep_their_rows_without_entrants(spark, events, tmp_path):
    none = fn.event_funnel(events, STEPS, "2017-01-01 00:00:00", "2017-01-31 00:00:00", 7)
    assert [tuple(r) for r in conversion_time_quantiles(none).orderBy("step").collect()] == [(k, 0, None, None) for k in (2, 3, 4)]
    sweep = fn.funnel_window_sweep(events, STEPS, "2017-01-01 00:00:00", "2017-01-31 00:00:00", 2)
    assert [tuple(r) for r in sweep.orderBy("window_days").collect()] == [(w, 0, 0, 0, 0) for w in range(3)]
    events.where("false").write.parquet(f"{tmp_path}/user_events.parquet")
    assert tuple(event_count_narrowing_job(spark, str(tmp_path)).first()) == (0, 0, 0, 0)


def test_window_may_leave_out_the_day_of_entry(events):
    later_days = lambda days: days.between(1, 7)
    funnel = fn.conditional_funnel(events, STEPS, F.year("created_at") == 2016, later_days)
    got = by_user(funnel)
    assert set(got) == {1, 2, 3, 4, 5, 6, 8, 9}
    assert got[1] == (nts("2016-01-01 10:00"), nts("2016-01-02 10:00"), nts("2016-01-03 10:00"), nts("2016-01-04 10:00"))
    assert got[2] == (nts("2016-01-05 10:00"), None, None, None)
    assert got[4] == (nts("2016-01-01 00:01"), nts("2016-01-08 23:59"), None, None)
    assert got[9] == (nts("2016-02-10 09:00"), None, nts("2016-02-11 10:00"), None)
    past = rp.with_entry_dimensions(funnel, None, later_days, "2016-02-11").select("user_id", "past_window").collect()
    assert {r["user_id"] for r in past if not r["past_window"]} == {9}
