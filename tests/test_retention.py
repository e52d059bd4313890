"""Retention, trends, milestones and product changes on small hand-worked tables. All rows are made up for the test."""

import decimal

import pytest
from pyspark.sql import functions as F

from cohortwise.functions.dates import add_days
from cohortwise.functions.money import format_rate
from cohortwise.operators import funnel as fn
from cohortwise.operators.retention import dropoff_events, first_day_actions, user_sessions, weekly_retention
from cohortwise.plans import funnel_jobs as fj
from cohortwise.sources.schemas import USER_EVENTS
from cohortwise.sources.tables import read_events
from tests.conftest import d, nts, ts

D = decimal.Decimal
STEPS = (20, 60, 44, 0)


def log(spark, rows):
    return spark.createDataFrame([(k, u, t, ts(c), ts(c)) for k, (u, t, c) in enumerate(rows)], USER_EVENTS)


def test_weekly_retention_has_every_week_of_a_long_range(spark):
    """2024-01-01 is a Monday. User 1 signs up twice and returns in weeks 1 and 70, user 2 never, and user 3 before the range."""
    rows = [(1, 20, "2024-01-03 10:00"), (1, 20, "2024-01-10 10:00"), (1, None, "2025-05-11 23:59"), (2, 20, "2024-01-07 23:59"), (2, 20, "2024-01-07 23:59"),
            (3, 20, "2023-12-31 10:00"), (3, 5, "2024-01-09 10:00"), (None, 20, "2024-01-09 10:00"), (4, 20, "2025-05-12 00:00")]
    got = {(r.cohort_week, r.week_number): (r.cohort_users, r.active_users, r.retention) for r in weekly_retention(log(spark, rows), 20, "2024-01-01", "2025-05-12").collect()}
    assert got == {(d("2024-01-01"), w): (2, int(w in (1, 70)), 0.5 * (w in (1, 70))) for w in range(1, 71)}


def test_rates_round_halves_up(spark):
    pairs = spark.createDataFrame([(1, 32), (25, 2), (3, 7), (0, 5), (1, 0), (1, 800), (None, 3), (12345, 1)], "a long, b long")
    assert [r[0] for r in pairs.select(format_rate("a", "b")).collect()] == ["3.13%", "1250.00%", "42.86%", "0.00%", None, "0.13%", None, "1234500.00%"]


def test_trend_replaces_both_tables(spark, tmp_path):
    names = spark.createDataFrame([(20, "signup_completed"), (60, "workspace_created"), (44, "contacts_imported"), (0, "message_sent")], "enum int, event_name string")
    for place, users in (("a", 3), ("b", 1)):
        log(spark, [(u, 20, "2025-01-31 10:00") for u in range(users)] + [(0, 60, "2025-02-07 23:00"), (9, 20, "2025-06-23 00:00")]).write.parquet(f"{tmp_path}/{place}/user_events.parquet")
        names.write.parquet(f"{tmp_path}/{place}/event_type_enum.parquet")
        got = {(r.grain, r.period_start): (r.event_1_count, r.event_2_count, r.conversion_rate3, r.conversion_rate4) for r in fj.funnel_trend_refresh_job(spark, f"{tmp_path}/{place}").collect()}
        starts = {"date": "2025-01-31", "week": "2025-01-27", "month": "2025-01-01", "quarter": "2025-01-01", "year": "2025-01-01"}
        assert got == {(g, d(day)): (users, 1, "33.33%" if users == 3 else "100.00%", "0.00%") for g, day in starts.items()}
        assert spark.table("funnel_trend_users").count() == users + 1 and spark.table("funnel_trend").count() == 5


def test_last_events_before_leaving(spark):
    """User 1 finishes; 2 stops at step 2 with two events at one instant; 3 only signs up; 4 skips step 2."""
    events = log(spark, [(1, t, "2025-03-01 10:00") for t in STEPS] + [
        (2, 20, "2025-03-02 10:00"), (2, 60, "2025-03-03 10:00"), (2, 9, "2025-03-04 10:00"), (2, 7, "2025-03-04 10:00"), (2, None, "2025-03-05 10:00"), (2, 7, "2025-03-06 00:00"),
        (3, 20, "2025-03-02 10:00"), (3, 9, "2025-03-02 09:00"), (4, 20, "2025-03-02 10:00"), (4, 44, "2025-03-02 10:00")])
    names = spark.createDataFrame([(7, "seven"), (20, "signup")], "enum int, event_name string")
    funnel = fn.event_funnel(events, STEPS, "2025-03-01 00:00:00", "2025-03-31 00:00:00", 3)
    assert {tuple(r) for r in dropoff_events(funnel, events, names, 3).collect()} == {(2, 7, "seven", 1, 1.0), (1, 20, "signup", 2, 1.0)}


def test_only_active_users_stay_if_asked(spark):
    events = log(spark, [(1, 20, "2025-03-03 10:00"), (1, 60, "2025-03-03 11:00"), (2, 20, "2025-03-03 10:00"), (2, None, "2025-03-10 10:00"), (3, 20, "2025-03-03 10:00"), (3, 60, "2025-03-11 00:00")])
    funnel = lambda **more: {r.user_id: r.event2_time for r in fn.conditional_funnel(events, STEPS, F.lit(True), lambda days: days.between(1, 7), **more).collect()}
    assert funnel() == {1: None, 2: None, 3: None} and funnel(only_active=True) == {2: None}


def test_sessions_end_after_more_than_half_an_hour(spark):
    """User 1 pauses for exactly 30 minutes, then for a microsecond more, and stays past midnight."""
    times = [(1, "2025-03-01 23:10"), (1, "2025-03-01 23:40"), (1, "2025-03-02 00:05"), (1, "2025-03-02 00:05"), (1, "2025-03-02 00:35:00.000001"), (2, "1969-12-31 23:59"), (2, "1970-01-01 00:01"), (None, "2025-03-01 10:00")]
    got = {tuple(r) for r in user_sessions(log(spark, [(u, 5, t) for u, t in times]), 30).collect()}
    assert got == {(1, 1, nts("2025-03-01 23:10"), nts("2025-03-02 00:05"), 4), (1, 2, nts("2025-03-02 00:35:00.000001"), nts("2025-03-02 00:35:00.000001"), 1),
                   (2, 1, nts("1969-12-31 23:59"), nts("1970-01-01 00:01"), 2)}


def test_first_day_actions_leave_out_who_did_all_in_a_day(spark):
    """User 1 does all steps in a day; 2 converts later and does `tour` twice, by two codes; 3 does it before signing up; 4 a day after."""
    events = log(spark, [(1, t, "2025-03-01 10:00") for t in (*STEPS, 7)] + [(2, t, "2025-03-02 10:00") for t in (20, 60, 7, 8, 9)] + [(2, 44, "2025-03-03 10:00"), (2, 0, "2025-03-03 10:00")] + [
        (3, 7, "2025-03-02 09:00"), (3, 20, "2025-03-02 10:00"), (3, 60, "2025-03-02 10:00"), (4, 20, "2025-03-02 10:00"), (4, 7, "2025-03-03 00:00")])
    names = spark.createDataFrame([(20, "signup"), (60, "space"), (7, "tour"), (8, "tour"), (9, None)], "enum int, event_name string")
    funnel = fn.event_funnel(events, STEPS, "2025-03-01 00:00:00", "2025-03-31 00:00:00", 3)
    assert {tuple(r) for r in first_day_actions(funnel, events, names, "signup").collect()} == {("tour", 1, 1, 1.0, 2, 0, 0.0), ("space", 2, 1, 0.5, 1, 0, 0.0)}


def test_any_table_can_be_an_event_log(spark, tmp_path):
    spark.createDataFrame([(7, 3, ts("2025-02-28 12:00"), "more")], "who long, what int, at timestamp, note string").write.parquet(f"{tmp_path}/clicks")
    events = read_events(spark, f"{tmp_path}/clicks", {"user_id": "who", "event_type": "what", "created_at": "at"})
    assert events.columns == ["user_id", "event_type", "created_at"]
    assert events.select(add_days("created_at", 2)).first()[0] == nts("2025-03-02 12:00")
    with pytest.raises(Exception):
        read_events(spark, f"{tmp_path}/clicks", {"user_id": "nobody"})
