"""Funnel and event-log jobs over <tables_dir>/user_events.parquet and friends.

The standard reports look at users who signed up in March 2025 with a 3-day
conversion window; the four steps are signup (20), workspace (60), contacts
imported (44) and message sent (0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.dates import add_days, as_date, past_window, utc_date, utc_timestamp
from cohortwise.operators import events as ev_ops
from cohortwise.operators import funnel as fn
from cohortwise.operators import reporting as rp
from cohortwise.operators.retention import dropoff_events, first_day_actions, weekly_retention
from cohortwise.session import new_work_dir
from cohortwise.sources.tables import publish_model, read_events, read_table, table_path
from cohortwise.streaming.event_stream import FunnelSpec
from cohortwise.streaming.revisions import funnel_revisions, take_in_days

# Event codes of the four report steps, in funnel order.
FUNNEL_STEPS = (20, 60, 44, 0)
# The same steps by their names in the code lookup.
FUNNEL_STEP_NAMES = ("signup_completed", "workspace_created", "contacts_imported", "message_sent")
SIGNUP = 20
MARCH_START = "2025-03-01 00:00:00"
MARCH_END = "2025-03-31 23:59:59.999999"
MARCH_FIRST_DAY = "2025-03-01"
MARCH_LAST_DAY = "2025-03-31"
WINDOW_DAYS = 3
FUNNEL_COLUMNS = ["user_id", "event1_time", "event2_time", "event3_time", "event4_time"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_events")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_type_enum")


def event_funnel_job(spark: SparkSession, tables_dir: str, start=MARCH_START, end=MARCH_END,
                     window_days: int = WINDOW_DAYS, steps=FUNNEL_STEPS,
                     publish_as: str | None = "event_funnel") -> DataFrame:
    """Four-step funnel of users whose first signup in [start, end] anchors them.

    It is stored once and named publish_as for the reports that read it.
    """
    funnel = fn.event_funnel(_events(spark, tables_dir), steps, start, end, window_days)
    if publish_as:
        funnel = publish_model(funnel, publish_as, new_work_dir(spark, publish_as))
    return funnel.select(*FUNNEL_COLUMNS)


def named_event_funnel_job(spark: SparkSession, tables_dir: str, start=MARCH_FIRST_DAY,
                           end=MARCH_LAST_DAY, window_days: int = WINDOW_DAYS,
                           step_names=FUNNEL_STEP_NAMES) -> DataFrame:
    """The funnel with steps chosen by event name and an entry date range."""
    return fn.named_event_funnel(_events(spark, tables_dir), _names(spark, tables_dir),
                                 step_names, start, end, window_days)


def first_ever_funnel_job(spark: SparkSession, tables_dir: str, start=MARCH_FIRST_DAY,
                          end=MARCH_LAST_DAY) -> DataFrame:
    return fn.first_ever_funnel(_events(spark, tables_dir), FUNNEL_STEPS, start, end)


def cohort_step_times_job(spark: SparkSession, tables_dir: str, start=MARCH_FIRST_DAY,
                          end=MARCH_LAST_DAY) -> DataFrame:
    return fn.cohort_step_times(_events(spark, tables_dir), FUNNEL_STEPS, start, end)


def funnel_report_job(spark: SparkSession, tables_dir: str, as_of="2025-03-20",
                      window_days: int = WINDOW_DAYS) -> DataFrame:
    """Weekly report of the named funnel, split by whether the window has closed on as_of.

    The funnel is stored first, and the report reads the stored table."""
    funnel = publish_model(named_event_funnel_job(spark, tables_dir, window_days=window_days),
                           "named_event_funnel", new_work_dir(spark, "named_event_funnel"))
    return rp.weekly_funnel_report(funnel, window_days, as_of)


def funnel_report_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.weekday_funnel_report(named_event_funnel_job(spark, tables_dir))


def funnel_report_by_plan_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March funnel by plan tier, to compare conversion between tiers."""
    return rp.plan_tier_funnel_report(named_event_funnel_job(spark, tables_dir), read_table(spark, tables_dir, "app_users"))


def later_days_report_job(spark: SparkSession, tables_dir: str, first_day: int = 1, last_day: int = 7,
                          as_of="2025-03-20") -> DataFrame:
    """Weekly report of March signups that counts only steps taken on later days, not on the day of signup.

    It shows who came back to go on, as opposed to trying everything at once.
    """
    entered = ev_ops.in_dates("created_at", MARCH_FIRST_DAY, MARCH_LAST_DAY)
    funnel = fn.conditional_funnel(_events(spark, tables_dir), FUNNEL_STEPS, entered,
                                   lambda days: days.between(first_day, last_day))
    return rp.weekly_funnel_report(funnel, last_day, as_of)


def funnel_trend_refresh_job(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-06-30",
                             window_days: int = 7, as_of="2025-06-30") -> DataFrame:
    """Rebuild the named funnel and its trend by day, week, month, quarter and year of entry.

    The tables funnel_trend_users and funnel_trend are written anew each time and
    replaced whole; the trend reads the stored funnel.
    """
    funnel = publish_model(named_event_funnel_job(spark, tables_dir, start, end, window_days),
                           "funnel_trend_users", new_work_dir(spark, "funnel_trend_users"))
    return publish_model(rp.funnel_trend(funnel, window_days, as_of), "funnel_trend", new_work_dir(spark, "funnel_trend"))


def next_week_funnel_job(spark: SparkSession, tables_dir: str, first_day: int = 1, last_day: int = 7,
                         as_of="2025-04-01") -> DataFrame:
    """What users who signed up on a working day in March did in the week after it.

    Users who weren't seen again in that week are left out.  past_window tells
    whether as_of lies outside the user's window.
    """
    entered = ev_ops.in_dates("created_at", MARCH_FIRST_DAY, MARCH_LAST_DAY) & (F.weekday(utc_date("created_at")) < 5)
    in_window = lambda days: days.between(first_day, last_day)
    funnel = fn.conditional_funnel(_events(spark, tables_dir), FUNNEL_STEP_NAMES, entered, in_window,
                                   names=_names(spark, tables_dir), only_active=True)
    return funnel.select(*FUNNEL_COLUMNS, past_window("event1_time", in_window, as_of).alias("past_window"))


def funnel_dropoff_events_job(spark: SparkSession, tables_dir: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """The last thing that March signups did before they left the funnel, from the stored funnel."""
    funnel = event_funnel_job(spark, tables_dir, window_days=window_days)
    after = add_days(utc_timestamp(as_date(MARCH_END)), window_days + 1)
    events = _events(spark, tables_dir).where((F.col("created_at") >= utc_timestamp(MARCH_START)) & (F.col("created_at") < after))
    return dropoff_events(funnel, events, _names(spark, tables_dir), window_days)


def retention_by_cohort_week_job(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Share of each signup week's users who were active in each following week."""
    return weekly_retention(read_events(spark, table_path(tables_dir, "user_events")), SIGNUP, start, end)


def funnel_revisions_job(spark: SparkSession, tables_dir: str, start="2025-01-01 00:00:00",
                         end="2025-06-30 23:59:59.999999", window_days: int = 7) -> DataFrame:
    """How late arrivals change funnel counts that were already reported, by arrival day and entry date."""
    state = new_work_dir(spark, "funnel_revisions")
    take_in_days(spark, _events(spark, tables_dir), state, FunnelSpec(FUNNEL_STEPS, start, end, window_days))
    return funnel_revisions(spark, state, len(FUNNEL_STEPS))


def first_day_actions_job(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-06-22", window_days: int = 7) -> DataFrame:
    """Which actions on the signup day go with finishing the funnel, among users whose window has closed."""
    funnel = publish_model(named_event_funnel_job(spark, tables_dir, start, end, window_days),
                           "first_day_users", new_work_dir(spark, "first_day_users"))
    return first_day_actions(funnel, _events(spark, tables_dir), _names(spark, tables_dir), FUNNEL_STEP_NAMES[0])


def mature_cohort_report_job(spark: SparkSession, tables_dir: str, start="2025-01-01 00:00:00",
                             end="2025-06-30 23:59:59.999999", window_days: int = 7,
                             as_of="2025-06-30") -> DataFrame:
    """Monthly trend over the whole half year, showing only months past the window."""
    funnel = fn.event_funnel(_events(spark, tables_dir), FUNNEL_STEPS, start, end, window_days)
    return rp.monthly_mature_report(funnel, window_days, as_of)


def ordered_event_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.ordered_event_funnel(_events(spark, tables_dir), FUNNEL_STEPS, MARCH_START, MARCH_END,
                                   WINDOW_DAYS)


def funnel_window_sweep_job(spark: SparkSession, tables_dir: str, max_window: int = 14) -> DataFrame:
    return fn.funnel_window_sweep(_events(spark, tables_dir), FUNNEL_STEPS, MARCH_START, MARCH_END,
                                  max_window)


def funnel_step_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_step_lags(event_funnel_job(spark, tables_dir))


def funnel_anchors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.anchor_comparison(_events(spark, tables_dir), SIGNUP, MARCH_START, MARCH_END)


def user_first_step_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.first_step_times(_events(spark, tables_dir), FUNNEL_STEPS)


def sparse_step_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.sparse_step_times(_events(spark, tables_dir), FUNNEL_STEPS)


def anchored_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.anchored_events(_events(spark, tables_dir), SIGNUP, MARCH_START, MARCH_END)


def users_missing_anchor_job(spark: SparkSession, tables_dir: str, first: int = SIGNUP,
                             later: int = 0) -> DataFrame:
    return ev_ops.users_missing_anchor(_events(spark, tables_dir), first, later)


def users_who_did_job(spark: SparkSession, tables_dir: str, step: int = 60) -> DataFrame:
    return ev_ops.users_who_did(_events(spark, tables_dir), step)


def first_event_times_job(spark: SparkSession, tables_dir: str, step: int = SIGNUP) -> DataFrame:
    return ev_ops.first_event_times(_events(spark, tables_dir), step)


def rank_events_job(spark: SparkSession, tables_dir: str, step: int = SIGNUP) -> DataFrame:
    return ev_ops.rank_events(_events(spark, tables_dir), step)


def first_event_rows_job(spark: SparkSession, tables_dir: str, step: int = SIGNUP) -> DataFrame:
    return ev_ops.first_event_rows(_events(spark, tables_dir), step)


def preview_events_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ev_ops.preview(_events(spark, tables_dir), n)


def earliest_event_job(spark: SparkSession, tables_dir: str, user: int = 1001, step: int = SIGNUP) -> DataFrame:
    return ev_ops.earliest_event(_events(spark, tables_dir), user, step)


def top_users_job(spark: SparkSession, tables_dir: str, step: int = 0, n: int = 100) -> DataFrame:
    return ev_ops.top_users(_events(spark, tables_dir), step, n)


def cohort_events_job(spark: SparkSession, tables_dir: str, start=MARCH_FIRST_DAY,
                      end=MARCH_LAST_DAY) -> DataFrame:
    cohort = ev_ops.cohort_events(_events(spark, tables_dir), SIGNUP, start, end)
    return ev_ops.dedupe_events(cohort).select("id", "user_id", "event_type", "created_at", "received_at")


def user_event_history_job(spark: SparkSession, tables_dir: str,
                           users=(1001, 1000000002, 1000000003, 1000000004)) -> DataFrame:
    return ev_ops.user_event_history(_events(spark, tables_dir), _names(spark, tables_dir), users)


def event_count_narrowing_job(spark: SparkSession, tables_dir: str, start=MARCH_FIRST_DAY,
                              end=MARCH_LAST_DAY) -> DataFrame:
    """Row counts under narrowing filters, from one pass and one per-user aggregate.

    Instead of semi-joining the log to signup users, each user's funnel rows are
    counted together with two flags (signed up at all, signed up in the range),
    and the flagged counts are summed.
    """
    events = _events(spark, tables_dir)
    funnel_row = F.col("event_type").isin(list(FUNNEL_STEPS))
    signup = F.col("event_type") == F.lit(SIGNUP)
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(funnel_row).alias("_funnel"),
        F.max(signup.cast("int")).alias("_signed"),
        F.max((signup & ev_ops.in_dates("created_at", start, end)).cast("int")).alias("_cohort"))
    known = F.col("user_id").isNotNull()
    return per_user.agg(
        F.coalesce(F.sum("_all"), F.lit(0)).alias("all_events"),
        F.coalesce(F.sum("_funnel"), F.lit(0)).alias("funnel_events"),
        F.coalesce(F.sum(F.when(known & (F.col("_signed") == 1), F.col("_funnel"))), F.lit(0)).alias(
            "funnel_events_of_signups"),
        F.coalesce(F.sum(F.when(known & (F.col("_cohort") == 1), F.col("_funnel"))), F.lit(0)).alias(
            "funnel_events_of_cohort"))


def union_event_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortwise.sources.ingest import union_event_sources
    return union_event_sources(_events(spark, tables_dir), read_table(spark, tables_dir, "app_users"))


def funnel_conversion_forecast_job(spark: SparkSession, tables_dir: str, as_of=None,
                                   start="2025-01-01", window_days: int = 7) -> DataFrame:
    """Forecast final step counts of the entry days still inside their window on as_of.

    Completion curves are learned from the entry days since start that were at
    least window_days old on as_of.  Only events received by the end of as_of
    are used, so an earlier as_of replays what the log held on that day (and
    the forecast can be checked against what happened later).  as_of defaults
    to the day by which 99 % of the log had arrived (one scalar aggregate), so
    that a few stragglers can't move it past every open window.
    """
    from cohortwise.operators.forecast import forecast_young_cohorts

    events = _events(spark, tables_dir)
    if as_of is None:
        as_of = events.agg(F.percentile_approx(utc_date("received_at"), 0.99).alias("d")).first()["d"]
    last = f"{as_date(as_of).isoformat()} 23:59:59.999999"
    events = events.where(F.col("received_at") <= utc_timestamp(last))
    funnel = fn.event_funnel(events, FUNNEL_STEPS, f"{as_date(start).isoformat()} 00:00:00", last, window_days)
    return forecast_young_cohorts(funnel, window_days, as_of, len(FUNNEL_STEPS))
