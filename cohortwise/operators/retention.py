"""Who comes back: weekly activity of signup cohorts, sessions, first-day actions, and the last thing done by those who left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import as_date, utc_date
from cohortwise.operators.events import in_dates, known_users, with_event_names
from cohortwise.operators.funnel import within_window
from cohortwise.operators.reporting import reached_all, ratio

#: Weeks that one number holds as bits.
_WEEKS_PER_MAP = 62


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def weekly_retention(events: DataFrame, signup, start, end) -> DataFrame:
    """Share of each signup week's users with any event in each following week.

    A user's cohort is the week (from Monday, UTC) of their first signup event with a
    date in start..end. Only weeks that end by `end` count. Every cohort has a row for
    each of them that follows it, also when nobody was active.

    Each user's active weeks are bits of a few numbers, so tasks combine a user's
    events before the shuffle, and a very active user is one row from each task.
    """
    start, end = as_date(start), as_date(end)
    first, last = _monday(start), _monday(end - dt.timedelta(days=6))
    n = max((last - first).days // 7, 0)
    week = F.floor(F.datediff(utc_date("created_at"), F.lit(first)) / 7).cast("int")
    maps = range(n // _WEEKS_PER_MAP + 1)
    one = F.expr("1L")
    counts = in_dates("created_at", first, last + dt.timedelta(days=6))
    active = [F.bit_or(F.when(counts & (F.floor(week / _WEEKS_PER_MAP) == k), F.call_function("shiftleft", one, week % _WEEKS_PER_MAP))).alias(f"weeks{k}") for k in maps]
    signed_up = (F.col("event_type") == F.lit(signup)) & in_dates("created_at", start, end)
    users = (known_users(events).where(in_dates("created_at", first, max(end, last + dt.timedelta(days=6))))
             .groupBy("user_id").agg(F.min(F.when(signed_up, F.col("created_at"))).alias("signup"), *active).where("signup is not null"))
    is_active = [F.getbit(F.coalesce(f"weeks{w // _WEEKS_PER_MAP}", F.lit(0).cast("long")), F.lit(w % _WEEKS_PER_MAP)) == 1 for w in range(n + 1)]
    cohorts = users.groupBy(F.trunc(utc_date("signup"), "week").alias("cohort_week")).agg(
        F.count("*").alias("cohort_users"), F.array(*[F.count_if(a) for a in is_active]).alias("active"))
    rows = cohorts.select("cohort_week", "cohort_users", F.posexplode("active").alias("week", "active_users"))
    number = F.col("week") - F.floor(F.datediff("cohort_week", F.lit(first)) / 7).cast("int")
    return (rows.select("cohort_week", number.alias("week_number"), "cohort_users", "active_users",
                        (F.col("active_users") / F.col("cohort_users")).alias("retention")).where("week_number >= 1"))


def last_step(n_steps: int) -> Column:
    """The highest k for which steps 1..k all have a time."""
    reached = F.lit(1)
    for k in range(2, n_steps + 1):
        reached = F.when(reached_all(n_steps, k), k).otherwise(reached)
    return reached


def dropoff_events(funnel: DataFrame, events: DataFrame, names: DataFrame, window_days: int, n_steps: int = 4) -> DataFrame:
    """The last event type of users who didn't finish the funnel, by the step they stopped at.

    A user's last event is the latest of any known type from their entry to the end of
    their window; of events at the same instant the lowest type counts. users: how many
    left with it; share: their part of all who stopped at the same step.

    Events meet their user's window by (user, date) and only the latest one of each
    task is shuffled, so one user's events never have to fit into one task.
    """
    left = funnel.select("user_id", F.col("event1_time").alias("anchor_time"), last_step(n_steps).alias("last_step")).where(F.col("last_step") < n_steps)
    known = events.where("event_type is not null").select("user_id", "event_type", "created_at", utc_date("created_at").alias("event_date"))
    latest = within_window(known, left, window_days).groupBy("user_id").agg(F.max(F.struct("created_at", (-F.col("event_type")).alias("order"))).alias("latest"))
    counts = (left.join(latest, "user_id").groupBy("last_step", (-F.col("latest.order")).alias("event_type")).agg(F.count("*").alias("users"))
              .withColumn("of_step", F.sum("users").over(Window.partitionBy("last_step"))))
    return with_event_names(counts, names).select("last_step", "event_type", "event_name", "users", ratio("users", "of_step").alias("share"))


def user_sessions(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Longest runs of a user's events in which each comes at most gap_minutes after the one before.

    Events are first summed up by user and stretch of gap_minutes, as all within one
    stretch belong together. So a user's window holds a row for each stretch of time,
    however many events they have.
    """
    gap = gap_minutes * 60_000_000
    stretches = (known_users(events).groupBy("user_id", F.floor(F.unix_micros("created_at") / gap).alias("stretch"))
                 .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count("*").alias("events")))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    opened = stretches.withColumn("opens", F.when(pause <= gap, 0).otherwise(1))
    numbered = opened.withColumn("session_number", F.sum("opens").over(in_order).cast("int"))
    return numbered.groupBy("user_id", "session_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"))


def first_day_actions(funnel: DataFrame, events: DataFrame, names: DataFrame, signup: str, n_steps: int = 4) -> DataFrame:
    """Conversion of users who did an action on their entry day, beside that of those who didn't.

    An action is an event name other than signup, from the user's entry to the end of
    that day (UTC). Users who took all steps on that day are left out, as any action
    then would seem to go with converting. Event codes without a name are no actions.
    """
    entry = utc_date("event1_time")
    in_a_day = reached_all(n_steps, n_steps)
    for k in range(2, n_steps + 1):
        in_a_day = in_a_day & (utc_date(f"event{k}_time") == entry)
    users = funnel.where(~F.coalesce(in_a_day, F.lit(False))).select(
        "user_id", F.col("event1_time").alias("anchor_time"), reached_all(n_steps, n_steps).alias("converted"))
    total = users.agg(F.count("*").alias("users"), F.count_if("converted").alias("converted")).first()
    dated = known_users(events).select("user_id", "event_type", "created_at", utc_date("created_at").alias("event_date"))
    codes = within_window(dated, users.select("user_id", "anchor_time"), 0).select("user_id", "event_type").distinct()
    actions = names.where(F.col("event_name") != signup).select(F.col("enum").alias("event_type"), "event_name").distinct()
    did = codes.join(actions, "event_type").select("user_id", "event_name").distinct().join(users, "user_id")
    counts = did.groupBy("event_name").agg(F.count("*").alias("users"), F.count_if("converted").alias("converted"))
    counts = counts.withColumns({"other_users": F.lit(total.users) - F.col("users"), "other_converted": F.lit(total.converted) - F.col("converted")})
    return counts.select("event_name", "users", "converted", ratio("converted", "users").alias("conversion_rate"),
                         "other_users", "other_converted", ratio("other_converted", "other_users").alias("other_conversion_rate"))
