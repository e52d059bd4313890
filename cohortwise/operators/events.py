"""Event-log operators: filters, name lookup, cohorts, first events and ranks.

The log is assumed to hold repeated deliveries (same id, later received_at),
NULL users and types, and very uneven activity per user.  Aggregations are
written so that Spark combines rows map-side before any shuffle; per-user
windows are avoided because one user may hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import as_date, utc_date, utc_timestamp
from cohortwise.operators.columns import as_col, bounded_broadcast
from cohortwise.operators.ranking import rank_within

# Upper bound on rows of a code lookup we are willing to broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def events_of_type(events: DataFrame, types) -> DataFrame:
    """Keep one event type or a list of them (pushed to the scan)."""
    types = list(types) if isinstance(types, (list, tuple, set, frozenset)) else [types]
    return events.where(F.col("event_type").isin(types))


def events_of_users(events: DataFrame, users) -> DataFrame:
    """Keep one user or a list of them (pushed to the scan)."""
    users = list(users) if isinstance(users, (list, tuple, set, frozenset)) else [users]
    return events.where(F.col("user_id").isin(users))


def in_dates(ts, start, end):
    """UTC calendar dates start..end inclusive, as a half-open instant range
    [start 00:00, end+1 00:00) so the test reaches the parquet scan."""
    import datetime as dt
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    ts = as_col(ts)
    return (ts >= utc_timestamp(lo)) & (ts < utc_timestamp(hi))


def events_in_dates(events: DataFrame, start, end, column: str = "created_at") -> DataFrame:
    """Events whose UTC date lies in start..end inclusive; the whole last day counts."""
    return events.where(in_dates(column, start, end))


def between_instants(ts, start, end):
    return as_col(ts).between(utc_timestamp(start), utc_timestamp(end))


def events_between(events: DataFrame, start, end, column: str = "created_at") -> DataFrame:
    """Events with start <= created_at <= end (instants, both ends inclusive)."""
    return events.where(between_instants(column, start, end))


def known_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull())


def with_event_names(events: DataFrame, names: DataFrame) -> DataFrame:
    """Left join from code to name; unknown or NULL codes get a NULL name.

    The lookup has one row per code, so it is broadcast after a size check and
    the join runs map-side without shuffling the log.
    """
    lookup = names.select(F.col("enum").alias("_code"), "event_name")
    joined = events.join(bounded_broadcast(lookup, LOOKUP_BROADCAST_ROWS),
                         F.col("event_type") == F.col("_code"), "left")
    return joined.drop("_code")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per id, keeping the copy with the earliest received_at.

    Copies of an id agree on user, type and creation time, so the minimum of a
    struct led by received_at picks the earliest copy whole.
    """
    rest = [c for c in events.columns if c not in ("id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    out = events.groupBy("id").agg(first)
    return out.select("id", *[F.col(f"_first.{c}").alias(c) for c in rest],
                      F.col("_first.received_at").alias("received_at")).select(*events.columns)


def users_who_did(events: DataFrame, step) -> DataFrame:
    """Distinct non-NULL users with at least one event of the given type."""
    return known_users(events_of_type(events, step)).select("user_id").distinct()


def cohort_users(events: DataFrame, step, start=None, end=None) -> DataFrame:
    """Distinct users who did step, optionally with the event's UTC date in start..end."""
    ev = events_of_type(events, step)
    if start is not None and end is not None:
        ev = events_in_dates(ev, start, end)
    return known_users(ev).select("user_id").distinct()


def cohort_events(events: DataFrame, step, start=None, end=None) -> DataFrame:
    """All events of the users who did step (in a date range): a semi join.

    Adaptive execution splits a hot user's partition of the log across tasks.
    """
    return events.join(cohort_users(events, step, start, end), "user_id", "left_semi")


def with_anchor(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Inner join putting each user's anchor_time on every event."""
    return events.join(anchors, "user_id", "inner")


def events_since_anchor(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Events at or after the user's anchor (the anchor instant counts)."""
    return with_anchor(events, anchors).where(F.col("created_at") >= F.col("anchor_time"))


def count_events(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("events"))


def first_event_times(events: DataFrame, step) -> DataFrame:
    """Earliest created_at of one event type per user (bad clocks included)."""
    return (known_users(events_of_type(events, step))
            .groupBy("user_id").agg(F.min("created_at").alias("first_time")))


def rank_events(events: DataFrame, step) -> DataFrame:
    """Rank of each (deduplicated) event among the user's events of one type by
    time: 1 + the number of the user's events strictly earlier, so ties share a
    rank and the next rank skips.

    The rank is computed by a distributed range sort rather than a per-user
    window, so a very active user is spread over many tasks.
    """
    ev = dedupe_events(known_users(events_of_type(events, step)).select("id", "user_id", "created_at", "received_at"))
    ranked = rank_within(ev.select("id", "user_id", "created_at"), ["user_id"], ["created_at"],
                         dense=False, rank_col="event_rank")
    return ranked.select("id", "user_id", "created_at", "event_rank")


def first_event_rows(events: DataFrame, step) -> DataFrame:
    """The whole first row(s) of one event type per user, keeping ties.

    The per-user minimum is a combinable aggregate; the rows are found by an
    equi join on (user_id, created_at), whose key spreads a hot user by time.
    """
    ev = dedupe_events(known_users(events_of_type(events, step)))
    firsts = ev.groupBy("user_id").agg(F.min("created_at").alias("created_at"))
    return ev.join(firsts, ["user_id", "created_at"], "left_semi").select(*events.columns)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


def earliest_event(events: DataFrame, user, step) -> DataFrame:
    """One user's earliest event of a type: least created_at, then least id, then
    earliest received_at.  A global min of a struct, combined map-side."""
    ev = events.where((F.col("user_id") == F.lit(user)) & (F.col("event_type") == F.lit(step)))
    order = ["created_at", "id", "received_at"]
    rest = [c for c in events.columns if c not in order]
    best = ev.agg(F.min(F.struct(*order, *rest)).alias("_e"))
    return best.where(F.col("_e").isNotNull()).select(*[F.col(f"_e.{c}").alias(c) for c in events.columns])


def top_users(events: DataFrame, step, n: int = 100) -> DataFrame:
    """The n highest user ids among users who did step (a top-k report)."""
    return users_who_did(events, step).orderBy(F.col("user_id").desc()).limit(n)


def users_missing_anchor(events: DataFrame, first, later) -> DataFrame:
    """Users with a `later` event but never a `first` one, with their first later time.

    One combinable aggregate per user replaces an anti join of the log.
    """
    ev = known_users(events_of_type(events, [first, later]))
    per_user = ev.groupBy("user_id").agg(
        F.max((F.col("event_type") == F.lit(first)).cast("int")).alias("_has_first"),
        F.min(F.when(F.col("event_type") == F.lit(later), F.col("created_at"))).alias("first_later_time"))
    return per_user.where((F.col("_has_first") == 0) & F.col("first_later_time").isNotNull()) \
        .select("user_id", "first_later_time")


def user_event_history(events: DataFrame, names: DataFrame, users: Iterable[int]) -> DataFrame:
    """All events (one row per id, earliest delivery) of the listed users, with names."""
    ev = dedupe_events(events_of_users(events, list(users)))
    return with_event_names(ev, names).select(
        "id", "user_id", "event_type", "event_name", "created_at", "received_at")


def utc_event_date(events: DataFrame, column: str = "created_at", name: str = "event_date") -> DataFrame:
    return events.withColumn(name, utc_date(column))
