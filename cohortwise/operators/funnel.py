"""Funnels: anchor each user on a first step, then find the later steps.

Scale notes
-----------
* Only step events are read (the step filter reaches the scan), and for a
  bounded window only the instants that can fall in a window are read.
* Anchors are a combinable per-user minimum.
* Later steps are found by joining step events to anchors on
  (user_id, event_date), with each anchor expanded to the window_days + 1
  dates of its window.  The date in the key spreads one very active user over
  as many tasks as there are days, instead of sending all of that user's events
  to one task; the expansion is bounded by the window parameter, not the data.
* Without a window, each user's events are first reduced to one row per
  (step, day) by a combinable aggregate; only the anchor's own day needs the
  raw events, again joined on (user_id, event_date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import (
    as_date, days_between, utc_date, utc_timestamp, whole_seconds_between,
)
from cohortwise.functions.steps import step_codes, step_condition
from cohortwise.operators.events import (
    between_instants, dedupe_events, in_dates, known_users, with_event_names,
)

DEFAULT_STEPS = (20, 60, 44, 0)
# Codes that the names of a funnel may have before they are joined instead of pushed to the scan.
MAX_PUSHED_CODES = 1_000


def step_time_columns(n_steps: int, prefix: str = "event", suffix: str = "_time") -> list[str]:
    return [f"{prefix}{k}{suffix}" for k in range(1, n_steps + 1)]


def _disjoint(code_sets) -> bool:
    seen: set = set()
    for codes in code_sets:
        if codes is None or seen & codes:
            return False
        seen |= codes
    return True


def tag_steps(events: DataFrame, steps, column: str = "event_type") -> DataFrame:
    """One row per (step event, step it matches): user_id, step (1-based), created_at.

    Rows with a NULL user, or matching no step, are dropped.  A code may belong
    to several steps; then the event appears once per step.
    """
    conds = [step_condition(s, column) for s in steps]
    ev = known_users(events).where(reduce(lambda a, b: a | b, conds))
    codes = [step_codes(s) for s in steps]
    if _disjoint(codes):
        step = reduce(lambda acc, kc: acc.when(kc[1], F.lit(kc[0])),
                      list(enumerate(conds, 1))[1:],
                      F.when(conds[0], F.lit(1)))
        return ev.select("user_id", step.alias("step"), "created_at")
    tags = F.array(*[F.when(c, F.lit(k)) for k, c in enumerate(conds, 1)])
    return (ev.select("user_id", "created_at", F.explode(tags).alias("step"))
            .where(F.col("step").isNotNull())
            .select("user_id", "step", "created_at"))


def funnel_anchors(tagged: DataFrame, start, end, by_date: bool = False) -> DataFrame:
    """Earliest step-1 time per user inside the range: user_id, anchor_time.

    by_date=False: start <= created_at <= end as instants.
    by_date=True: the UTC date of created_at in start..end, whole last day included.
    """
    in_range = in_dates("created_at", start, end) if by_date else between_instants("created_at", start, end)
    return (tagged.where((F.col("step") == 1) & in_range)
            .groupBy("user_id").agg(F.min("created_at").alias("anchor_time")))


def first_ever_anchors(tagged: DataFrame, start, end) -> DataFrame:
    """For users with a step-1 event whose UTC date lies in start..end, their
    earliest step-1 time ever (which may precede the range)."""
    s1 = tagged.where(F.col("step") == 1)
    per_user = s1.groupBy("user_id").agg(
        F.min("created_at").alias("anchor_time"),
        F.max(in_dates("created_at", start, end).cast("int")).alias("_in_range"))
    return per_user.where(F.col("_in_range") == 1).select("user_id", "anchor_time")


def _with_event_date(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("event_date", utc_date("created_at"))


def first_at_or_after(tagged: DataFrame, starts: DataFrame, step: int, last_day: str, out_col: str) -> DataFrame:
    """Per user: earliest created_at of `step` events at or after the user's `start`
    instant and on or before the date column last_day.

    starts: user_id, start, <last_day>.  Returns user_id, out_col (users
    without a match are absent).
    """
    ev = _with_event_date(tagged.where(F.col("step") == step))
    s = starts.where(F.col("start").isNotNull()).withColumn("_start_date", utc_date("start"))
    days = s.select("user_id", "start",
                    F.explode(F.sequence(F.col("_start_date"), F.col(last_day))).alias("event_date"))
    hits = ev.join(days, ["user_id", "event_date"]).where(F.col("created_at") >= F.col("start"))
    return hits.groupBy("user_id").agg(F.min("created_at").alias(out_col))


def since_anchor(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """user_id, anchor_time, step and created_at of the events that can be a user's first of a step at or after the anchor.

    On the anchor's own day these are the raw events; of each later day only the
    earliest of each step is needed.  All steps share one pass.
    """
    a = anchors.select("user_id", "anchor_time", utc_date("anchor_time").alias("_anchor_date"))
    daily = events.groupBy("user_id", "step", "event_date").agg(F.min("created_at").alias("created_at"))
    later = daily.join(a, "user_id").where(F.col("event_date") > F.col("_anchor_date"))
    same_day = (events.join(a.withColumnRenamed("_anchor_date", "event_date"), ["user_id", "event_date"])
                .where(F.col("created_at") >= F.col("anchor_time")))
    columns = ["user_id", "anchor_time", "step", "created_at"]
    return later.select(columns).unionByName(same_day.select(columns))


def within_window(events: DataFrame, anchors: DataFrame, window_days: int) -> DataFrame:
    """Events (with event_date) of anchored users at or after the anchor and at
    most window_days calendar days after its date, beside anchor_time.

    The day test is an equi join on (user_id, event_date) against each anchor's
    window_days + 1 dates rather than a residual on user_id alone, so a very
    active user is spread over one join key per day.
    """
    a_days = anchors.withColumn("_anchor_date", utc_date("anchor_time"))
    days = a_days.select("user_id", "anchor_time", F.explode(
        F.sequence(F.col("_anchor_date"), F.date_add("_anchor_date", window_days))).alias("event_date"))
    return (events.join(days, ["user_id", "event_date"])
            .where(F.col("created_at") >= F.col("anchor_time")))


def later_step_times(tagged: DataFrame, anchors: DataFrame, n_steps: int, window_days: int | None,
                     counts_on: Callable[[Column], Column] | None = None) -> DataFrame:
    """Funnel table from anchors: user_id, event1_time (the anchor), and for each
    later step the earliest time at or after the anchor, within window_days
    calendar days of it when given, and on a day for whose distance from it
    counts_on holds.  Later steps are compared with the anchor only, not with
    each other."""
    cols = step_time_columns(n_steps)
    a = anchors.select("user_id", "anchor_time")
    later = _with_event_date(tagged.where(F.col("step") >= 2))
    hits = since_anchor(later, a) if window_days is None else within_window(later, a, window_days)
    if counts_on is not None:
        hits = hits.where(counts_on(days_between("anchor_time", "created_at")))
    times = hits.groupBy("user_id").agg(*[
        F.min(F.when(F.col("step") == k, F.col("created_at"))).alias(cols[k - 1])
        for k in range(2, n_steps + 1)])
    out = a.join(times, "user_id", "left")
    return out.select("user_id", F.col("anchor_time").alias(cols[0]), *cols[1:])


def _window_bounds(start, end, window_days: int | None, by_date: bool):
    """Instant bounds [lo, hi) outside which no event can be a funnel step."""
    lo = utc_timestamp(as_date(start)) if by_date else utc_timestamp(start)
    if window_days is None:
        return lo, None
    last = as_date(end) + dt.timedelta(days=window_days + 1)
    return lo, utc_timestamp(last)


def _prune(tagged: DataFrame, lo: Column, hi: Column | None) -> DataFrame:
    cond = F.col("created_at") >= lo
    if hi is not None:
        cond = cond & (F.col("created_at") < hi)
    return tagged.where(cond)


def event_funnel(events: DataFrame, steps=DEFAULT_STEPS, start=None, end=None,
                 window_days: int | None = None) -> DataFrame:
    """Anchor each user on the first step-1 event with start <= created_at <= end
    (instants), then find each later step's first time at or after the anchor
    within window_days calendar days.

    Returns user_id, event1_time .. eventN_time.  Repeated deliveries do not
    change the result (only minima are taken).
    """
    tagged = tag_steps(events, steps)
    lo, hi = _window_bounds(start, end, window_days, by_date=False)
    tagged = _prune(tagged, lo, hi)
    anchors = funnel_anchors(tagged, start, end)
    return later_step_times(tagged, anchors, len(steps), window_days)


def active_users(events: DataFrame, anchors: DataFrame, counts_on: Callable[[Column], Column]) -> DataFrame:
    """Anchored users with an event of any type, unknown ones included, on a day that counts_on accepts.

    Events are reduced to one row per user and day first.
    """
    days = known_users(events).select("user_id", utc_date("created_at").alias("event_date")).distinct()
    distance = F.datediff("event_date", utc_date("anchor_time"))
    return days.join(anchors, "user_id").where(counts_on(distance)).select("user_id").distinct()


def conditional_funnel(events: DataFrame, steps, enters: Column, counts_on: Callable[[Column], Column],
                       names: DataFrame | None = None, only_active: bool = False) -> DataFrame:
    """The funnel for any condition on entry and on the conversion window.

    enters is a predicate on created_at: a user's first step-1 event that meets it
    is the anchor.  counts_on takes the calendar days since the anchor and says
    whether a later step counts, for example lambda days: days.between(1, 7).

    With a code lookup in names, steps are event names.  only_active leaves out
    users without any event, of whatever type, on a day that counts; otherwise
    every user who enters has a row.
    """
    tagged = tag_steps(events, steps) if names is None else tag_named_steps(events, names, steps)
    anchors = (tagged.where((F.col("step") == 1) & enters).groupBy("user_id")
               .agg(F.min("created_at").alias("anchor_time")))
    if only_active:
        anchors = anchors.join(active_users(events, anchors, counts_on), "user_id", "left_semi")
    return later_step_times(tagged, anchors, len(steps), None, counts_on)


def codes_of_names(names: DataFrame, step_names) -> list[frozenset] | None:
    """The event codes of each step, or None when a step is a predicate or too many codes match."""
    if any(isinstance(s, Column) for s in step_names):
        return None
    wanted = [frozenset(s) if isinstance(s, (list, tuple, set, frozenset)) else frozenset([s]) for s in step_names]
    found = (names.where(F.col("event_name").isin(list(frozenset().union(*wanted))) & F.col("enum").isNotNull())
             .select("enum", "event_name").limit(MAX_PUSHED_CODES + 1).collect())
    if len(found) > MAX_PUSHED_CODES:
        return None
    return [frozenset(r["enum"] for r in found if r["event_name"] in s) for s in wanted]


def tag_named_steps(events: DataFrame, names: DataFrame, step_names) -> DataFrame:
    """tag_steps for steps given by event name, a list of names or a predicate on event_name.

    Names are looked up first, so that the scan reads only events with their codes.
    """
    codes = codes_of_names(names, step_names)
    if codes is not None:
        return tag_steps(events, codes)
    specs = [s if isinstance(s, Column) else F.col("event_name").isin(list(s)) if isinstance(s, (list, tuple, set, frozenset))
             else F.col("event_name") == F.lit(s) for s in step_names]
    named = with_event_names(events.select("user_id", "event_type", "created_at"), names.select("enum", "event_name"))
    return tag_steps(named, specs)


def named_event_funnel(events: DataFrame, names: DataFrame, step_names, start, end,
                       window_days: int | None = None) -> DataFrame:
    """The funnel with steps chosen by event name through the code lookup.

    Names compare exactly; a name held by several codes matches all of them and
    unknown codes match nothing.  The entry range is on UTC dates, inclusive.
    Each step may also be given as a list of names or a Column predicate.
    """
    tagged = tag_named_steps(events, names, step_names)
    lo, hi = _window_bounds(start, end, window_days, by_date=True)
    tagged = _prune(tagged, lo, hi)
    anchors = funnel_anchors(tagged, start, end, by_date=True)
    return later_step_times(tagged, anchors, len(step_names), window_days)


def first_ever_funnel(events: DataFrame, steps=DEFAULT_STEPS, start=None, end=None) -> DataFrame:
    """Users with a step-1 event whose UTC date lies in start..end, anchored on
    their first step-1 event ever; later steps at or after it, no window."""
    tagged = tag_steps(events, steps)
    anchors = first_ever_anchors(tagged, start, end)
    return later_step_times(tagged, anchors, len(steps), None)


def first_step_times(events: DataFrame, steps=DEFAULT_STEPS, prefix: str = "step") -> DataFrame:
    """One row per user with any step event: the earliest time of each step ever.

    Not a pivot: steps may overlap.  One combinable aggregate.
    """
    tagged = tag_steps(events, steps)
    cols = step_time_columns(len(steps), prefix)
    return tagged.groupBy("user_id").agg(*[
        F.min(F.when(F.col("step") == k, F.col("created_at"))).alias(cols[k - 1])
        for k in range(1, len(steps) + 1)])


def cohort_step_times(events: DataFrame, steps=DEFAULT_STEPS, start=None, end=None) -> DataFrame:
    """For users with a step-1 event in the UTC date range, the first-ever time
    of each step, in any order.  Aggregates first, then keeps the cohort, so the
    only join is between per-user rows."""
    tagged = tag_steps(events, steps)
    cols = step_time_columns(len(steps))
    per_user = tagged.groupBy("user_id").agg(
        *[F.min(F.when(F.col("step") == k, F.col("created_at"))).alias(cols[k - 1])
          for k in range(1, len(steps) + 1)],
        F.max(((F.col("step") == 1) & in_dates("created_at", start, end)).cast("int")).alias("_cohort"))
    return per_user.where(F.col("_cohort") == 1).select("user_id", *cols)


def sparse_step_times(events: DataFrame, steps=DEFAULT_STEPS) -> DataFrame:
    """One row per distinct step event (NULL users kept), its time in the column
    of its step and NULL in the others."""
    codes = [c for s in steps for c in sorted(step_codes(s))]
    ev = dedupe_events(events.where(F.col("event_type").isin(codes))
                       .select("id", "user_id", "event_type", "created_at", "received_at"))
    cols = step_time_columns(len(steps), "step")
    return ev.select("id", "user_id", *[
        F.when(step_condition(s, "event_type"), F.col("created_at")).alias(cols[k])
        for k, s in enumerate(steps)])


def anchored_events(events: DataFrame, step, start, end) -> DataFrame:
    """Every event (one row per id, earliest delivery) of anchored users at or
    after their anchor, with the calendar-day distance from it."""
    tagged = tag_steps(events, [step])
    anchors = funnel_anchors(tagged, start, end)
    ev = known_users(events).where(F.col("created_at") >= utc_timestamp(start))
    joined = (ev.join(anchors, "user_id").where(F.col("created_at") >= F.col("anchor_time")))
    deduped = dedupe_events(joined.select("id", "user_id", "event_type", "created_at", "received_at",
                                          "anchor_time"))
    return deduped.select("id", "user_id", "event_type", "created_at", "anchor_time",
                          days_between("anchor_time", "created_at").alias("day_offset"))


def anchor_comparison(events: DataFrame, step, start, end) -> DataFrame:
    """Funnel entrants with their in-range anchor and their first step-1 time
    ever; signed_up_before tells who had done step 1 before the range."""
    tagged = tag_steps(events, [step])
    per_user = tagged.groupBy("user_id").agg(
        F.min(F.when(between_instants("created_at", start, end), F.col("created_at"))).alias("anchor_time"),
        F.min("created_at").alias("first_ever_time"))
    return (per_user.where(F.col("anchor_time").isNotNull())
            .select("user_id", "anchor_time", "first_ever_time",
                    (F.col("first_ever_time") < F.col("anchor_time")).alias("signed_up_before")))


def ordered_event_funnel(events: DataFrame, steps=DEFAULT_STEPS, start=None, end=None,
                         window_days: int = 3) -> DataFrame:
    """Strictly ordered funnel: step k's time is the earliest step-k event at or
    after step k-1's time, within window_days calendar days of the anchor."""
    n = len(steps)
    cols = step_time_columns(n)
    tagged = tag_steps(events, steps)
    lo, hi = _window_bounds(start, end, window_days, by_date=False)
    tagged = _prune(tagged, lo, hi)
    anchors = funnel_anchors(tagged, start, end)
    out = anchors.select("user_id", F.col("anchor_time").alias(cols[0]),
                         F.date_add(utc_date("anchor_time"), window_days).alias("_last_day"))
    for k in range(2, n + 1):
        starts = out.select("user_id", F.col(cols[k - 2]).alias("start"), "_last_day")
        found = first_at_or_after(tagged, starts, k, "_last_day", cols[k - 1])
        out = out.join(found, "user_id", "left")
    return out.select("user_id", *cols)


def funnel_window_sweep(events: DataFrame, steps=DEFAULT_STEPS, start=None, end=None,
                        max_window: int = 14) -> DataFrame:
    """Step counts for every window 0..max_window from one funnel pass.

    The funnel at the widest window gives each step's smallest day offset from
    the anchor; step k is reached at window w when the offsets of steps 2..k are
    all <= w.  Each user row is expanded to max_window + 1 windows inside the
    aggregation stage, so only per-task partial counts are shuffled.  Without
    entrants every window has counts of 0.
    """
    n = len(steps)
    funnel = event_funnel(events, steps, start, end, max_window)
    cols = step_time_columns(n)
    offsets = [days_between(cols[0], cols[k]) for k in range(1, n)]
    reach = []
    acc = None
    for off in offsets:
        acc = off if acc is None else F.when(acc.isNull() | off.isNull(), F.lit(None)).otherwise(F.greatest(acc, off))
        reach.append(acc)
    per_user = funnel.select(*[r.alias(f"_m{k + 2}") for k, r in enumerate(reach)])
    expanded = per_user.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_window))).alias("window_days"))
    w = F.col("window_days")
    counts = expanded.groupBy("window_days").agg(
        F.count(F.lit(1)).alias("event_1_count"),
        *[F.count_if(F.col(f"_m{k}") <= w).alias(f"event_{k}_count") for k in range(2, n + 1)])
    windows = events.sparkSession.range(max_window + 1).select(F.col("id").cast("int").alias("window_days"))
    return windows.join(counts, "window_days", "left").fillna(0)


def funnel_step_lags(funnel: DataFrame, n_steps: int = 4) -> DataFrame:
    """Per funnel row: calendar days and whole seconds from entry to each later step."""
    cols = step_time_columns(n_steps)
    return funnel.select(
        "user_id",
        *[days_between(cols[0], cols[k - 1]).alias(f"days_to_step{k}") for k in range(2, n_steps + 1)],
        *[whole_seconds_between(cols[0], cols[k - 1]).alias(f"seconds_to_step{k}") for k in range(2, n_steps + 1)])
