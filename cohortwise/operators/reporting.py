"""Funnel reports: cumulative step counts and conversion rates by cohort.

A report is a small aggregation over the funnel table (one row per entrant),
so it shuffles one partial row per task and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import as_date, entry_period, past_window, timeframe, utc_date
from cohortwise.functions.money import format_rate
from cohortwise.operators.funnel import step_time_columns

# The six conversion rates of a four-step funnel, in their fixed numbering:
# rate1 = c4/c1, rate2 = c3/c1, rate3 = c2/c1, rate4 = c3/c2, rate5 = c4/c2, rate6 = c4/c3.
CONVERSION_RATES = [(4, 1), (3, 1), (2, 1), (3, 2), (4, 2), (4, 3)]


def reached_all(n: int, k: int) -> Column:
    """True when steps 1..k all have a time (counts are cumulative)."""
    cols = step_time_columns(n)
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:k]:
        cond = cond & F.col(c).isNotNull()
    return cond


def funnel_step_counts(funnel: DataFrame, by: list, n_steps: int = 4) -> DataFrame:
    """event_k_count: users with steps 1..k all present, per group.  Users are
    unique in the funnel table, so count_if replaces distinct counts."""
    return funnel.groupBy(*by).agg(*[
        F.count_if(reached_all(n_steps, k)).alias(f"event_{k}_count") for k in range(1, n_steps + 1)])


def ratio(num: str, den: str) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def funnel_conversion_rates(counts: DataFrame) -> DataFrame:
    """Adds conversion_rate1..6 to a table of event_1_count..event_4_count."""
    return counts.select("*", *[
        ratio(f"event_{a}_count", f"event_{b}_count").alias(f"conversion_rate{i}")
        for i, (a, b) in enumerate(CONVERSION_RATES, 1)])


def funnel_report(funnel: DataFrame, by: list, n_steps: int = 4) -> DataFrame:
    """Step counts and the six conversion rates per group of entrants."""
    return funnel_conversion_rates(funnel_step_counts(funnel, by, n_steps))


def with_entry_dimensions(funnel: DataFrame, grain: str | None = None, window_days: int | None = None,
                          as_of=None) -> DataFrame:
    """Adds entry_<grain> (week starts on Monday; day_of_week as 'Monday'..) and,
    given a window and as_of date, past_window."""
    out = funnel
    if grain is not None:
        name = {"day_of_week": "entry_weekday"}.get(grain, f"entry_{grain}")
        out = out.withColumn(name, timeframe("event1_time", grain))
    if window_days is not None and as_of is not None:
        out = out.withColumn("past_window", past_window("event1_time", window_days, as_of))
    return out


def weekly_funnel_report(funnel: DataFrame, window_days: int, as_of) -> DataFrame:
    """Counts and rates by entry week (Monday) and by whether the window has closed."""
    dims = with_entry_dimensions(funnel, "week", window_days, as_of)
    return funnel_report(dims, ["entry_week", "past_window"])


def weekday_funnel_report(funnel: DataFrame) -> DataFrame:
    """Counts and rates by the UTC weekday of entry."""
    return funnel_report(with_entry_dimensions(funnel, "day_of_week"), ["entry_weekday"])


def period_end(period_start: Column, grain: str) -> Column:
    """Last calendar day of the period beginning on period_start."""
    months = {"month": 1, "quarter": 3, "year": 12}
    if grain == "week":
        return F.date_add(period_start, 6)
    if grain == "date":
        return period_start
    return F.date_sub(F.add_months(period_start, months[grain]), 1)


def mature_cohorts(report: DataFrame, period_col: str, grain: str, window_days: int, as_of) -> DataFrame:
    """Keep only cohorts whose last calendar day is more than window_days before
    as_of, so every user in them has had the whole window; others drop whole."""
    as_of_date = F.lit(as_date(as_of))
    return report.where(F.datediff(as_of_date, period_end(F.col(period_col), grain)) > F.lit(window_days))


def monthly_mature_report(funnel: DataFrame, window_days: int, as_of) -> DataFrame:
    """Monthly funnel trend restricted to entry months past their window."""
    dims = funnel.withColumn("entry_month", entry_period("event1_time", "month"))
    report = funnel_report(dims, ["entry_month"])
    return mature_cohorts(report, "entry_month", "month", window_days, as_of)


def plan_tier_funnel_report(funnel: DataFrame, users: DataFrame) -> DataFrame:
    """Counts and rates by the plan tier that users gave, whatever its case and surrounding white space.

    Users without a tier, or without a row in users, form one group with a NULL tier.
    """
    tier = F.lower(F.regexp_replace("plan_tier", r"^\s+|\s+$", ""))
    tiers = users.select("user_id", F.when(tier != "", tier).alias("tier")).groupBy("user_id").agg(F.min("tier").alias("plan_tier"))
    return funnel_report(funnel.join(tiers, "user_id", "left"), ["plan_tier"])


def funnel_trend(funnel: DataFrame, window_days: int, as_of, grains=("date", "week", "month", "quarter", "year")) -> DataFrame:
    """Step counts by day, week, month, quarter and year of entry, with the six rates as percentages.

    Only users who entered more than window_days before as_of count. Users are counted
    once, by day; the longer periods add up these few rows.
    """
    due = funnel.where(past_window("event1_time", window_days, as_of))
    daily = funnel_step_counts(due, [utc_date("event1_time").alias("day")])
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), (F.col("day") if g == "date" else F.trunc("day", g)).alias("period_start")) for g in grains]))
    counts = [f"event_{k}_count" for k in range(1, 5)]
    sums = daily.select(periods.alias("p"), *counts).groupBy("p.grain", "p.period_start").agg(*[F.sum(c).alias(c) for c in counts])
    return sums.select("*", *[format_rate(f"event_{a}_count", f"event_{b}_count").alias(f"conversion_rate{i}") for i, (a, b) in enumerate(CONVERSION_RATES, 1)])


def entry_date(funnel: DataFrame) -> DataFrame:
    return funnel.withColumn("entry_date", utc_date("event1_time"))


def date_range_days(start, end) -> int:
    return (as_date(end) - as_date(start)).days + 1


__all__ = [
    "CONVERSION_RATES", "funnel_step_counts", "funnel_conversion_rates", "funnel_report",
    "with_entry_dimensions", "weekly_funnel_report", "weekday_funnel_report", "mature_cohorts",
    "monthly_mature_report", "funnel_trend", "plan_tier_funnel_report", "entry_date", "period_end", "ratio", "reached_all", "date_range_days",
]

