"""Forecast final funnel counts of entry cohorts still inside their window.

A cohort is the set of funnel entrants of one UTC entry day.  A user has
reached level k once steps 1..k all have a time; the day of reaching it is the
calendar-day distance from entry to the latest of those times (0..window_days,
since every step lies within the window).  Cohorts at least window_days old on
as_of are mature: their counts are final.

From the mature cohorts two figures per level are learned:

* final_rate(k): users reaching level k per entrant;
* completion(k, d): the share of the final level-k users who had reached it by
  day d.

A young cohort of age a (days observed after entry) with n entrants and o_k
users observed at level k is forecast Bornhuetter-Ferguson style:

    forecast_k = o_k + n * final_rate(k) * (1 - completion(k, a))

i.e. what is seen, plus the expected remainder.  This stays sensible for a
cohort that has seen no conversions yet, which a pure ratio o_k / completion
would forecast as zero.

Every step works on aggregates: one row per (entry day, level, day reached)
from a combinable groupBy over the funnel table, so the shuffles carry at most
days x levels x (window_days + 1) rows whatever the size of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import as_date, days_between, utc_date
from cohortwise.operators.funnel import step_time_columns


def level_days(funnel: DataFrame, n_steps: int) -> DataFrame:
    """One row per (entrant, level reached): entry_date, level, reach_day."""
    times = step_time_columns(n_steps)
    per_level = []
    for k in range(1, n_steps + 1):
        reached = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in times[:k]])
        last = F.greatest(*[F.col(c) for c in times[:k]]) if k > 1 else F.col(times[0])
        per_level.append(F.when(reached, F.struct(F.lit(k).alias("level"),
                                                   days_between(times[0], last).alias("reach_day"))))
    return (funnel.where(F.col(times[0]).isNotNull())
            .select(utc_date(times[0]).alias("entry_date"), F.explode(F.array(*per_level)).alias("_l"))
            .where(F.col("_l").isNotNull())
            .select("entry_date", "_l.level", "_l.reach_day"))


def development_counts(funnel: DataFrame, n_steps: int) -> DataFrame:
    """Users per (entry_date, level, reach_day)."""
    return level_days(funnel, n_steps).groupBy("entry_date", "level", "reach_day").agg(
        F.count(F.lit(1)).alias("users"))


def completion_factors(dev: DataFrame, window_days: int, as_of) -> DataFrame:
    """From mature cohorts: level, day, completion (share of final users by day),
    final_rate (final users per entrant)."""
    as_of_date = F.lit(as_date(as_of))
    mature = dev.where(F.datediff(as_of_date, F.col("entry_date")) >= F.lit(window_days))
    by_day = mature.groupBy("level", "reach_day").agg(F.sum("users").alias("users"))
    days = F.sequence(F.lit(0), F.lit(window_days))
    levels = by_day.select("level").distinct().select("level", F.explode(days).alias("day"))
    grid = (levels.join(by_day.withColumnRenamed("reach_day", "day"), ["level", "day"], "left")
            .fillna(0, ["users"]))
    running = Window.partitionBy("level").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.select("level", "day",
                      F.sum("users").over(running).alias("_cum"),
                      F.sum("users").over(Window.partitionBy("level")).alias("_final"))
    # Entrants are the final level-1 count; every level has the same days, so
    # the level-1 rows join on day.
    entrants = cum.where(F.col("level") == 1).select("day", F.col("_final").alias("_entrants"))
    return cum.join(entrants, "day").select(
        "level", "day",
        F.when(F.col("_final") > 0, F.col("_cum") / F.col("_final")).otherwise(F.lit(1.0)).alias("completion"),
        F.when(F.col("_entrants") > 0, F.col("_final") / F.col("_entrants")).alias("final_rate"))


def forecast_young_cohorts(funnel: DataFrame, window_days: int, as_of, n_steps: int = 4) -> DataFrame:
    """Per young entry day (age 0..window_days - 1 on as_of): observed and
    forecast final counts of each level.

    Columns: entry_date, days_observed, event_k_count (observed, k = 1..n),
    forecast_event_k_count (k = 1..n), forecast_conversion_rate (level n per
    entrant).  Entry days after as_of are ignored.
    """
    as_of_date = F.lit(as_date(as_of))
    dev = development_counts(funnel, n_steps)
    factors = completion_factors(dev, window_days, as_of)
    age = F.datediff(as_of_date, F.col("entry_date"))
    young = dev.where((age >= 0) & (age < F.lit(window_days))).withColumn("days_observed", age)
    observed = (young.where(F.col("reach_day") <= F.col("days_observed"))
                .groupBy("entry_date", "days_observed", "level").agg(F.sum("users").alias("observed")))
    entrants = observed.where(F.col("level") == 1).select("entry_date", F.col("observed").alias("entrants"))
    levels = F.explode(F.sequence(F.lit(1), F.lit(n_steps))).alias("level")
    cells = entrants.select("entry_date", "entrants", levels)
    cells = (cells.join(observed.drop("days_observed"), ["entry_date", "level"], "left")
             .withColumn("days_observed", F.datediff(as_of_date, F.col("entry_date")))
             .fillna(0, ["observed"]))
    joined = cells.join(factors.withColumnRenamed("day", "days_observed"), ["level", "days_observed"], "left")
    # Only entrants who have not reached the level yet can still do so.
    rate = F.coalesce(F.col("final_rate"), F.lit(0.0))
    completion = F.coalesce(F.col("completion"), F.lit(1.0))
    not_yet = F.lit(1.0) - rate * completion
    expected_rest = F.when(not_yet > 0, (F.col("entrants") - F.col("observed")) * rate * (F.lit(1.0) - completion)
                           / not_yet).otherwise(F.lit(0.0))
    cell = joined.select("entry_date", "days_observed", "level", "observed",
                         (F.col("observed") + expected_rest).alias("forecast"))
    wide = cell.groupBy("entry_date", "days_observed").agg(
        *[F.max(F.when(F.col("level") == k, F.col("observed"))).cast("long").alias(f"event_{k}_count")
          for k in range(1, n_steps + 1)],
        *[F.max(F.when(F.col("level") == k, F.col("forecast"))).alias(f"forecast_event_{k}_count")
          for k in range(1, n_steps + 1)])
    # A level counts users who also reached all levels before it.
    for k in range(2, n_steps + 1):
        wide = wide.withColumn(f"forecast_event_{k}_count",
                               F.least(f"forecast_event_{k - 1}_count", f"forecast_event_{k}_count"))
    return wide.withColumn(
        "forecast_conversion_rate",
        F.when(F.col("event_1_count") > 0,
               F.col(f"forecast_event_{n_steps}_count") / F.col("event_1_count")))
