"""Approximate counts and quantiles from mergeable sketches.

Distinct counts use Spark's HyperLogLog sketches (hll_sketch_agg), which are
built per partition, merged in the shuffle and can be stored and re-merged
later (daily sketches union into weekly ones).  Quantiles use
percentile_approx, whose digest is also built map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import utc_date, whole_seconds_between
from cohortwise.operators.events import events_in_dates
from cohortwise.operators.funnel import step_time_columns
from cohortwise.operators.reporting import reached_all

# 2^14 registers: relative standard error about 0.8%.
DEFAULT_LG_K = 14


def daily_user_sketches(events: DataFrame, start: str, end: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One distinct-user sketch per (UTC day, event type): mergeable across days."""
    ev = events_in_dates(events.where(F.col("event_type").isNotNull()), start, end)
    return ev.groupBy(utc_date("created_at").alias("event_date"), "event_type").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"))


def approx_daily_users(events: DataFrame, start: str, end: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL users per day and type."""
    sketches = daily_user_sketches(events, start, end, lg_k)
    return sketches.select("event_date", "event_type",
                           F.hll_sketch_estimate("users_sketch").cast("double").alias("users"))


def merge_user_sketches(sketches: DataFrame, by: list, sketch_col: str = "users_sketch") -> DataFrame:
    """Union stored sketches to coarser groups (for example days into weeks)."""
    return sketches.groupBy(*by).agg(F.hll_union_agg(sketch_col).alias(sketch_col))


def approx_funnel_report(funnel: DataFrame, grain: str = "week", n_steps: int = 4,
                         lg_k: int = 16) -> DataFrame:
    """Step counts per entry period estimated from distinct-user sketches.

    Sketches are built per entry day and merged into periods, so a long-running
    report can keep daily sketches and merge them instead of recounting users.
    """
    day = funnel.withColumn("_entry_date", utc_date("event1_time"))
    per_day = day.groupBy("_entry_date").agg(*[
        F.hll_sketch_agg(F.when(reached_all(n_steps, k), F.col("user_id")), lg_k).alias(f"_s{k}")
        for k in range(1, n_steps + 1)])
    period = F.trunc(F.col("_entry_date"), grain).alias(f"entry_{grain}")
    merged = per_day.groupBy(period).agg(*[
        F.hll_union_agg(f"_s{k}").alias(f"_s{k}") for k in range(1, n_steps + 1)])
    return merged.select(f"entry_{grain}", *[
        F.hll_sketch_estimate(f"_s{k}").cast("double").alias(f"event_{k}_count") for k in range(1, n_steps + 1)])


def conversion_time_quantiles(funnel: DataFrame, n_steps: int = 4, accuracy: int = 10_000) -> DataFrame:
    """Exact users, and approximate median and 90th percentile of whole seconds
    from entry to each later step (rank error at most 1/accuracy of n).  A step
    that nobody reached has 0 users and NULL quantiles."""
    cols = step_time_columns(n_steps)
    pairs = ", ".join(f"{k}, seconds_{k}" for k in range(2, n_steps + 1))
    secs = funnel.select(*[whole_seconds_between(cols[0], cols[k - 1]).alias(f"seconds_{k}")
                           for k in range(2, n_steps + 1)])
    long = secs.selectExpr(f"stack({n_steps - 1}, {pairs}) as (step, seconds)").where(F.col("seconds").isNotNull())
    q = long.groupBy(F.col("step").cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("_q"))
    steps = funnel.sparkSession.range(2, n_steps + 1).select(F.col("id").cast("int").alias("step"))
    return steps.join(q, "step", "left").fillna(0, ["users"]).select("step", "users", F.col("_q")[0].cast("double").alias("p50_seconds"),
                    F.col("_q")[1].cast("double").alias("p90_seconds"))
