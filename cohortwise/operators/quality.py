"""Data-quality reports over the raw event log and the billing exports.

Each report is a handful of conditional counts computed in one pass (plus a
distinct count where the check needs one); lookups are joined after they are
reduced to one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import utc_date, utc_timestamp, whole_seconds_between
from cohortwise.operators.events import LOOKUP_BROADCAST_ROWS, events_in_dates, with_event_names
from cohortwise.operators.columns import bounded_broadcast

CLOCK_FLOOR = "2000-01-01 00:00:00"
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def _lag_micros():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))


def _checks_table(counts: DataFrame, names: list[str]) -> DataFrame:
    """One row per check from a one-row table of counts, in the given order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (check, rows)") \
        .select("check", F.col("rows").cast("long").alias("rows"))


def event_integrity_report(events: DataFrame, names: DataFrame) -> DataFrame:
    """Counts of repeats, missing fields, unknown codes, bad clocks and late arrival."""
    lookup = names.select(F.col("enum").alias("_code"), F.lit(True).alias("_known"))
    flagged = events.join(bounded_broadcast(lookup, LOOKUP_BROADCAST_ROWS),
                          F.col("event_type") == F.col("_code"), "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("event_type").isNull()).alias("null_type"),
        F.count_if(F.col("event_type").isNotNull() & F.col("_known").isNull()).alias("unknown_type"),
        F.count_if(F.col("created_at") < utc_timestamp(CLOCK_FLOOR)).alias("clock_before_2000"),
        F.count_if(F.col("created_at") > F.col("received_at")).alias("clock_after_received"),
        F.count_if(_lag_micros() > F.lit(HOUR_MICROS)).alias("late_over_1h"))
    # rows minus distinct ids = sum over ids of (copies - 1)
    repeats = events.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_id"))
    return _checks_table(repeats, ["repeated_id"]).unionByName(_checks_table(counts, [
        "null_user", "null_type", "unknown_type", "clock_before_2000", "clock_after_received",
        "late_over_1h"]))


def unknown_event_codes(events: DataFrame, names: DataFrame) -> DataFrame:
    """Codes in the log without a lookup row: distinct ids, distinct users, first and last seen."""
    lookup = names.select(F.col("enum").alias("event_type"))
    unknown = events.where(F.col("event_type").isNotNull()).join(
        bounded_broadcast(lookup, LOOKUP_BROADCAST_ROWS), "event_type", "left_anti")
    return unknown.groupBy("event_type").agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))


def daily_event_counts(events: DataFrame, names: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct events and users per UTC day and code, with the code's name."""
    ev = events_in_dates(events.where(F.col("event_type").isNotNull()), start, end)
    counts = ev.withColumn("event_date", utc_date("created_at")).groupBy("event_date", "event_type").agg(
        F.count_distinct("id").alias("events"), F.count_distinct("user_id").alias("users"))
    return with_event_names(counts, names).select("event_date", "event_type", "event_name", "events", "users")


def late_arrival_by_day(events: DataFrame) -> DataFrame:
    """How late events arrive, per UTC arrival day, over rows with a sane clock."""
    ok = events.where((F.col("created_at") >= utc_timestamp(CLOCK_FLOOR)) &
                      (F.col("created_at") <= F.col("received_at")))
    lag = _lag_micros()
    return ok.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(HOUR_MICROS)).alias("late_over_1h"),
        F.count_if(lag > F.lit(DAY_MICROS)).alias("late_over_1d"),
        F.max(whole_seconds_between("created_at", "received_at")).alias("max_lag_seconds"))


def signup_reconciliation(events: DataFrame, users: DataFrame, signup: int = 20) -> DataFrame:
    """Users in the user table, in the log's signup events, or both."""
    signups = (events.where((F.col("event_type") == F.lit(signup)) & F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.min("created_at").alias("first_signup_at")))
    table = users.select("user_id", F.col("created_at").alias("registered_at"), F.lit(True).alias("_row"))
    both = table.join(signups, "user_id", "full")
    category = (F.when(F.col("_row").isNotNull() & F.col("first_signup_at").isNotNull(), "both")
                .when(F.col("_row").isNotNull(), "table_only").otherwise("log_only"))
    return both.select("user_id", "registered_at", "first_signup_at", category.alias("category"))


def billing_integrity_report(subscriptions: DataFrame, amendments: DataFrame, charges: DataFrame,
                             tiers: DataFrame) -> DataFrame:
    """Counts of the export defects that bend the billing models."""
    from cohortwise.operators.discounts import DISCOUNT_MODELS, PRODUCT_MODELS
    sub_ids = subscriptions.select(F.col("id").alias("_sid")).distinct()
    charge_orphans = charges.join(sub_ids, charges.subscription_id == sub_ids._sid, "left_anti") \
        .agg(F.count(F.lit(1)).alias("charge_without_version"))
    amend_orphans = amendments.join(sub_ids, amendments.subscription_id == sub_ids._sid, "left_anti") \
        .agg(F.count(F.lit(1)).alias("amendment_without_version"))
    broken = subscriptions.where(F.col("previous_subscription_id").isNotNull()) \
        .join(sub_ids, F.col("previous_subscription_id") == F.col("_sid"), "left_anti") \
        .agg(F.count(F.lit(1)).alias("broken_chain"))
    closing = amendments.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("_n"))
    several = closing.where(F.col("_n") >= 2).join(
        sub_ids, F.col("subscription_id") == F.col("_sid"), "left_semi") \
        .agg(F.count(F.lit(1)).alias("version_with_several_closing_amendments"))
    charged = charges.select(F.col("subscription_id").alias("_sid")).distinct()
    no_charge = subscriptions.join(charged, subscriptions.id == charged._sid, "left_anti") \
        .agg(F.count(F.lit(1)).alias("version_without_charge"))
    unhandled = charges.where((F.col("charge_type") == "Recurring") &
                              F.col("charge_model").isin(list(PRODUCT_MODELS)) &
                              ~F.coalesce(F.col("billing_period").isin("Month", "Quarter", "Annual"),
                                          F.lit(False))) \
        .agg(F.count(F.lit(1)).alias("unhandled_billing_period"))
    tier_counts = tiers.groupBy(F.col("rate_plan_charge_id").alias("_cid")).agg(F.count(F.lit(1)).alias("_t"))
    disc = charges.where(F.col("charge_model").isin(list(DISCOUNT_MODELS))) \
        .join(tier_counts, F.col("id") == F.col("_cid"), "left")
    disc_counts = disc.agg(
        F.count_if(F.col("_t").isNull()).alias("discount_without_tier"),
        F.count_if(F.col("_t") >= 2).alias("discount_with_several_tiers"))
    uncompleted = amendments.agg(F.count_if(F.col("status").isNotNull() & (F.col("status") != "Completed"))
                                 .alias("uncompleted_amendment"))
    parts = [charge_orphans, amend_orphans, broken, several, no_charge, unhandled, disc_counts, uncompleted]
    tables = [_checks_table(p, p.columns) for p in parts]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
