"""Declared schemas of the raw inputs: the app's event log and the billing exports."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(7, 4)

USER_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

EVENT_TYPE_ENUM = T.StructType([
    T.StructField("enum", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
])

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("workspace_created_at", T.TimestampType()),
    T.StructField("deleted_at", T.TimestampType()),
    T.StructField("plan_tier", T.StringType()),
])

BILLING_SUBSCRIPTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("previous_subscription_id", T.StringType()),
    T.StructField("original_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("contract_effective_date", T.DateType()),
    T.StructField("cancelled_date", T.DateType()),
    T.StructField("incorrect_cancellation_date_c", T.BooleanType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("updated_date", T.TimestampType()),
])

BILLING_AMENDMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("contract_effective_date", T.DateType()),
    T.StructField("updated_date", T.TimestampType()),
])

RATE_PLAN_CHARGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("charge_model", T.StringType()),
    T.StructField("charge_type", T.StringType()),
    T.StructField("billing_period", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("mrr", MONEY),
    T.StructField("effective_start_date", T.DateType()),
    T.StructField("effective_end_date", T.DateType()),
    T.StructField("updated_date", T.TimestampType()),
])

RATE_PLAN_CHARGE_TIER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("rate_plan_charge_id", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("discount_percentage", PERCENT),
    T.StructField("discount_amount", MONEY),
    T.StructField("starting_unit", MONEY),
    T.StructField("ending_unit", MONEY),
])

SCHEMAS = {
    "user_events": USER_EVENTS,
    "event_type_enum": EVENT_TYPE_ENUM,
    "app_users": APP_USERS,
    "billing_subscription": BILLING_SUBSCRIPTION,
    "billing_amendment": BILLING_AMENDMENT,
    "rate_plan_charge": RATE_PLAN_CHARGE,
    "rate_plan_charge_tier": RATE_PLAN_CHARGE_TIER,
}

# For each billing export: its key column and the link to its parent row.
BILLING_KEYS = {
    "billing_subscription": ("id", None),
    "billing_amendment": ("id", "subscription_id"),
    "rate_plan_charge": ("id", "subscription_id"),
    "rate_plan_charge_tier": ("id", "rate_plan_charge_id"),
}
