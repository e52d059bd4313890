"""Column functions: dates and windows, money, step predicates."""

from cohortwise.functions.dates import (
    add_days, days_between, entry_period, past_window, timeframe, utc_date, utc_timestamp,
    whole_seconds_between,
)
from cohortwise.functions.money import format_rate, monthly_discount, monthly_discount_x12, version_start
from cohortwise.functions.steps import step_condition

__all__ = [
    "add_days", "days_between", "entry_period", "past_window", "timeframe", "utc_date",
    "utc_timestamp", "whole_seconds_between", "format_rate", "monthly_discount",
    "monthly_discount_x12", "version_start", "step_condition",
]
