"""Money columns for the billing models.

Discount impacts are carried as twelve times their monthly value, which keeps
every term an exact decimal (a quarterly amount divides by 3 without rounding),
and divided by twelve only on output.  An exact zero therefore stays zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.operators.columns import as_col

# Billing periods the discount formula handles, with the number of twelfths of
# a month's value one period's amount is worth: Month 12, Quarter 4, Annual 1.
# Any other period (Semi-Annual, Two Years, NULL) gives a zero impact.
PERIOD_TWELFTHS = {"Month": 12, "Quarter": 4, "Annual": 1}


def monthly_discount_x12(mrr, billing_period, percentage, amount) -> Column:
    """Twelve times the monthly value of one discount tier on one plan.

    mrr * pct/100 + amount/m becomes mrr * pct * 0.12 + amount * (12/m).
    NULL percentage or amount count as 0; a NULL mrr gives NULL for a handled
    period, and any other period gives 0.
    """
    period = as_col(billing_period)
    pct = F.coalesce(as_col(percentage), F.lit(0).cast("decimal(7,4)"))
    amt = F.coalesce(as_col(amount), F.lit(0).cast("decimal(18,2)"))
    pct_part = as_col(mrr) * pct * F.lit(0.12).cast("decimal(3,2)")
    factor = F.lit(None).cast("int")
    for name, twelfths in PERIOD_TWELFTHS.items():
        factor = F.when(period == name, F.lit(twelfths)).otherwise(factor)
    handled = factor.isNotNull()
    value = pct_part + amt * factor.cast("decimal(2,0)")
    return F.when(handled, value).otherwise(F.lit(0).cast("decimal(38,8)")).cast("decimal(38,8)")


def monthly_discount(mrr, billing_period, percentage, amount) -> Column:
    """Monthly value of one discount tier on one plan, as a double."""
    return twelfths_to_double(monthly_discount_x12(mrr, billing_period, percentage, amount))


def twelfths_to_double(x12) -> Column:
    return as_col(x12).cast("double") / F.lit(12.0)


def version_start(opened, contracted) -> Column:
    """A version starts on its opening amendment's date, else its contract date."""
    return F.coalesce(as_col(opened), as_col(contracted))


def format_rate(part, whole) -> Column:
    """part of whole as a percentage with two decimals, e.g. 3 of 7 -> '42.86%'.

    Both are counts. Exact halves are rounded up, which whole numbers tell apart
    without error; large rates have no separators, and a whole of 0 gives NULL.
    """
    part, whole = as_col(part).cast("decimal(20,0)"), as_col(whole).cast("decimal(20,0)")
    hundredths = F.floor((part * 20000 + whole) / F.when(whole != 0, whole * 2))
    return F.concat((hundredths.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("string"), F.lit("%"))
