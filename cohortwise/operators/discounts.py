"""Stage 1 of the billing models: products, their discounts and the discounts' monthly value.

Charge attachment follows the billing system's object model: a charge belongs
to one subscription version; an amendment's subscription_id is the version it
closes, so a version's opening amendment (a1) is found through its
predecessor's id and its closing amendment (a2) through its own id.

All joins below are keyed on version ids.  The opening amendment is attached
to the (small) version table first, so the charge-side joins (plans, closing
amendments, discounts) all share one hash partitioning on the version id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.money import monthly_discount_x12, twelfths_to_double

# Charge models that are products, and those that are discounts.
PRODUCT_MODELS = ("Flat Fee Pricing", "Tiered Pricing", "Per Unit Pricing", "Volume Pricing")
DISCOUNT_MODELS = ("Discount-Percentage", "Discount-Fixed Amount")


def live_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop soft-deleted versions; a NULL flag means live."""
    return subscriptions.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def completed_amendments(amendments: DataFrame) -> DataFrame:
    """Amendments that count: status Completed or NULL."""
    return amendments.where((F.col("status") == "Completed") | F.col("status").isNull())


def recurring_plans(charges: DataFrame) -> DataFrame:
    """Recurring charges of the four product models."""
    return charges.where((F.col("charge_type") == "Recurring") &
                         F.col("charge_model").isin(list(PRODUCT_MODELS)))


def discount_charges(charges: DataFrame) -> DataFrame:
    """Discount charges of either model, of any charge type."""
    return charges.where(F.col("charge_model").isin(list(DISCOUNT_MODELS)))


def versions_with_opening(subscriptions: DataFrame, amendments: DataFrame) -> DataFrame:
    """Live versions with each counted opening amendment (or none): the status
    test is part of the join, so a version always survives it."""
    v = live_subscriptions(subscriptions).select(
        F.col("id").alias("v_id"), F.col("previous_subscription_id").alias("v_prev"),
        F.col("contract_effective_date").alias("v_contract"))
    a1 = completed_amendments(amendments).select(
        F.col("subscription_id").alias("a1_sub"), F.col("effective_date").alias("a1_effective"),
        F.col("contract_effective_date").alias("a1_contract"))
    return v.join(a1, F.col("v_prev") == F.col("a1_sub"), "left").drop("a1_sub", "v_prev")


def charges_with_versions(plans: DataFrame, versions: DataFrame) -> DataFrame:
    """Charges beside their live version (v_id); charges of missing or deleted
    versions drop out."""
    return plans.join(versions, F.col("subscription_id") == F.col("v_id"))


def with_closing_amendments(rows: DataFrame, amendments: DataFrame) -> DataFrame:
    """Each counted closing amendment of the row's version v_id (or none); the
    status test is part of the join, so every row survives it."""
    a2 = completed_amendments(amendments).select(
        F.col("subscription_id").alias("a2_sub"), F.col("effective_date").alias("a2_effective"))
    return rows.join(a2, F.col("v_id") == F.col("a2_sub"), "left").drop("a2_sub")


def unexpired_plans(rows: DataFrame) -> DataFrame:
    """Plans that are open-ended or end strictly after the opening amendment;
    with no opening amendment only open-ended plans pass."""
    return rows.where(F.col("plan_end").isNull() | (F.col("plan_end") > F.col("a1_effective")))


def with_discount_tiers(discounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every tier of each discount charge (a discount without tiers keeps one
    row with NULL tier values)."""
    t = tiers.select(F.col("rate_plan_charge_id").alias("t_charge"), "tier", "discount_percentage",
                     "discount_amount")
    return discounts.join(t, F.col("discount_charge_id") == F.col("t_charge"), "left").drop("t_charge")


def match_discounts(plans: DataFrame, discounts: DataFrame) -> DataFrame:
    """Left interval join of plans to the discounts of the same version.

    A discount matches when it is open-ended or ends after the version's
    contract start (the opening amendment's contract date, else the version's),
    and the version is open or closes on or after the discount's start.  The
    equality on the version id keys the shuffle; the dates are a residual test.
    """
    match = ((F.col("v_id") == F.col("d_sub")) &
             (F.col("d_end").isNull() | (F.col("d_end") > F.coalesce(F.col("a1_contract"), F.col("v_contract")))) &
             (F.col("a2_effective").isNull() | (F.col("a2_effective") >= F.col("d_start"))))
    return plans.join(discounts, match, "left")


def plan_discount_rows(subscriptions: DataFrame, amendments: DataFrame, charges: DataFrame,
                       tiers: DataFrame) -> DataFrame:
    """Every kept (plan, a1, a2, discount, tier) combination; plans without a
    matching discount keep one row with NULL discount columns.

    A plan pairs with every counted a1 and a2; the pair is kept when the plan
    is unexpired at a1.  Each tier of a matched discount is its own row.
    """
    plans = recurring_plans(charges).select(
        F.col("id").alias("charge_id"), "subscription_id", "name", "quantity", "billing_period",
        F.col("mrr").alias("mrr_no_discount"), F.col("effective_end_date").alias("plan_end"))
    p = charges_with_versions(plans, versions_with_opening(subscriptions, amendments))
    p = unexpired_plans(with_closing_amendments(p, amendments))
    d = discount_charges(charges).select(
        F.col("id").alias("discount_charge_id"), F.col("subscription_id").alias("d_sub"),
        F.col("name").alias("discount_name"), F.col("effective_start_date").alias("d_start"),
        F.col("effective_end_date").alias("d_end"))
    rows = match_discounts(p, with_discount_tiers(d, tiers))
    impact = monthly_discount_x12("mrr_no_discount", "billing_period", "discount_percentage", "discount_amount")
    return rows.select("charge_id", "name", "subscription_id", "quantity", "billing_period", "mrr_no_discount",
                       "discount_charge_id", "discount_name", "tier", impact.alias("impact_x12"))


def plan_discount_lists(name: str = "discount_name") -> list[Column]:
    """Aggregates per charge: matched names comma-joined ascending (duplicates
    kept, NULL if none) as discounts, and their count as discount_count."""
    names = F.array_sort(F.collect_list(name))
    return [F.when(F.size(names) > 0, F.array_join(names, ",")).alias("discounts"),
            F.count(name).alias("discount_count")]


def plan_discount_impacts(impact_x12: str = "impact_x12") -> list[Column]:
    """Aggregate per charge: twelve times the summed monthly discount value."""
    return [F.sum(impact_x12).alias("discount_impact_x12")]


def plan_discount_matches(subscriptions: DataFrame, amendments: DataFrame, charges: DataFrame,
                          tiers: DataFrame) -> DataFrame:
    """Each pairing of a live recurring product with a discount tier, with its monthly value."""
    rows = plan_discount_rows(subscriptions, amendments, charges, tiers)
    return rows.where(F.col("discount_charge_id").isNotNull()).select(
        "charge_id", "discount_charge_id", "discount_name", "tier",
        twelfths_to_double("impact_x12").alias("monthly_impact"))


def plan_discounts(subscriptions: DataFrame, amendments: DataFrame, charges: DataFrame,
                   tiers: DataFrame) -> DataFrame:
    """One row per live recurring product charge with a kept pair: its matched
    discount names (comma-joined ascending, duplicates kept, NULL if none),
    their count and their summed monthly value.

    discount_impact_x12 carries twelve times the value exactly, for the
    version model downstream.
    """
    rows = plan_discount_rows(subscriptions, amendments, charges, tiers)
    agg = rows.groupBy("charge_id", "name", "subscription_id", "quantity", "billing_period",
                       "mrr_no_discount").agg(*plan_discount_lists(), *plan_discount_impacts())
    return agg.select("charge_id", "name", "subscription_id", "quantity", "billing_period", "mrr_no_discount",
                      "discounts", "discount_count",
                      twelfths_to_double("discount_impact_x12").alias("discount_impact"),
                      "discount_impact_x12")


def discount_impact_summary(matches: DataFrame) -> DataFrame:
    """Per discount name: products it reduces, matches, and total monthly value."""
    return matches.groupBy("discount_name").agg(
        F.count_distinct("charge_id").alias("plans"),
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("monthly_impact"), F.lit(0.0)).alias("monthly_impact"))


def plan_price_tiers(charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """For each non-discount charge, the lowest-numbered tier whose unit band
    holds its quantity, and that tier's unit price (NULL when none holds it)."""
    c = charges.where(~F.col("charge_model").isin(list(DISCOUNT_MODELS))).select(
        F.col("id").alias("charge_id"), "quantity")
    t = tiers.select(F.col("rate_plan_charge_id").alias("t_charge"), "tier", "price", "starting_unit",
                     "ending_unit")
    holds = ((F.col("charge_id") == F.col("t_charge")) & (F.col("starting_unit") <= F.col("quantity")) &
             (F.col("ending_unit").isNull() | (F.col("quantity") <= F.col("ending_unit"))))
    joined = c.join(t, holds, "left")
    best = joined.groupBy("charge_id", "quantity").agg(
        F.min(F.when(F.col("tier").isNotNull(), F.struct("tier", "price"))).alias("_t"))
    return best.select("charge_id", "quantity", F.col("_t.tier").alias("tier"), F.col("_t.price").alias("price"))
