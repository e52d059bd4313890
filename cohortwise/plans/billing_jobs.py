"""Billing jobs over the four billing exports in <tables_dir>.

The three models run in order (plan discounts -> subscription versions ->
version changes); version_spans is the clean per-version table the revenue
reports read.  Month-start snapshots cover 2021-01-01 .. 2025-07-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import discounts as dc
from cohortwise.operators import quality as qa
from cohortwise.operators import revenue as rv
from cohortwise.operators import subscriptions as sv
from cohortwise.session import new_work_dir
from cohortwise.sources.tables import publish_model, read_billing, read_table, table_path

FIRST_MONTH = "2021-01-01"
LAST_MONTH = "2025-07-01"


def billing_tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "billing_subscription"),
            read_table(spark, tables_dir, "billing_amendment"),
            read_table(spark, tables_dir, "rate_plan_charge"),
            read_table(spark, tables_dir, "rate_plan_charge_tier"))


def plan_discounts_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan discounts as a stored table, named for the models that read it."""
    return publish_model(dc.plan_discounts(*billing_tables(spark, tables_dir)), "plan_discounts",
                         new_work_dir(spark, "plan_discounts"))


def version_spans_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.version_spans(subs, amends, plan_discounts_model(spark, tables_dir))


def version_deltas_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.version_deltas(version_spans_model(spark, tables_dir))


def version_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.version_intervals(subs, amends)


def subscription_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.subscription_rank(read_table(spark, tables_dir, "billing_subscription"))


def version_date_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.version_date_ranks(subs, amends)


def plan_discount_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dc.plan_discount_matches(*billing_tables(spark, tables_dir))


def discount_impact_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dc.discount_impact_summary(plan_discount_matches_job(spark, tables_dir))


def plan_price_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, charges, tiers = billing_tables(spark, tables_dir)
    return dc.plan_price_tiers(charges, tiers)


def plan_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_discounts_model(spark, tables_dir).drop("discount_impact_x12")


def subscription_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.subscription_versions(subs, amends, plan_discounts_model(spark, tables_dir))


def subscription_version_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.subscription_version_changes(subscription_versions_job(spark, tables_dir))


def billing_model_refresh_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the three models in order, write each under output_dir (default: a
    new folder below spark.checkpoint.dir) and publish it as a named view that
    the next model reads.  Returns one row per model with its row count."""
    out = output_dir or new_work_dir(spark, "billing_model_refresh")
    subs, amends, charges, tiers = billing_tables(spark, tables_dir)
    pd = publish_model(dc.plan_discounts(subs, amends, charges, tiers), "plan_discounts", f"{out}/plan_discounts")
    versions = publish_model(sv.subscription_versions(subs, amends, pd), "subscription_versions",
                             f"{out}/subscription_versions")
    changes = publish_model(sv.subscription_version_changes(versions), "subscription_version_changes",
                            f"{out}/subscription_version_changes")
    parts = [(name, df) for name, df in [("plan_discounts", pd), ("subscription_versions", versions),
                                         ("subscription_version_changes", changes)]]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows",
                                                              F.lit(f"{out}/{name}").alias("path"))
              for name, df in parts]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def version_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_spans_model(spark, tables_dir).select(*sv.SPAN_COLUMNS)


def version_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_deltas_model(spark, tables_dir).select(*sv.DELTA_COLUMNS)


def mrr_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.mrr_movements(version_deltas_model(spark, tables_dir))


def churn_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.churn_events(version_deltas_model(spark, tables_dir))


def subscription_base_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.subscription_base(version_spans_model(spark, tables_dir), FIRST_MONTH, LAST_MONTH)


def account_mrr_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.account_mrr_by_month(version_spans_model(spark, tables_dir), FIRST_MONTH, LAST_MONTH)


def revenue_retention_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each account cohort's first MRR is left in every later month."""
    months = sv.account_months(version_spans_model(spark, tables_dir), FIRST_MONTH, LAST_MONTH)
    return rv.revenue_retention(months, LAST_MONTH)


def product_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each version added, dropped or kept, from the stored plan discounts and versions."""
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    plans = plan_discounts_model(spark, tables_dir)
    spans = publish_model(sv.version_spans(subs, amends, plans), "version_spans", new_work_dir(spark, "version_spans"))
    return rv.product_changes(spans, plans)


def subscription_milestones_job(spark: SparkSession, tables_dir: str, window_days: int = 730) -> DataFrame:
    """When each subscription first added a product, renewed and cancelled within two years of its start."""
    subs, amends = (read_billing(spark, kind, table_path(tables_dir, f"billing_{kind}")) for kind in ("subscription", "amendment"))
    return rv.subscription_milestones(subs, amends, window_days)


def mrr_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why MRR of existing subscriptions changed in each month."""
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    plans = plan_discounts_model(spark, tables_dir)
    spans = publish_model(sv.version_spans(subs, amends, plans), "version_spans", new_work_dir(spark, "version_spans"))
    return rv.mrr_change_drivers(sv.version_deltas(spans), rv.product_changes(spans, plans))


def subscription_survival_job(spark: SparkSession, tables_dir: str, until=LAST_MONTH) -> DataFrame:
    """How long subscriptions last, by start year."""
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return rv.subscription_survival(subs, amends, until)


def product_mrr_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pd = plan_discounts_model(spark, tables_dir)
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.product_mrr_by_month(pd, sv.version_spans(subs, amends, pd), FIRST_MONTH, LAST_MONTH)


def mrr_by_billing_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net MRR in force per billing period on the first day of each month."""
    pd = plan_discounts_model(spark, tables_dir)
    subs, amends, _, _ = billing_tables(spark, tables_dir)
    return sv.mrr_by_billing_period(pd, sv.version_spans(subs, amends, pd), FIRST_MONTH, LAST_MONTH)


def current_subscriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.current_subscriptions(version_spans_model(spark, tables_dir))


def version_chain_walk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.version_chain_walk(read_table(spark, tables_dir, "billing_subscription"))


def billing_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.billing_integrity_report(*billing_tables(spark, tables_dir))
