"""Stages 2 and 3 of the billing models, and the revenue reports built on them.

* version_intervals / subscription_versions: versions with their opening and
  closing amendments, testing amendment status after the join, so a lone
  uncompleted amendment removes the versions it opens and closes, and a
  version with two closing amendments can split into several rows.
* version_spans: one clean row per live version (earliest counted amendments),
  with exact gross and net MRR; the input of the revenue reports.
* deltas, movements, churn, in-force snapshots by month, current versions.

Money is carried exactly as twelfths (see cohortwise.functions.money), so a
version whose discounts cancel its MRR has an MRR of exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.dates import as_date
from cohortwise.functions.money import twelfths_to_double
from cohortwise.operators.discounts import completed_amendments, live_subscriptions
from cohortwise.operators.ranking import rank_within

MONEY_SUM = "decimal(28,2)"
NINE_METRICS = ["plans", "plan_count", "seats", "billing_periods", "mrr_no_discount", "discounts",
                "discount_count", "discount_impacts", "mrr"]


def _is_counted(status: str) -> Column:
    return F.col(status).isNull() | (F.col(status) == "Completed")


def _version_amendment_rows(subscriptions: DataFrame, amendments: DataFrame) -> DataFrame:
    """Live versions beside every opening (a1) and closing (a2) amendment, kept
    only when each present amendment counts."""
    v = live_subscriptions(subscriptions)
    a1 = amendments.select(F.col("subscription_id").alias("a1_sub"), F.col("type").alias("a1_type"),
                           F.col("status").alias("a1_status"), F.col("effective_date").alias("a1_effective"))
    a2 = amendments.select(F.col("subscription_id").alias("a2_sub"), F.col("type").alias("a2_type"),
                           F.col("status").alias("a2_status"), F.col("effective_date").alias("a2_effective"))
    rows = (v.join(a1, v.previous_subscription_id == F.col("a1_sub"), "left")
            .join(a2, v.id == F.col("a2_sub"), "left")
            .where(_is_counted("a1_status") & _is_counted("a2_status")))
    return rows.select(
        "id", F.col("previous_subscription_id").alias("previous_version_id"),
        F.coalesce("a1_effective", "contract_effective_date").alias("start"),
        F.col("a1_type").alias("start_amendment_type"),
        F.col("a2_effective").alias("end"), F.col("a2_type").alias("end_amendment_type"),
        "version", "status", F.col("incorrect_cancellation_date_c").alias("incorrect_cancellation_date"),
        F.col("name").alias("subscription_name"), F.col("original_id").alias("subscription_id"),
        F.col("contract_effective_date").alias("subscription_start"),
        F.col("cancelled_date").alias("subscription_end"), "account_id")


def version_intervals(subscriptions: DataFrame, amendments: DataFrame) -> DataFrame:
    """Start and end of each version from its opening and closing amendments."""
    rows = _version_amendment_rows(subscriptions, amendments)
    return rows.select("id", "previous_version_id", "subscription_id", "version", "status", "start",
                       "start_amendment_type", "end", "end_amendment_type").distinct()


def subscription_rank(subscriptions: DataFrame) -> DataFrame:
    """Dense rank of each row within its account by (contract date, name), over
    all rows including deleted ones.  Spread over range partitions, so one
    large account does not land in one task."""
    ranked = rank_within(subscriptions.select("id", "account_id", "contract_effective_date", "name"),
                         ["account_id"], ["contract_effective_date", "name"], dense=True,
                         rank_col="subscription_rank")
    return ranked.select("id", "account_id", "subscription_rank")


def _version_order() -> list[Column]:
    """Order of versions sharing a start day or an id: status, version descending,
    then id, end, amendment types and start as tie-breakers; NULLs last."""
    return [F.col("status").asc_nulls_last(), F.col("version").desc_nulls_last(),
            F.col("id").asc_nulls_last(), F.col("end").asc_nulls_last(),
            F.col("start_amendment_type").asc_nulls_last(), F.col("end_amendment_type").asc_nulls_last(),
            F.col("start").asc_nulls_last()]


def version_date_rank() -> Column:
    """Row number of a version among the subscription's versions starting on the same day."""
    return F.row_number().over(Window.partitionBy("subscription_id", "start").orderBy(*_version_order()))


def version_rank() -> Column:
    """Row number among the rows of one (id, version), numbering repeated rows."""
    return F.row_number().over(Window.partitionBy("id", "version").orderBy(*_version_order()))


def with_version_ranks(rows: DataFrame) -> DataFrame:
    """version_date_rank within (subscription, start day); version_rank within
    (id, version).  Both groups hold the few rows of one subscription."""
    return rows.withColumn("version_date_rank", version_date_rank()) \
        .withColumn("version_rank", version_rank())


def version_date_ranks(subscriptions: DataFrame, amendments: DataFrame) -> DataFrame:
    ranked = with_version_ranks(version_intervals(subscriptions, amendments))
    return ranked.select("id", "subscription_id", "start", "start_amendment_type", "end",
                         "end_amendment_type", "version_date_rank", "version_rank")


def _sorted_list(arr: Column, field: str) -> Column:
    joined = F.array_join(F.transform(arr, lambda x: x[field]), ",")
    return F.when(F.length(joined) > 0, joined)


def versions_with_plans(versions: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join of versions to their plans (columns prefixed _pd_), keeping
    versions that have none."""
    return versions.join(plans, F.col("id") == F.col("_pd_version"), "left")


def version_plan_totals() -> list[Column]:
    """Per-version aggregates over joined plans: the sorted plan structs (for
    the plans, billing_periods and discounts lists), plan_count, seats and
    mrr_no_discount."""
    plan = F.when(F.col("_pd_id").isNotNull(), F.struct(
        F.col("_pd_name").alias("name"), F.col("_pd_period").alias("period"),
        F.col("_pd_discounts").alias("discounts")))
    return [F.array_sort(F.collect_list(plan)).alias("_plans"),
            F.count("_pd_name").alias("plan_count"),
            F.sum("_pd_quantity").alias("seats"),
            F.sum("_pd_mrr").alias("mrr_no_discount")]


def version_discount_totals() -> list[Column]:
    """Per-version discount count and twelve times the discount impact; a
    discount on two plans counts twice."""
    return [F.sum("_pd_count").alias("discount_count"),
            F.sum("_pd_x12").alias("_impact_x12")]


def version_net_mrr() -> Column:
    """Twelve times the version's net MRR: gross minus impact summed over its
    plans, floored at zero for the version as a whole."""
    net_x12 = F.sum(F.col("_pd_mrr") * F.lit(12) - F.col("_pd_x12"))
    return F.when(net_x12 > 0, net_x12).otherwise(F.lit(0)).alias("_mrr_x12")


def subscription_versions(subscriptions: DataFrame, amendments: DataFrame,
                          plan_discounts: DataFrame) -> DataFrame:
    """One row per version and amendment combination, with plans, seats, gross
    and net MRR and three ranks.

    Lists are ordered by (plan name, period, discounts) so plans, periods and
    discounts line up.  A version without plans has plan_count 0, mrr 0 and
    NULL in the other metrics.  The zero floor applies to the version total.
    """
    rows = _version_amendment_rows(subscriptions, amendments)
    ranks = subscription_rank(subscriptions).select(F.col("id").alias("_rid"), "subscription_rank")
    rows = rows.join(ranks, F.col("id") == F.col("_rid"), "left").drop("_rid")
    pd = plan_discounts.select(F.col("subscription_id").alias("_pd_version"), F.col("charge_id").alias("_pd_id"),
                               F.col("name").alias("_pd_name"), F.col("quantity").alias("_pd_quantity"),
                               F.col("billing_period").alias("_pd_period"),
                               F.col("mrr_no_discount").alias("_pd_mrr"),
                               F.col("discounts").alias("_pd_discounts"),
                               F.col("discount_count").alias("_pd_count"),
                               F.col("discount_impact_x12").alias("_pd_x12"))
    joined = versions_with_plans(rows, pd)
    agg = joined.groupBy(*rows.columns).agg(
        *version_plan_totals(), *version_discount_totals(), version_net_mrr())
    out = agg.select(
        *rows.columns, _sorted_list(F.col("_plans"), "name").alias("plans"), "plan_count", "seats",
        _sorted_list(F.col("_plans"), "period").alias("billing_periods"), "mrr_no_discount",
        _sorted_list(F.col("_plans"), "discounts").alias("discounts"), "discount_count",
        twelfths_to_double("_impact_x12").alias("discount_impacts"),
        twelfths_to_double("_mrr_x12").alias("mrr"), "_mrr_x12")
    out = with_version_ranks(out)
    return out.select(
        "id", "previous_version_id", "start", "start_amendment_type", "end", "end_amendment_type", "version",
        "status", "incorrect_cancellation_date", "subscription_name", "subscription_id", "subscription_start",
        "subscription_end", "subscription_rank", "account_id", *NINE_METRICS, "version_date_rank",
        "version_rank")


def subscription_version_changes(versions: DataFrame) -> DataFrame:
    """Each version beside the nine metrics of the version it replaced (a left
    self join on the predecessor pointer; a missing predecessor gives NULLs)."""
    prev = versions.select(F.col("id").alias("_prev_id"),
                           *[F.col(m).alias(f"previous_{m}") for m in NINE_METRICS])
    cur = versions.select(
        "subscription_name", "subscription_id", "subscription_start", "subscription_end",
        F.col("account_id").alias("subscription_account_id"), "subscription_rank", "id", "status", "version",
        "start", "start_amendment_type", "end", "end_amendment_type", *NINE_METRICS, "previous_version_id")
    return with_previous_version(cur, prev)


def with_previous_version(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Left join on the predecessor pointer; a missing predecessor gives NULLs."""
    joined = current.join(previous, F.col("previous_version_id") == F.col("_prev_id"), "left")
    return joined.drop("_prev_id", "previous_version_id")


def version_spans(subscriptions: DataFrame, amendments: DataFrame, plan_discounts: DataFrame) -> DataFrame:
    """One row per live version: start (earliest counted opening amendment, else
    the contract date), end (earliest counted closing amendment, else open),
    seats, gross MRR, discount impact and net MRR floored at zero.

    Internal columns _gross_x12 and _mrr_x12 carry exact twelfths.
    """
    v = live_subscriptions(subscriptions)
    firsts = completed_amendments(amendments).groupBy("subscription_id").agg(
        F.min("effective_date").alias("_first"))
    a1 = firsts.select(F.col("subscription_id").alias("_a1"), F.col("_first").alias("_a1_date"))
    a2 = firsts.select(F.col("subscription_id").alias("_a2"), F.col("_first").alias("_a2_date"))
    sums = plan_discounts.groupBy(F.col("subscription_id").alias("_pd_version")).agg(
        F.sum("quantity").alias("_seats"), F.sum("mrr_no_discount").alias("_gross"),
        F.sum("discount_impact_x12").alias("_impact_x12"))
    rows = (v.join(a1, v.previous_subscription_id == F.col("_a1"), "left")
            .join(a2, v.id == F.col("_a2"), "left")
            .join(sums, v.id == F.col("_pd_version"), "left"))
    gross = F.coalesce(F.col("_gross"), F.lit(0).cast(MONEY_SUM))
    impact_x12 = F.coalesce(F.col("_impact_x12"), F.lit(0).cast("decimal(38,8)"))
    net_x12 = gross * F.lit(12) - impact_x12
    mrr_x12 = F.when(net_x12 > 0, net_x12).otherwise(F.lit(0).cast("decimal(38,8)"))
    return rows.select(
        "id", F.col("previous_subscription_id").alias("previous_version_id"),
        F.col("original_id").alias("subscription_id"), "account_id", "version", "status",
        F.coalesce("_a1_date", "contract_effective_date").alias("start"), F.col("_a2_date").alias("end"),
        F.coalesce(F.col("_seats"), F.lit(0).cast(MONEY_SUM)).alias("seats"),
        gross.alias("gross_mrr"),
        twelfths_to_double(impact_x12).alias("discount_impact"),
        twelfths_to_double(mrr_x12).alias("mrr"),
        mrr_x12.alias("_mrr_x12"))


SPAN_COLUMNS = ["id", "previous_version_id", "subscription_id", "account_id", "version", "status", "start",
                "end", "seats", "gross_mrr", "discount_impact", "mrr"]


def version_deltas(spans: DataFrame) -> DataFrame:
    """Change in net MRR and seats from each version's predecessor (NULL
    predecessor values when it is the first, deleted or missing)."""
    prev = spans.select(F.col("id").alias("_prev_id"), F.col("mrr").alias("previous_mrr"),
                        F.col("seats").alias("previous_seats"), F.col("_mrr_x12").alias("_prev_x12"))
    j = spans.join(prev, F.col("previous_version_id") == F.col("_prev_id"), "left")
    delta_x12 = F.col("_mrr_x12") - F.coalesce(F.col("_prev_x12"), F.lit(0))
    return j.select(
        "id", "subscription_id", "version", "start", "mrr", "previous_mrr",
        twelfths_to_double(delta_x12).alias("mrr_delta"), "seats", "previous_seats",
        (F.col("seats") - F.coalesce(F.col("previous_seats"), F.lit(0))).cast("decimal(29,2)").alias("seats_delta"),
        "account_id", "_mrr_x12", "_prev_x12", delta_x12.alias("_delta_x12"))


DELTA_COLUMNS = ["id", "subscription_id", "version", "start", "mrr", "previous_mrr", "mrr_delta", "seats",
                 "previous_seats", "seats_delta"]


def movement_kind() -> Column:
    """Classify a version change; the first rule that applies wins."""
    prev, cur, delta = F.col("_prev_x12"), F.col("_mrr_x12"), F.col("_delta_x12")
    return (F.when(prev.isNull() & (F.col("version") == 1), "new")
            .when(prev.isNull(), "unlinked")
            .when((prev > 0) & (cur == 0), "churn")
            .when((prev == 0) & (cur > 0), "reactivation")
            .when(delta > 0, "expansion")
            .when(delta < 0, "contraction")
            .otherwise("unchanged"))


def mrr_movements(deltas: DataFrame) -> DataFrame:
    """Monthly MRR bridge: versions and summed MRR change per (month, movement)."""
    rows = deltas.select(F.trunc("start", "month").alias("month"), movement_kind().alias("movement"),
                         "_delta_x12")
    agg = rows.groupBy("month", "movement").agg(F.count(F.lit(1)).alias("versions"),
                                                F.sum("_delta_x12").alias("_x12"))
    return agg.select("month", "movement", "versions", twelfths_to_double("_x12").alias("mrr_change"))


def churn_events(deltas: DataFrame) -> DataFrame:
    """Versions where a paying subscription dropped to exactly zero net MRR."""
    churned = deltas.where((F.col("_prev_x12") > 0) & (F.col("_mrr_x12") == 0))
    return churned.select("id", "subscription_id", "account_id", F.col("start").alias("churn_date"),
                          F.col("previous_mrr").alias("lost_mrr"))


def month_starts(spark: SparkSession, first, last) -> DataFrame:
    """The first day of every month from first to last inclusive (a parameter-sized list)."""
    a, b = as_date(first), as_date(last)
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(a), F.lit(b), F.make_ym_interval(F.lit(0), F.lit(1)))).alias("as_of"))


def in_force_months(spans: DataFrame, first, last) -> DataFrame:
    """Each row beside every month start d in first..last with start <= d < end
    (NULL end is open).  A row expands only to the months it covers, so this is
    a generated equi-grouping rather than a range join against the dates."""
    a, b = F.lit(as_date(first)), F.lit(as_date(last))
    start = F.col("start")
    first_month = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    lo = F.greatest(first_month, a)
    hi = F.when(F.col("end").isNull(), b).otherwise(F.least(F.trunc(F.date_sub(F.col("end"), 1), "month"), b))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.make_ym_interval(F.lit(0), F.lit(1))))
    return spans.select("*", F.explode(months).alias("as_of"))


def subscription_base(spans: DataFrame, first="2021-01-01", last="2025-07-01") -> DataFrame:
    """Subscriptions, seats and net MRR in force on each month start (zeros when none)."""
    rows = in_force_months(spans, first, last)
    per_sub = rows.groupBy("as_of", "subscription_id").agg(F.sum("seats").alias("_seats"),
                                                           F.sum("_mrr_x12").alias("_x12"))
    per_day = per_sub.groupBy("as_of").agg(F.count(F.lit(1)).alias("subscriptions"),
                                           F.sum("_seats").alias("seats"), F.sum("_x12").alias("_x12"))
    dates = F.broadcast(month_starts(spans.sparkSession, first, last))
    out = dates.join(per_day, "as_of", "left")
    return out.select("as_of", F.coalesce("subscriptions", F.lit(0)).cast("long").alias("subscriptions"),
                      F.coalesce("seats", F.lit(0)).cast("decimal(38,2)").alias("seats"),
                      F.coalesce(twelfths_to_double("_x12"), F.lit(0.0)).alias("mrr"))


def account_months(spans: DataFrame, first="2021-01-01", last="2025-07-01") -> DataFrame:
    """Live subscriptions and twelve times the exact net MRR per account on each month start."""
    rows = in_force_months(spans, first, last)
    per_sub = rows.groupBy("account_id", "as_of", "subscription_id").agg(F.sum("_mrr_x12").alias("_x12"))
    return per_sub.groupBy("account_id", "as_of").agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("_x12").alias("_x12"))


def account_mrr_by_month(spans: DataFrame, first="2021-01-01", last="2025-07-01") -> DataFrame:
    """Net MRR and distinct live subscriptions per account on each month start."""
    return account_months(spans, first, last).select("account_id", "as_of", "subscriptions", twelfths_to_double("_x12").alias("mrr"))


def plans_in_force(plan_discounts: DataFrame, spans: DataFrame, first, last) -> DataFrame:
    """Each plan beside every month start (as_of) on which its version is in force."""
    dated = plan_discounts.join(spans.select(F.col("id").alias("_vid"), "start", "end"),
                                F.col("subscription_id") == F.col("_vid"))
    return in_force_months(dated, first, last)


def mrr_by_billing_period(plan_discounts: DataFrame, spans: DataFrame, first, last) -> DataFrame:
    """Plans and their net MRR in force per billing period on each month start.

    Unknown periods (NULL) are a group of their own, and nothing is floored at
    zero, so an over-discounted plan lowers its period's sum."""
    net_x12 = F.col("mrr_no_discount") * F.lit(12) - F.col("discount_impact_x12")
    agg = plans_in_force(plan_discounts, spans, first, last).groupBy("billing_period", "as_of").agg(
        F.count(F.lit(1)).alias("plans"), F.sum(net_x12).alias("_net_x12"))
    return agg.select("billing_period", "as_of", "plans", F.coalesce(twelfths_to_double("_net_x12"), F.lit(0.0)).alias("net_mrr"))


def product_mrr_by_month(plan_discounts: DataFrame, spans: DataFrame, first="2021-01-01",
                         last="2025-07-01") -> DataFrame:
    """Gross and discounted MRR per product name on each month start; each plan
    is dated by its version's span (no floor on the net value)."""
    rows = plans_in_force(plan_discounts, spans, first, last)
    net_x12 = F.col("mrr_no_discount") * F.lit(12) - F.col("discount_impact_x12")
    agg = rows.groupBy("name", "as_of").agg(
        F.count(F.lit(1)).alias("plans"),
        F.sum("mrr_no_discount").cast("decimal(38,2)").alias("gross_mrr"),
        F.sum(net_x12).alias("_net_x12"))
    return agg.select("name", "as_of", "plans", "gross_mrr", twelfths_to_double("_net_x12").alias("net_mrr"))


def current_subscriptions(spans: DataFrame) -> DataFrame:
    """The latest live version of each subscription (latest start, then higher
    version, then greater id): a combinable max of a struct, not a window."""
    best = spans.groupBy("subscription_id").agg(F.max(F.struct(
        "start", "version", "id", "account_id", "status", "end", "mrr")).alias("_b"))
    return best.select("subscription_id", F.col("_b.account_id").alias("account_id"),
                       F.col("_b.id").alias("id"), F.col("_b.version").alias("version"),
                       F.col("_b.status").alias("status"), F.col("_b.start").alias("start"),
                       F.col("_b.end").alias("end"), F.col("_b.mrr").alias("mrr"),
                       F.col("_b.end").isNull().alias("is_open"))


def version_chain_walk(subscriptions: DataFrame) -> DataFrame:
    """Follow previous_subscription_id links back to the start of each chain.

    Pointer doubling: each row holds the row its walk has reached so far and
    the number of links covered; every round replaces a row's pointer with the
    pointer of the row it points at, doubling the links covered, so chains of
    depth d finish in about log2(d) rounds of one join each.  Every round is
    checkpointed to keep the lineage short.  Rows still unfinished after more
    rounds than log2(rows) + 1 can only be on (or lead into) a cycle; they get
    NULL root_id and hops and broken false.
    """
    nodes = subscriptions.select("id", "previous_subscription_id", "original_id")
    known = nodes.select(F.col("id").alias("_known"))
    prev = F.col("previous_subscription_id")
    state = nodes.join(known, prev == F.col("_known"), "left").select(
        "id",
        F.col("_known").alias("next"),
        F.when(F.col("_known").isNull(), F.col("id")).alias("reached"),
        F.when(F.col("_known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("hops"),
        (prev.isNotNull() & F.col("_known").isNull()).alias("broken"))
    state = state.checkpoint(eager=True)
    rounds = state.count().bit_length() + 1
    for _ in range(rounds):
        if state.where(F.col("next").isNotNull()).limit(1).count() == 0:
            break
        jump = state.select(F.col("id").alias("_j_id"), F.col("next").alias("_j_next"),
                            F.col("reached").alias("_j_reached"), F.col("hops").alias("_j_hops"),
                            F.col("broken").alias("_j_broken"))
        open_ = F.col("next").isNotNull()
        state = state.join(jump, F.col("next") == F.col("_j_id"), "left").select(
            "id",
            F.when(open_, F.col("_j_next")).alias("next"),
            F.when(open_, F.col("_j_reached")).otherwise(F.col("reached")).alias("reached"),
            F.when(open_, F.col("hops") + F.col("_j_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(open_, F.col("_j_broken")).otherwise(F.col("broken")).alias("broken"))
        state = state.checkpoint(eager=True)
    finished = F.col("next").isNull()
    res = state.join(nodes.select(F.col("id").alias("_nid"), "original_id"), F.col("id") == F.col("_nid"))
    return res.select(
        "id", F.when(finished, F.col("reached")).alias("root_id"),
        F.when(finished, F.col("hops")).cast("int").alias("hops"),
        F.when(finished, F.col("broken")).otherwise(F.lit(False)).alias("broken"),
        (F.col("reached") == F.col("original_id")).alias("matches_original"))
