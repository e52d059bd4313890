"""Hand-worked billing case (all rows made up for the test).

One account; m1 (NewProduct) closes v1 on 2016-03-01 and m2 (Cancellation)
closes v2 on 2016-06-01.  Discounts Ten (10%) and Flat (24.00 off) sit on v2,
Big (60.00 off) on w1.
"""

import decimal

import pytest
from pyspark.sql import functions as F

from cohortwise.operators import discounts as dc
from cohortwise.operators import subscriptions as sv
from cohortwise.sources.schemas import (
    BILLING_AMENDMENT, BILLING_SUBSCRIPTION, RATE_PLAN_CHARGE, RATE_PLAN_CHARGE_TIER,
)
from tests.conftest import d, ts

D = decimal.Decimal


def subs(deleted=()):
    rows = [("v1", None, "v1", "S-1", "A", 1, "Expired"), ("v2", "v1", "v1", "S-1", "A", 2, "Expired"),
            ("v3", "v2", "v1", "S-1", "A", 3, "Cancelled"), ("w1", None, "w1", "S-2", "A", 1, "Active")]
    contract = {"v1": "2016-01-01", "v2": "2016-01-01", "v3": "2016-01-01", "w1": "2016-07-01"}
    return [(i, p, o, n, a, v, s, d(contract[i]), None, None, i in deleted, ts("2016-01-01 00:00"))
            for i, p, o, n, a, v, s in rows]


def amends(m1_status="Completed", m1_contract="2016-03-01", m2_effective="2016-06-01", m2_copies=()):
    rows = [("m1", "v1", "NewProduct", m1_status, d("2016-03-01"), d(m1_contract), ts("2016-03-01 00:00")),
            ("m2", "v2", "Cancellation", "Completed", d(m2_effective), d(m2_effective), ts("2016-06-01 00:00"))]
    for i, kind in enumerate(m2_copies):
        rows.append((f"m2{i}", "v2", kind, "Completed", d(m2_effective), d(m2_effective), ts("2016-06-01 00:00")))
    return rows


def charges(c1_end=None, ten_start="2016-03-01", ten_end=None, c3_period="Annual", c3_mrr=D("200.00")):
    def plan(i, v, name, period, qty, mrr, start, end=None):
        return (i, v, name, "Per Unit Pricing", "Recurring", period, D(qty), mrr, d(start),
                d(end) if end else None, ts("2016-01-01 00:00"))

    def disc(i, v, name, model, start, end=None):
        return (i, v, name, model, "Recurring", None, None, None, d(start), d(end) if end else None,
                ts("2016-01-01 00:00"))
    return [plan("c1", "v1", "Basic", "Month", "2", D("100.00"), "2016-01-01", c1_end),
            plan("c2", "v2", "Basic", "Month", "2", D("100.00"), "2016-03-01"),
            plan("c3", "v2", "Pro", c3_period, "1", c3_mrr, "2016-03-01"),
            plan("c4", "v3", "Basic", "Month", "2", D("100.00"), "2016-06-01", "2016-06-01"),
            plan("c5", "w1", "Mini", "Quarter", "1", D("10.00"), "2016-07-01"),
            disc("dTen", "v2", "Ten", "Discount-Percentage", ten_start, ten_end),
            disc("dFlat", "v2", "Flat", "Discount-Fixed Amount", "2016-03-01"),
            disc("dBig", "w1", "Big", "Discount-Fixed Amount", "2016-07-01")]


def tiers(flat="24.00", ten_second=False):
    rows = [("t1", "dTen", 1, None, D("10.0000"), None, D("0"), None),
            ("t2", "dFlat", 1, None, None, D(flat), D("0"), None),
            ("t3", "dBig", 1, None, None, D("60.00"), D("0"), None)]
    if ten_second:
        rows.append(("t4", "dTen", 2, None, D("5.0000"), None, D("0"), None))
    return rows


@pytest.fixture(scope="module")
def build(spark):
    def make(s=None, a=None, c=None, t=None):
        return (spark.createDataFrame(s or subs(), BILLING_SUBSCRIPTION),
                spark.createDataFrame(a or amends(), BILLING_AMENDMENT),
                spark.createDataFrame(c or charges(), RATE_PLAN_CHARGE),
                spark.createDataFrame(t or tiers(), RATE_PLAN_CHARGE_TIER))
    return make


def plan_rows(tables):
    return {r["charge_id"]: (r["discounts"], r["discount_count"], r["discount_impact"])
            for r in dc.plan_discounts(*tables).collect()}


def spans_of(tables):
    s, a, c, t = tables
    return {r["id"]: r for r in sv.version_spans(s, a, dc.plan_discounts(s, a, c, t)).collect()}


def test_plan_discounts(build):
    got = plan_rows(build())
    assert got == {"c1": (None, 0, 0.0), "c2": ("Flat,Ten", 2, 34.0), "c3": ("Flat,Ten", 2, 22.0),
                   "c5": ("Big", 1, 20.0)}


def test_spans_and_deltas(build):
    tables = build()
    sp = spans_of(tables)
    assert {k: (str(v["start"]), str(v["end"]), float(v["seats"]), float(v["gross_mrr"]), v["mrr"])
            for k, v in sp.items()} == {
        "v1": ("2016-01-01", "2016-03-01", 2.0, 100.0, 100.0),
        "v2": ("2016-03-01", "2016-06-01", 3.0, 300.0, 244.0),
        "v3": ("2016-06-01", "None", 0.0, 0.0, 0.0),
        "w1": ("2016-07-01", "None", 1.0, 10.0, 0.0)}
    s, a, c, t = tables
    deltas = {r["id"]: (r["previous_mrr"], r["mrr_delta"])
              for r in sv.version_deltas(sv.version_spans(s, a, dc.plan_discounts(s, a, c, t))).collect()}
    assert deltas == {"v1": (None, 100.0), "v2": (100.0, 144.0), "v3": (244.0, -244.0), "w1": (None, 0.0)}


def test_subscription_versions(build):
    s, a, c, t = build()
    rows = {r["id"]: r for r in sv.subscription_versions(s, a, dc.plan_discounts(s, a, c, t)).collect()}
    assert rows["v2"]["plans"] == "Basic,Pro" and rows["v2"]["discount_count"] == 4
    assert rows["v2"]["discount_impacts"] == 56.0 and rows["v2"]["mrr"] == 244.0
    v3 = rows["v3"]
    assert (v3["plans"], v3["plan_count"], v3["seats"], v3["mrr"]) == (None, 0, None, 0.0)
    assert {k: r["subscription_rank"] for k, r in rows.items()} == {"v1": 1, "v2": 1, "v3": 1, "w1": 2}


@pytest.mark.parametrize("change,expected_v2", [
    ({"c": charges(ten_start="2016-06-01")}, 244.0),
    ({"c": charges(ten_end="2016-03-01")}, 274.0),
    ({"c": charges(ten_end="2016-03-01"), "a": amends(m1_contract="2016-02-15")}, 244.0),
    ({"t": tiers(flat="120.00")}, 140.0),
    ({"c": charges(c3_period="Semi-Annual")}, 266.0),
    ({"t": tiers(ten_second=True)}, 229.0),
    ({"c": charges(c3_mrr=None)}, 66.0),
])
def test_v2_mrr_variations(build, change, expected_v2):
    assert spans_of(build(**change))["v2"]["mrr"] == pytest.approx(expected_v2)


def test_first_version_loses_end_dated_plans(build):
    assert spans_of(build(c=charges(c1_end="2016-12-31")))["v1"]["mrr"] == 0.0


def test_tier_multiplies(build):
    got = plan_rows(build(t=tiers(ten_second=True)))
    assert got["c2"] == ("Flat,Ten,Ten", 3, 39.0) and got["c3"] == ("Flat,Ten,Ten", 3, 32.0)


def test_duplicated_closing_amendment(build):
    s, a, c, t = build(a=amends(m2_copies=["Cancellation"]))
    pd = dc.plan_discounts(s, a, c, t)
    got = {r["charge_id"]: r["discount_impact"] for r in pd.collect()}
    assert got["c2"] == 68.0 and got["c3"] == 44.0
    v2 = [r for r in sv.subscription_versions(s, a, pd).collect() if r["id"] == "v2"]
    assert len(v2) == 1 and float(v2[0]["mrr_no_discount"]) == 600.0 and v2[0]["mrr"] == 376.0


def test_duplicated_closing_amendment_of_other_type_splits(build):
    s, a, c, t = build(a=amends(m2_copies=["Renewal"]))
    versions = sv.subscription_versions(s, a, dc.plan_discounts(s, a, c, t))
    v2 = sorted((r["mrr"], r["version_rank"]) for r in versions.collect() if r["id"] == "v2")
    assert v2 == [(188.0, 1), (188.0, 2)]
    changes = sv.subscription_version_changes(versions).where(F.col("id") == "v3").count()
    assert changes == 4


def test_uncompleted_amendment_removes_versions(build):
    s, a, c, t = build(a=amends(m1_status="Draft"))
    assert plan_rows((s, a, c, t)) == plan_rows(build())
    versions = sv.subscription_versions(s, a, dc.plan_discounts(s, a, c, t))
    assert {r["id"] for r in versions.collect()} == {"v3", "w1"}
    v3 = sv.subscription_version_changes(versions).where(F.col("id") == "v3").collect()[0]
    assert v3["previous_mrr"] is None


def test_same_day_versions(build):
    s, a, c, t = build(a=amends(m2_effective="2016-03-01"))
    ranks = {r["id"]: r["version_date_rank"] for r in sv.version_date_ranks(s, a).collect()}
    assert ranks["v3"] == 1 and ranks["v2"] == 2
    assert spans_of((s, a, c, t))["v3"]["mrr"] == 100.0


def test_deleted_rows_still_ranked(build, spark):
    s, a, c, t = build(s=subs(deleted=("v1", "v2", "v3")))
    rows = sv.subscription_versions(s, a, dc.plan_discounts(s, a, c, t)).collect()
    assert [(r["id"], r["subscription_rank"]) for r in rows] == [("w1", 2)]


def test_chain_walk(build):
    s, _, _, _ = build()
    got = {r["id"]: (r["root_id"], r["hops"], r["broken"], r["matches_original"])
           for r in sv.version_chain_walk(s).collect()}
    assert got == {"v1": ("v1", 0, False, True), "v2": ("v1", 1, False, True), "v3": ("v1", 2, False, True),
                   "w1": ("w1", 0, False, True)}
