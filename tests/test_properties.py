"""Properties: replays are no-ops, partitioning does not change results, sorts hold, plans stay lean."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.functions.periods import Period
from adtrail.plans import attribution
from adtrail.sources.tables import Tables, load_tables
from tests.oracle import rows_of

PERIOD = Period.of("2026-06-01", "2026-06-30")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _shuffled(t: Tables, n: int) -> Tables:
    return Tables(**{name: getattr(t, name).repartition(n, F.rand(seed=n)) for name in Tables.__dataclass_fields__})


def test_partitioning_does_not_change_results(spark, folder):
    t = load_tables(spark, folder)
    base = rows_of(attribution.attribution_report(t, PERIOD))
    base_once = rows_of(attribution.attribution_report(t, PERIOD, count_once=True))
    for n in (1, 7):
        s = _shuffled(t, n)
        assert rows_of(attribution.attribution_report(s, PERIOD)) == base
        assert rows_of(attribution.attribution_report(s, PERIOD, count_once=True)) == base_once


def test_counting_orders_once_never_adds_revenue(spark, folder):
    t = load_tables(spark, folder)
    plain = {r.ad_id: r.revenue for r in attribution.attribution_report(t, PERIOD).collect()}
    once = {r.ad_id: r.revenue for r in attribution.attribution_report(t, PERIOD, count_once=True).collect()}
    in_period = t.shop_orders.filter(PERIOD.contains("ordered_at")).agg(
        F.coalesce(F.sum(F.greatest("revenue", F.lit(0))), F.lit(0))
    ).first()[0]
    assert all(once[a] <= plain.get(a, once[a]) for a in once)
    assert sum(once.values(), Decimal(0)) <= in_period


def _ordered(values, reverse=True):
    present = [v for v in values if v is not None]
    return present == sorted(present, reverse=reverse)


def test_sorted_reports(spark, folder):
    assert _ordered([r.revenue for r in jobs.attribution_report(spark, folder).collect()])
    assert _ordered([r.revenue for r in jobs.lifetime_attribution(spark, folder).collect()])
    assert _ordered([r.clv for r in jobs.top_customers(spark, folder).collect()])
    assert _ordered([r.day for r in jobs.daily_kpis(spark, folder).collect()])
    assert _ordered([r.last_inbound_at for r in jobs.recent_conversations(spark, folder).collect()])
    assert _ordered([r.conversations for r in jobs.conversations_by_ad(spark, folder).collect()])


BATCH_JOBS = [
    "attribution_report", "attribution_count_once", "inbox_metrics", "conversations_by_ad",
    "daily_coverage", "overall_coverage", "lifetime_attribution", "match_orders_any_key",
    "attribute_orders", "capture_fidelity", "customer_value", "top_customers", "clv_by_first_ad",
    "daily_kpis", "recent_conversations", "first_touch_by_phone", "insert_messages",
    "register_contacts", "upsert_orders", "resolve_identity", "repair_conversation_ids", "demand_topics",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_nested_loops_or_python(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_period_bounds_reach_the_scan(spark, data_dir):
    df = jobs.attribution_report(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ordered_at" in text and "LessThan(ordered_at" in text
    assert "GreaterThanOrEqual(date" in text and "LessThanOrEqual(date" in text
