"""Physical plans have the shape the jobs are designed for.

Filters reach the Parquet scan, scans read only the needed columns, top-k
ranking keeps a partial limit before its shuffle, nothing builds a Cartesian
product, and no batch job but the burst fold runs Python.
"""

import contextlib
import io

import pytest

from clickflow.plans import ads, feeds, leaderboards, logins, marketing, orders, streams, traffic


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


ALL_JOBS = [
    leaderboards.hot_items_viewed,
    leaderboards.hot_urls,
    traffic.page_views,
    traffic.unique_visitors_running,
    marketing.marketing_by_channel,
    ads.ad_clicks_by_province,
    ads.ad_clicks_capped_by_province,
    ads.ad_cap_impact_daily,
    logins.consecutive_login_fails,
    logins.login_fail_bursts,
    orders.order_timeout_pattern,
    orders.order_timeout_unkeyed,
    orders.order_settlement,
    orders.reconcile_transactions,
    feeds.decode_user_actions,
    feeds.hot_items_bought,
    streams.hot_items_viewed_stream,
    streams.reconcile_transactions_stream,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_cartesian_products(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_python_only_in_the_burst_fold(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if job is not logins.login_fail_bursts:
        assert "FlatMapGroupsInPandas" not in plan


def test_view_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = plan_of(leaderboards.hot_items_viewed(spark, sf_small))
    assert "PushedFilters: [IsNotNull(behavior)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


def test_event_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(orders.order_payment_status(spark, sf_small))
    assert "PushedFilters: [Or(EqualTo(event_type,create),EqualTo(event_type,pay))]" in plan or (
        "EqualTo(event_type,create)" in plan and "EqualTo(event_type,pay)" in plan
    )
    marketing_plan = plan_of(marketing.marketing_total(spark, sf_small))
    assert "Or(IsNull(behavior),Not(EqualTo(behavior,UNINSTALL)))" in marketing_plan


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(leaderboards.hot_items_viewed(spark, sf_small))
    assert "WindowGroupLimit" in plan
    cap = plan_of(ads.ad_click_cap(spark, sf_small))
    assert "WindowGroupLimit" in cap


def test_wide_windows_do_not_fan_out_rows(spark, sf_small):
    # a 720-way sliding window must not expand raw rows 720 times
    plan = plan_of(ads.ad_clicks_by_province(spark, sf_small))
    assert "Expand" not in plan


def test_views_are_dealt_out_before_a_task_counts_them(spark):
    views = spark.range(1000).selectExpr("id % 300 AS item_id", "'pv' AS behavior", "timestamp_seconds(id * 7) AS ts")
    plan = leaderboards.item_view_counts_of(views)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
