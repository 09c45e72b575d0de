"""Every job with a SQL statement must return exactly what DuckDB returns.

The tables with dirt (nulls, repeated rows, repeated keys) are used for all
jobs whose output stays small; the jobs with hour-long windows sliding by
seconds produce over a million rows there and run on the smallest scale.
"""

import pytest

from clickflow.plans import ads, audit, feeds, journeys, leaderboards, logins, marketing, orders, streams, traffic
from tests.oracle import assert_same

CASES = [
    (leaderboards.hot_items_viewed, leaderboards.HOT_ITEMS_VIEWED_SQL),
    (leaderboards.hot_items_viewed_report, leaderboards.HOT_ITEMS_VIEWED_REPORT_SQL),
    (leaderboards.item_view_counts, leaderboards.ITEM_VIEW_COUNTS_SQL),
    (leaderboards.hot_urls, leaderboards.HOT_URLS_SQL),
    (leaderboards.hot_urls_report, leaderboards.HOT_URLS_REPORT_SQL),
    (leaderboards.url_view_counts, leaderboards.URL_VIEW_COUNTS_SQL),
    (traffic.page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.unique_visitors_bitmap, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (traffic.unique_visitors_running, traffic.UNIQUE_VISITORS_RUNNING_SQL),
    (traffic.traffic_hourly_summary, traffic.TRAFFIC_HOURLY_SUMMARY_SQL),
    (traffic.unique_visitors_bitmap_undercount, traffic.UNIQUE_VISITORS_BITMAP_UNDERCOUNT_SQL),
    (ads.ad_click_cap, ads.AD_CLICK_CAP_SQL),
    (ads.ad_blacklist, ads.AD_BLACKLIST_SQL),
    (ads.ad_cap_impact_daily, ads.AD_CAP_IMPACT_DAILY_SQL),
    (logins.consecutive_login_fails, logins.CONSECUTIVE_LOGIN_FAILS_SQL),
    (logins.consecutive_login_fails_unbounded, logins.CONSECUTIVE_LOGIN_FAILS_UNBOUNDED_SQL),
    (logins.login_fail_pattern, logins.LOGIN_FAIL_PATTERN_SQL),
    (logins.login_fail_bursts, logins.LOGIN_FAIL_BURSTS_SQL),
    (logins.login_fail_burst_heads, logins.LOGIN_FAIL_BURST_HEADS_SQL),
    (orders.order_timeout_pattern, orders.ORDER_TIMEOUT_PATTERN_SQL),
    (orders.order_timeout_unkeyed, orders.ORDER_TIMEOUT_UNKEYED_SQL),
    (orders.order_payment_status, orders.ORDER_PAYMENT_STATUS_SQL),
    (orders.order_deadline_verdict, orders.ORDER_DEADLINE_VERDICT_SQL),
    (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL),
    (orders.match_transactions, orders.MATCH_TRANSACTIONS_SQL),
    (orders.reconcile_transactions, orders.RECONCILE_TRANSACTIONS_SQL),
    (orders.reconcile_transactions_unbounded, orders.RECONCILE_TRANSACTIONS_UNBOUNDED_SQL),
    (feeds.parse_access_log, feeds.PARSE_ACCESS_LOG_SQL),
    (journeys.client_visits, journeys.CLIENT_VISITS_SQL),
    (journeys.item_conversion, journeys.ITEM_CONVERSION_SQL),
    (journeys.install_funnel_by_channel, journeys.INSTALL_FUNNEL_BY_CHANNEL_SQL),
    (journeys.account_risk_daily, journeys.ACCOUNT_RISK_DAILY_SQL),
    (journeys.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (feeds.export_behavior_csv, feeds.EXPORT_BEHAVIOR_CSV_SQL),
    (streams.hot_items_viewed_stream, streams.HOT_ITEMS_VIEWED_STREAM_SQL),
    (streams.page_views_stream, streams.PAGE_VIEWS_STREAM_SQL),
    (streams.unique_visitors_stream, streams.UNIQUE_VISITORS_STREAM_SQL),
    (streams.consecutive_login_fails_stream, streams.CONSECUTIVE_LOGIN_FAILS_STREAM_SQL),
    (streams.order_payment_status_stream, streams.ORDER_PAYMENT_STATUS_STREAM_SQL),
    (streams.match_transactions_stream, streams.MATCH_TRANSACTIONS_STREAM_SQL),
    (streams.login_fail_bursts_stream, streams.LOGIN_FAIL_BURSTS_STREAM_SQL),
    (streams.login_fail_burst_heads_stream, streams.LOGIN_FAIL_BURST_HEADS_STREAM_SQL),
    (streams.login_fail_pattern_stream, streams.LOGIN_FAIL_PATTERN_STREAM_SQL),
    (streams.order_timeout_pattern_stream, streams.ORDER_TIMEOUT_PATTERN_STREAM_SQL),
    (streams.reconcile_transactions_stream, streams.RECONCILE_TRANSACTIONS_STREAM_SQL),
    (streams.ad_blacklist_stream, streams.AD_BLACKLIST_STREAM_SQL),
]

WIDE_WINDOW_CASES = [
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.ad_clicks_capped_by_province, ads.AD_CLICKS_CAPPED_BY_PROVINCE_SQL),
    (streams.ad_clicks_by_province_stream, streams.AD_CLICKS_BY_PROVINCE_STREAM_SQL),
    (streams.marketing_total_stream, streams.MARKETING_TOTAL_STREAM_SQL),
    (streams.ad_clicks_capped_stream, streams.AD_CLICKS_CAPPED_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dirty_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, approx=True)


@pytest.mark.parametrize("job,sql", WIDE_WINDOW_CASES, ids=[c[0].__name__ for c in WIDE_WINDOW_CASES])
def test_wide_windows(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small, approx=True)


def test_late_event_audit(spark, odd_dir):
    logs = audit.late_event_audit(spark, odd_dir).where("source <> 'action_messages'")
    assert_same(logs, audit.LATE_EVENT_AUDIT_SQL, odd_dir, approx=True)


def test_results_are_not_empty(spark, sf_small):
    for job in (leaderboards.hot_items_viewed, logins.consecutive_login_fails, orders.reconcile_transactions):
        assert job(spark, sf_small).limit(1).count() == 1
