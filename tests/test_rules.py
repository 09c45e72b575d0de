"""Boundary cases of the job rules, on tables built by the tests."""

from collections import Counter

import pandas as pd
import pytest

from clickflow.functions.hashing import bitmap_offset
from clickflow.operators import ranking
from clickflow.operators.windows import sliding_counts
from clickflow.plans import ads, feeds, leaderboards, logins, orders, streams
from tests.tables import at, secs, write_tables


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def _login_case(tmp_path, events):
    rows = [(1, "192.0.2.1", kind, at(t)) for kind, t in events]
    return write_tables(tmp_path, login_log=rows)


def _pairs(df):
    return sorted((secs(r.first_fail_ts), secs(r.last_fail_ts)) for r in df.collect())


def test_login_rules(spark, tmp_path_factory):
    cases = {
        "three fails": ([("fail", 0), ("fail", 1), ("fail", 2)], [(0, 1), (1, 2)], [(0, 2, 3)], [0]),
        "two fails two apart": ([("fail", 0), ("fail", 2)], [], [(0, 2, 2)], [0]),
        "success between": ([("fail", 0), ("success", 1), ("fail", 2)], [], [], [0]),
        "success ends": ([("fail", 0), ("fail", 1), ("success", 2)], [(0, 1)], [], [0]),
        "far apart": ([("fail", 0), ("fail", 100)], [], [], []),
        "four fails": ([("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3)], [(0, 1), (1, 2), (2, 3)], [(0, 2, 3)], [0]),
        "case and padding": ([(" fail ", 0), ("FAIL", 1), ("fail", 1.5)], [], [], [0]),
    }
    for name, (events, pairs, bursts, heads) in cases.items():
        d = _login_case(tmp_path_factory.mktemp("logins"), events)
        assert _pairs(logins.consecutive_login_fails(spark, d)) == pairs, name
        got_bursts = sorted((secs(r.first_fail_ts), secs(r.last_fail_ts), r.fail_count) for r in logins.login_fail_bursts(spark, d).collect())
        assert got_bursts == bursts, name
        assert sorted(secs(r.ts) for r in logins.login_fail_burst_heads(spark, d).collect()) == heads, name
    d = _login_case(tmp_path_factory.mktemp("logins"), [("fail", 0), ("fail", 100)])
    assert _pairs(logins.consecutive_login_fails_unbounded(spark, d)) == [(0, 100)]


def test_equal_times_follow_arrival(spark, tmp_path):
    # the success arrives after the fail at the same second, so it sits between the two fails
    d = write_tables(tmp_path, login_log=[(1, "a", "fail", at(0)), (1, "b", "fail", at(1)), (1, "c", "success", at(1)), (1, "d", "fail", at(1))])
    assert _pairs(logins.consecutive_login_fails(spark, d)) == [(0, 1)]
    pattern = logins.login_fail_pattern(spark, d).collect()
    assert [(r.first_ip, r.last_ip) for r in pattern] == [("a", "b")]


def _orders(tmp_path, events):
    rows = [(oid, kind, "" if kind == "create" else f"tx{oid}", at(t)) for oid, kind, t in events]
    return write_tables(tmp_path, order_log=rows, receipt_log=[])


def test_order_rules(spark, tmp_path_factory):
    d = _orders(
        tmp_path_factory.mktemp("orders"),
        [(1, "create", 0), (1, "pay", 14), (2, "create", 0), (2, "pay", 15), (3, "create", 0), (4, "pay", 0), (5, "pay", 0), (5, "create", 5)],
    )
    pattern = {r.order_id: (r.status, None if r.pay_ts is None else secs(r.pay_ts)) for r in orders.order_timeout_pattern(spark, d).collect()}
    assert pattern == {1: ("paid", 14), 2: ("timeout", None), 3: ("timeout", None), 5: ("timeout", None)}
    d = _orders(
        tmp_path_factory.mktemp("orders"),
        [(1, "create", 0), (1, "pay", 899), (2, "create", 0), (2, "pay", 900), (3, "create", 0), (4, "pay", 0), (5, "pay", 0), (5, "create", 5), (6, "create", 0), (6, "pay", 901), (7, "cancel", 0)],
    )
    status = {r.order_id: r.status for r in orders.order_payment_status(spark, d).collect()}
    assert status == {1: "paid", 2: "paid_late", 3: "timeout", 4: "paid_without_create", 5: "paid_without_create", 6: "paid_late"}
    verdict = {r.order_id: r.status for r in orders.order_deadline_verdict(spark, d).collect()}
    assert verdict == {1: "paid", 2: "paid", 3: "timeout", 6: "timeout"}


def test_unkeyed_pattern(spark, tmp_path):
    d = _orders(tmp_path, [(1, "create", 0), (2, "pay", 5)])
    rows = orders.order_timeout_unkeyed(spark, d).collect()
    assert [(r.create_order_id, r.status, r.pay_order_id) for r in rows] == [(1, "paid", 2)]
    keyed = orders.order_timeout_pattern(spark, d).collect()
    assert [(r.order_id, r.status) for r in keyed] == [(1, "timeout")]


def test_transaction_rules(spark, tmp_path):
    order_rows = [
        (1, "pay", "t1", at(100)),
        (2, "pay", "t2", at(100)),
        (3, "pay", "t3", at(100)),
        (4, "pay", "t4", at(100)),
        (5, "pay", "", at(100)),
        (6, "pay", None, at(100)),
    ]
    receipt_rows = [("t1", "card", at(95)), ("t2", "bank", at(105)), ("t3", "card", at(94)), ("t4", None, at(106)), ("", "card", at(100)), ("t9", "card", at(100))]
    d = write_tables(tmp_path, order_log=order_rows, receipt_log=receipt_rows)
    pairs = _rows(orders.match_transactions(spark, d), "order_id", "tx_id")
    assert pairs == [(1, "t1"), (2, "t2")]
    rec = _rows(orders.reconcile_transactions(spark, d), "tx_id", "status")
    assert rec == [
        ("", "unmatched_receipt"),
        ("t1", "matched"),
        ("t2", "matched"),
        ("t3", "unmatched_pay"),
        ("t3", "unmatched_receipt"),
        ("t4", "unmatched_pay"),
        ("t4", "unmatched_receipt"),
        ("t9", "unmatched_receipt"),
    ]
    unbounded = _rows(orders.reconcile_transactions_unbounded(spark, d), "tx_id", "status")
    assert ("t3", "matched") in unbounded and ("t4", "matched") in unbounded
    # every kept pay and receipt appears exactly once
    assert len(unbounded) == 6


def test_click_cap(spark, tmp_path):
    rows = []
    # user 1: 100 clicks, no warning; user 2: 101 clicks; user 3: 150 clicks on one
    # day and 1 the next day, when the count restarts
    for u, n in ((1, 100), (2, 101), (3, 150)):
        rows += [(u, 9, "north", "x", at(i)) for i in range(n)]
    rows.append((3, 9, "north", "x", at(86400)))
    # equal times keep arrival order: the second of two clicks at 7 s is the 101st
    rows += [(4, 9, "south", "a", at(i)) for i in range(99)] + [(4, 9, "south", "first", at(500)), (4, 9, "south", "second", at(500))]
    d = write_tables(tmp_path, ad_clicks=rows)
    passed = ads.ad_click_cap(spark, d)
    counts = {r.user_id: r["count"] for r in passed.groupBy("user_id").count().collect()}
    assert counts == {1: 100, 2: 100, 3: 101, 4: 100}
    assert passed.where("user_id = 4 AND city = 'second'").count() == 0
    black = sorted((r.user_id, r.click_count, secs(r.blocked_ts)) for r in ads.ad_blacklist(spark, d).collect())
    assert black == [(2, 101, 100), (3, 150, 100), (4, 101, 500)]
    impact = {(str(r.day), r.province): (r.clicks, r.passed_clicks, r.dropped_clicks, r.blacklisted_pairs) for r in ads.ad_cap_impact_daily(spark, d).collect()}
    assert impact[("2024-05-06", "north")] == (351, 300, 51, 2)
    assert impact[("2024-05-07", "north")] == (1, 1, 0, 0)
    assert impact[("2024-05-06", "south")] == (101, 100, 1, 1)


def test_windows_and_ties(spark, tmp_path):
    rows = [
        (1, 10, 1, "pv", at(3600)),  # exactly at a window end: belongs to the next windows
        (1, 20, 1, "pv", at(10)),
        (2, 20, 1, " pv", at(20)),
        (5, 15, 1, "pv", at(50)),
        (6, 15, 1, "pv", at(55)),
        (3, 30, 1, "PV", at(30)),
        (4, 10, 1, None, at(40)),
    ]
    d = write_tables(tmp_path, behavior_log=rows)
    counts = leaderboards.item_view_counts(spark, d)
    per_item = {r.item_id: r["count"] for r in counts.groupBy("item_id").count().collect()}
    assert per_item == {10: 12, 15: 12, 20: 12}
    ranked = leaderboards.hot_items_viewed(spark, d)
    first = ranked.where("window_end = '2024-05-06 01:00:00'").orderBy("rank").collect()
    # equal counts rank the smaller item first; fewer than 3 items return what exists
    assert [(r.rank, r.item_id, r.view_count) for r in first] == [(1, 15, 2), (2, 20, 2)]
    later = ranked.where("window_end = '2024-05-06 01:05:00'").orderBy("rank").collect()
    assert [(r.rank, r.item_id, r.view_count) for r in later] == [(1, 10, 1)]
    report = leaderboards.hot_items_viewed_report(spark, d).where("window_end = '2024-05-06 01:00:00'").collect()[0].report
    assert report == "window_end=2024-05-06 01:00:00\nrank=1 item_id=15 views=2\nrank=2 item_id=20 views=2"


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(0,), (149,), (9223372036854775807,)], "u long")
    got = [r.h for r in df.select(bitmap_offset("u").alias("h")).collect()]
    assert got == [48, 185558, 206843804]
    small = [r.h for r in df.select(bitmap_offset("u", bits=6).alias("h")).collect()]
    assert all(0 <= h < 64 for h in small)


def test_access_lines(spark, tmp_path):
    lines = [
        ("10.0.0.1 - - 06/05/2024:00:00:05 +0000 GET /p/1",),
        ("10.0.0.1 - bob 06/05/2024:00:00:06 +0800 POST /p/2?q=é extra\r",),
        ("",),
        ("10.0.0.1 - - 31/02/2024:25:61:00 +0000 GET /p/3",),
        ("10.0.0.1 - - 06/05/2024:00:00:07 +0000 GET",),
    ]
    d = write_tables(tmp_path, access_log=lines)
    got = _rows(feeds.parse_access_log(spark, d), "user_name", "method", "url")
    assert got == [("-", "GET", "/p/1"), ("bob", "POST", "/p/2?q=é")]


def test_user_action_messages(spark, tmp_path):
    # made-up topic messages covering each decoding rule
    base = '"itemId":2,"categoryId":3,"behavior":"{b}","timestamp":1714953600000'
    msgs = [
        (0, 0, '{"userId":1,' + base.format(b="buy") + "}"),
        (0, 0, '{"userId":1,' + base.format(b="buy") + "}"),
        (0, 1, '{"userId":"7",' + base.format(b="rebuy") + ',"note":"x"}'),
        (0, 2, '{"userId":1.5,' + base.format(b="buy") + "}"),
        (0, 3, '{"userid":1,' + base.format(b="buy") + "}"),
        (0, 4, '{"userId":1,"itemId":2,"categoryId":null,"behavior":"Buy","timestamp":1714953600000}'),
        (0, 6, '{"userId":1,"categoryId":3,"behavior":"buy","timestamp":1714953600000}'),
        (0, 5, '{"userId":1,"itemId":2,"behavior":"buy_intent","timestamp":1714953600000}'),
        (1, 0, '{"userId":1,"itemId":2,"categoryId":3,"behavior":"bu'),
        (1, 1, "not json"),
        (1, 2, '{"userId":1,"itemId":2,"behavior":7,"timestamp":1714953600000}'),
    ]
    rows = [("user_actions", p, o, at(0), v) for p, o, v in msgs]
    d = write_tables(tmp_path, action_messages=rows)
    good = feeds.decode_user_actions(spark, d)
    assert _rows(good, "kafka_partition", "kafka_offset", "user_id", "behavior") == [(0, 0, 1, "buy"), (0, 1, 7, "rebuy"), (0, 4, 1, "Buy"), (0, 5, 1, "buy_intent")]
    bad = _rows(feeds.quarantined_user_actions(spark, d), "kafka_partition", "kafka_offset")
    assert bad == [(0, 2), (0, 3), (0, 6), (1, 0), (1, 1), (1, 2)]


def test_export_round_trip(spark, tmp_path):
    rows = [(1, 2, 3, 'b"q', at(1)), (1, 2, None, "pv", at(2)), (5, 6, 7, None, at(3))]
    d = write_tables(tmp_path, behavior_log=rows)
    values = [r.value for r in feeds.export_actions_json(spark, d).collect()]
    assert values[0] == '{"userId":1,"itemId":2,"categoryId":3,"behavior":"b\\"q","timestamp":1714953601000}'
    assert values[2].endswith('"behavior":null,"timestamp":1714953603000}')
    msgs = [("user_actions", 0, i, at(0), v) for i, v in enumerate(values)]
    d2 = write_tables(tmp_path / "topic", action_messages=msgs) if (tmp_path / "topic").mkdir() is None else None
    decoded = _rows(feeds.decode_user_actions(spark, d2), "user_id", "item_id", "category_id", "behavior")
    assert decoded == [(1, 2, None, "pv"), (1, 2, 3, 'b"q')]
    lines = sorted(r.line for r in feeds.export_behavior_csv(spark, d).collect())
    assert lines == ["1,2,,pv,1714953602", '1,2,3,b"q,1714953601', "5,6,7,,1714953603"]


def test_empty_input(spark, tmp_path):
    d = write_tables(tmp_path, behavior_log=[], login_log=[], order_log=[], receipt_log=[], ad_clicks=[])
    assert leaderboards.hot_items_viewed(spark, d).count() == 0
    assert logins.login_fail_bursts(spark, d).count() == 0
    assert orders.reconcile_transactions(spark, d).count() == 0
    assert ads.ad_clicks_by_province(spark, d).count() == 0
    assert isinstance(pd.Timestamp(0), pd.Timestamp)


def test_blacklist_side_output_of_the_stream_drops_late_clicks(spark, tmp_path):
    # Made-up clicks: 101 in time order, then one click from before them that
    # arrives last and is late for an ordered stream.
    rows = [(1, 9, "north", "alpha", at(1000 + t)) for t in range(101)] + [(1, 9, "north", "alpha", at(990))]
    d = write_tables(tmp_path, ad_clicks=rows)
    batch = ads.ad_blacklist(spark, d).collect()
    stream = streams.ad_blacklist_stream(spark, d).collect()
    assert [(r.click_count, secs(r.blocked_ts)) for r in batch] == [(102, 1099)]
    assert [(r.click_count, secs(r.blocked_ts)) for r in stream] == [(101, 1100)]


def test_bursts_fold_across_batches(spark, tmp_path):
    # Made-up logins: one user failing in long stretches, with successes and
    # gaps, folded with Arrow batches of two rows so bursts cross batches.
    times, kinds = [], []
    t = 0.0
    for i in range(120):
        t += [0.5, 0.7, 2.5, 0.1, 1.9][i % 5]
        times.append(t)
        kinds.append("success" if i % 17 == 16 else "fail")
    rows = [(7, "10.0.0.1", k, at(s)) for s, k in zip(times, kinds)]
    d = write_tables(tmp_path, login_log=rows)

    def brute(interrupted):
        out, i = [], 0
        ev = [(s, k == "fail") for s, k in zip(times, kinds)]
        while i < len(ev):
            if not ev[i][1]:
                i += 1
                continue
            t0, n, last, j, cancelled = ev[i][0], 0, None, i, False
            while j < len(ev) and ev[j][0] <= t0 + 2:
                if ev[j][1]:
                    n, last = n + 1, ev[j][0]
                elif interrupted:
                    cancelled = True
                    break
                j += 1
            if n >= 2 and not cancelled:
                out.append((round(t0, 3), round(last, 3), n))
            i = j if not cancelled else j + 1
        return out

    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = [(round(secs(r.first_fail_ts), 3), round(secs(r.last_fail_ts), 3), r.fail_count) for r in logins.login_fail_bursts(spark, d).collect()]
        heads = [round(secs(r.ts), 3) for r in logins.login_fail_burst_heads(spark, d).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert sorted(got) == brute(True)
    only_fails = [(s, k) for s, k in zip(times, kinds) if k == "fail"]
    times, kinds = [s for s, _ in only_fails], [k for _, k in only_fails]
    assert sorted(heads) == [b[0] for b in brute(False)]


def test_pane_counts_across_days(spark):
    # Made-up clicks spread over three days, with quiet stretches longer than a window.
    rows = [(k % 3 if k % 7 else None, at(k * 4111 % (3 * 86400)).to_pydatetime()) for k in range(400)]
    df = spark.createDataFrame(rows, "province long, ts timestamp")
    for keys in ([], ["province"]):
        fast = sliding_counts(df, "ts", 3600, 600, keys, "n", panes=True)
        direct = sliding_counts(df, "ts", 3600, 600, keys, "n", panes=False)
        assert fast.count() == direct.count() > 0
        assert fast.exceptAll(direct).count() == 0 and direct.exceptAll(fast).count() == 0


@pytest.mark.parametrize(("size", "slide"), [(3600, 300), (2100, 700), (172800, 86400), (60, 60)])
def test_window_counts_of_few_slides_match_a_count_by_hand(spark, size, slide):
    # Made-up views around two midnights, some at the same time.
    rows = [(k % 3 if k % 7 else None, at(86000 + k * k * 37 % 90000).to_pydatetime()) for k in range(300)]
    epoch, expected = int(at(0).timestamp()), Counter()
    for item, ts in rows:
        second = int(secs(ts))
        for start in range(second - (epoch + second) % slide - size + slide, second + 1, slide):
            expected[start, start + size, item] += 1
    counted = sliding_counts(spark.createDataFrame(rows, "item_id long, ts timestamp"), "ts", size, slide, ["item_id"], "n")
    got = counted.collect()
    assert len(got) == len(expected) and {(secs(r.window_start), secs(r.window_end), r.item_id): r.n for r in got} == expected


def test_windows_are_not_held_in_memory_once_counted(spark, capsys):
    views = spark.createDataFrame([(1, at(0).to_pydatetime())], "item_id long, ts timestamp")
    sliding_counts(views, "ts", 3600, 300, ["item_id"], "n").explain()
    plan = capsys.readouterr().out
    # The upper part of the plan, from the windows on, only passes rows on.
    spread = plan[: plan.index("Generate")]
    assert "Aggregate" not in spread and "Exchange" not in spread and "Sort" not in spread


def test_a_task_passes_on_only_the_best_of_each_window(spark, monkeypatch):
    # Made-up counts with many ties and some items without an id, read in one task and compared a few at a time.
    monkeypatch.setattr(ranking, "ROWS_AT_ONCE", 100)
    rows = [(at(300 * (k % 7)).to_pydatetime(), k // 7 if k % 11 else None, k * k % 13) for k in range(7000)]
    counts = spark.createDataFrame(rows, "window_start timestamp, item_id long, n long").coalesce(1)
    best = ranking.best_of_tasks(counts, "item_id", "n", 3)
    assert best.count() == 7 * 3
    ranked, direct = ranking.top_n_per_sliding_window(counts, "item_id", "n", 3), ranking.top_n_per_window(counts, "item_id", "n", 3)
    assert sorted(map(str, ranked.collect())) == sorted(map(str, direct.collect()))


def test_leaderboards_sort_only_the_best_of_each_task(spark, tmp_path, capsys):
    leaderboards.hot_items_viewed(spark, write_tables(tmp_path, behavior_log=[(1, 1, 1, "pv", at(0))])).explain()
    plan = capsys.readouterr().out
    # The upper part of the plan, from the windows on.
    above = plan[: plan.index("Generate")]
    assert "MapInArrow" in above and "Sort" not in above[above.index("MapInArrow") :]


def test_null_user_across_scan_buckets(spark, tmp_path):
    # Made-up logins of a user with no id: two fails on either side of an hour boundary, where the
    # per-key scans hand over from one time bucket to the next.
    rows = [(None, "10.0.0.9", "fail", at(3599)), (None, "10.0.0.9", "fail", at(3600.5)), (5, "10.0.0.5", "fail", at(3599.5))]
    d = write_tables(tmp_path, login_log=rows)
    pairs = [(r.user_id, secs(r.first_fail_ts), secs(r.last_fail_ts)) for r in logins.consecutive_login_fails(spark, d).collect()]
    assert pairs == [(None, 3599, 3600.5)]
    bursts = [(r.user_id, r.fail_count) for r in logins.login_fail_bursts(spark, d).collect()]
    assert bursts == [(None, 2)]
