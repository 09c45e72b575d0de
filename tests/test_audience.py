"""Active visitors, items bought together, purchases credited to ads and repaired leaderboards."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from clickflow.operators.baskets import also_bought_items
from clickflow.operators.sketches import hourly_visitors, replace_hours
from clickflow.plans import audience, corrections, feeds, leaderboards
from clickflow.sinks.versions import publish, read_published
from tests.oracle import assert_same, duck
from tests.tables import at, write_tables

DAY_S = 86400


def _companions(purchases: list[tuple[int, int]], n: int) -> set[tuple[int, int, int, int]]:
    baskets, shared = defaultdict(set), defaultdict(Counter)
    for user, item in purchases:
        baskets[user].add(item)
    for items in baskets.values():
        for item in items:
            shared[item].update(items - {item})
    return {(item, rank, other, count) for item, found in shared.items() for rank, (other, count) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:n], 1)}


@pytest.mark.parametrize("direct", [0, 3, 8, 100])
def test_items_bought_together_whatever_the_size_of_baskets(spark, direct):
    pick = random.Random(direct)
    purchases = [(user, pick.randrange(25)) for user in range(12) for _ in range(pick.choice([1, 2, 5, 12]))]
    # A reseller who bought everything, and a second one with items that nobody else has.
    purchases += [(100, item) for item in range(60)] + [(101, item) for item in range(50, 90)] + [(200, 500)]
    frame = spark.createDataFrame(purchases + purchases[:20], "user_id long, item_id long")
    rows = also_bought_items(frame, 3, direct).select("item_id", "rank", "also_item_id", "shared_buyers").collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == _companions(purchases, 3)


def test_estimates_are_near_the_exact_numbers(spark, sf_mid, tmp_path):
    want = {r[0]: r[1:] for r in duck(sf_mid).execute(audience.ACTIVE_VISITORS_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in audience.active_visitors(spark, sf_mid, str(tmp_path / "hours")).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for day, numbers in want.items():
        assert got[day] == pytest.approx(numbers, rel=0.05)


def test_periods_reach_over_days_without_views(spark, tmp_path):
    views = [(1, 1, 1, "pv", at(0)), (1, 1, 1, " pv", at(3600)), (2, 1, 1, "pv", at(6 * DAY_S)), (3, 1, 1, "PV", at(7 * DAY_S)), (3, 1, 1, "pv", at(29 * DAY_S)), (3, 1, 1, "pv", at(30 * DAY_S))]
    folder = write_tables(tmp_path, behavior_log=views)
    days = sorted(audience.active_visitors(spark, folder, str(tmp_path / "hours")).collect())
    assert [[round(n) for n in r[1:]] for r in days] == [[1, 1, 1], [1, 2, 2], [1, 1, 3], [1, 1, 2]]


def test_an_hour_is_replaced_and_not_added_to(spark, tmp_path):
    path = str(tmp_path / "hours")
    views = spark.createDataFrame([(user, at(s).to_pydatetime()) for user, s in ((1, 0), (2, 10), (3, 3600))], "user_id long, ts timestamp")
    publish(hourly_visitors(views), path)
    replace_hours(views.where("user_id = 1"), path)
    replace_hours(views.where("user_id = 1"), path)
    sizes = read_published(spark, path).selectExpr("hour", "hll_sketch_estimate(visitors) AS n").orderBy("hour").collect()
    assert [r.n for r in sizes] == [1, 1]


def test_purchases_go_to_the_last_click_before(spark, tmp_path):
    clicks = [(1, 7, "p", "c", at(0)), (1, 9, "p", "c", at(5)), (1, 8, "p", "c", at(5)), (2, 7, "p", "c", at(50)), (2, 7, "p", "c", at(50))]
    log = [(1, 1, 1, "buy", at(4)), (1, 1, 1, "rebuy", at(5)), (1, 1, 1, "buy", at(5 + 3 * DAY_S)), (2, 1, 1, "buy", at(49)), (3, 1, 1, "buy", at(60)), (1, 1, 1, "Buy", at(9))]
    folder = write_tables(tmp_path, ad_clicks=clicks, behavior_log=log)
    got = {tuple(r) for r in audience.ad_purchase_attribution(spark, folder).collect()}
    assert got == {(7, 3, 2, 1, 1), (8, 1, 1, 2, 1), (9, 1, 1, 0, 0), (None, 0, 0, 2, 2)}


@pytest.mark.parametrize("job,sql", [(audience.ad_purchase_attribution, audience.AD_PURCHASE_ATTRIBUTION_SQL), (audience.also_bought, audience.ALSO_BOUGHT_SQL)])
def test_dirty_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_corrections_turn_the_continuous_boards_into_the_full_ones(spark, odd_dir, tmp_path):
    for _ in range(2):
        changes = corrections.leaderboard_corrections(spark, odd_dir, str(tmp_path))
        assert_same(changes.where("board = 'viewed'"), corrections.VIEWED_CORRECTIONS_SQL, odd_dir)
        assert changes.where("new_count < old_count").isEmpty()
        for board, full in (("viewed", leaderboards.hot_items_viewed), ("bought", feeds.hot_items_bought)):
            got, want = read_published(spark, f"{tmp_path}/{board}/corrected"), full(spark, odd_dir)
            got = got.select(*want.columns)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
