"""Queries without reference SQL: brute force, round trips and held-out accuracy."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from ludex import jobs
from ludex.functions.names import fold_text
from ludex.operators import analyses, approx, hierarchy, ingest, lookups, monitoring
from ludex.plans import loads
from ludex.sources.catalog import scan_feed
from tests.test_analyses import mean


def test_dlc_strategy_requests_equal_single_calls(spark, db_small):
    cases = [(1, "Action", Decimal("19.99")), (2, "action ", Decimal("9.99")), (3, "No Such Genre", Decimal("5.00")),
             (4, "Puzzle", Decimal("0.00")), (5, None, Decimal("1.00"))]
    req = spark.createDataFrame(cases, "request_id bigint, genre_name string, base_price decimal(10,3)")
    many = {(r.request_id, r.dlc_type): tuple(r)[2:] for r in analyses.dlc_strategy_requests(db_small, req).collect()}
    single = {}
    for rid, g, p in cases:
        for r in analyses.dlc_strategy(db_small, g, p).collect():
            single[(rid, r.dlc_type)] = tuple(r)[1:]
    assert many == single


def test_find_by_titles_brute_force(spark, db_small):
    games = db_small.game.select("game_id", "title").collect()
    queries = sorted({g.title.lower() for g in games} | {"no such title 0"})
    q = spark.createDataFrame([(t,) for t in queries + queries[:5]], "query_title string")
    got = {(r.query_title, r.game_id) for r in lookups.find_by_titles(db_small, q).collect()}
    expected = {(t, g.game_id) for t in queries for g in games if fold_text(t) == fold_text(g.title)}
    assert got == expected


def test_find_by_title_spaces_count(spark, db_small):
    g = db_small.game.orderBy("game_id").first()
    hits = {r.game_id for r in lookups.find_by_title(db_small, g.title.upper()).collect()}
    assert g.game_id in hits
    assert g.game_id not in {r.game_id for r in lookups.find_by_title(db_small, g.title + " ").collect()}


def test_released_between_empty_when_start_after_end(spark, small):
    assert jobs.released_between(spark, small, "2021-01-01", "2020-01-01").count() == 0


def test_top_rated_fewer_than_k(spark, db_small):
    rows = lookups.top_rated(db_small, 100, 1000).collect()
    assert len(rows) == db_small.game.where("metacritic_score >= 100").count()


def test_median_within_rank_error(spark, db_small):
    names = {r.genre_id: r.name for r in db_small.genre.collect()}
    revenue = {r.game_id: r.revenue_est_usd for r in db_small.game.collect()}
    groups = {}
    for link in db_small.game_genre.collect():
        if link.genre_id in names and link.game_id in revenue:
            groups.setdefault(fold_text(names[link.genre_id]), {})[link.game_id] = revenue[link.game_id]
    for r in approx.approx_median_revenue_by_genre(db_small).collect():
        values = sorted(v for v in groups[fold_text(r.genre)].values() if v is not None)
        assert r.games == len(values)
        if not values:
            assert r.median_revenue is None
            continue
        target = math.ceil(len(values) / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_revenue]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, len(values) // 100)


def test_rollup_means_are_exact(spark, db_small):
    h = {r.genre_id: r for r in hierarchy.genre_hierarchy(db_small).collect()}
    games = {r.game_id: r for r in db_small.game.collect()}
    members = {}
    for link in db_small.game_genre.where("is_primary").collect():
        node = h.get(link.genre_id)
        if node is not None and not node.cyclic and link.game_id in games:
            for a in node.path_ids:
                members.setdefault(a, set()).add(link.game_id)
    for r in hierarchy.genre_rollup_performance(db_small).collect():
        ids = members[r.genre_id]
        assert r.avg_revenue == mean([games[i].revenue_est_usd for i in ids], 4)
        assert r.avg_score == mean([games[i].metacritic_score for i in ids], 4)


def test_price_history_brute_force(spark, db_small, small):
    feed = scan_feed(spark, small, "listing_intake")
    got = {(r.game_id, r.platform_id): tuple(r)[2:] for r in ingest.listing_price_history(db_small, feed).collect()}
    games = {r.game_id for r in db_small.game.collect()}
    platforms = {r.platform_id for r in db_small.platform.collect()}
    from tests.test_feed_brute_force import to_decimal

    records = {}
    for r in feed.collect():
        price, problem = to_decimal(r.price_usd, 6)
        if r.game_id in games and r.platform_id in platforms and price is not None and price >= 0:
            records.setdefault((r.game_id, r.platform_id), {})[r.record_id] = (r.changed_at, r.record_id, price)
    expected = {}
    for pair, recs in records.items():
        ordered = sorted(recs.values())
        prices = [p for _, _, p in ordered]
        expected[pair] = (len(ordered), ordered[0][2], ordered[-1][2], min(prices), max(prices))
    assert got == expected


def test_rejection_summary_counts(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    checked = ingest.validated_new_games(feed, db_small)
    statuses = checked.select("record_id", "violations").collect()
    got = {r.rule: (r.records, r.share) for r in monitoring.rejection_summary(checked).collect()}
    expected = {}
    for s in statuses:
        for rule in s.violations:
            expected[rule] = expected.get(rule, 0) + 1
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(abs(v[1] - v[0] / len(statuses)) < 1e-12 for v in got.values())


def test_listing_intake_invariants(spark, db_small, small):
    result = ingest.ingest_listing_intake(db_small, scan_feed(spark, small, "listing_intake"))
    status = result.status.collect()
    accepted = [r for r in status if r.status == "ACCEPTED"]
    top = db_small.listing.agg(F.max("listing_id")).first()[0]
    assert sorted(r.listing_id for r in accepted) == list(range(top + 1, top + 1 + len(accepted)))
    assert all(not r.violations for r in accepted) and all(r.violations for r in status if r.status == "REJECTED")
    listings = result.listings
    assert listings.count() == listings.select("game_id", "platform_id").distinct().count()
    subs = {r.game_id for r in result.new_listings.where("subscription_included").collect()}
    flagged = {r.game_id for r in result.games.where("on_subscription_day1").collect()}
    assert subs <= flagged


def test_publish_views_and_refresh(spark, small, tmp_path):
    counts = {r.view_name: r.row_count for r in loads.publish_views(spark, small).collect()}
    for name, n in counts.items():
        assert spark.table(name).count() == n
    out = str(tmp_path / "reports")
    refreshed = {r.report_name: r.row_count for r in loads.refresh_reports(spark, small, out=out).collect()}
    assert {k: refreshed[k] for k in counts} == counts
    assert refreshed["classify_tier"] == spark.read.parquet(f"{small}/game.parquet").count()


def test_update_where_changes_only_matching_titles(spark, small, tmp_path):
    before = {r.game_id: r for r in spark.read.parquet(f"{small}/game.parquet").collect()}
    first = before[min(before)]
    after = {r.game_id: r for r in loads.update_where(spark, small).collect()}
    for gid, row in before.items():
        hit = fold_text(row.title) == fold_text(first.title)
        got = after[gid]
        if hit:
            assert (got.base_price_usd, got.metacritic_score) == (Decimal("0.00"), 88)
        else:
            assert (got.base_price_usd, got.metacritic_score) == (row.base_price_usd, row.metacritic_score)
        assert got.is_free_to_play == row.is_free_to_play
