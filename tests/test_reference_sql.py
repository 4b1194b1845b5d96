"""Spark results equal independent DuckDB statements of the same queries."""

import os

import duckdb
import pytest

from ludex import jobs
from ludex.operators import reference_sql as R

CASES = {
    "game_summary": (jobs.game_summary, R.GAME_SUMMARY),
    "genre_performance": (jobs.genre_performance, R.GENRE_PERFORMANCE),
    "publisher_impact": (jobs.publisher_impact, R.PUBLISHER_IMPACT),
    "engine_performance": (jobs.engine_performance, R.ENGINE_PERFORMANCE),
    "dlc_monetization": (jobs.dlc_monetization, R.DLC_MONETIZATION),
    "platform_pricing": (jobs.platform_pricing, R.PLATFORM_PRICING),
    "game_roi": (jobs.game_roi, R.GAME_ROI),
    "classify_tier": (jobs.classify_tier, R.CLASSIFY_TIER),
    "released_between": (jobs.released_between, R.RELEASED_BETWEEN),
    "top_rated": (jobs.top_rated, R.TOP_RATED),
    "release_calendar": (jobs.release_calendar, R.RELEASE_CALENDAR),
    "monetization_performance": (jobs.monetization_performance, R.MONETIZATION_PERFORMANCE),
    "subscription_day1_effect": (jobs.subscription_day1_effect, R.SUBSCRIPTION_DAY1_EFFECT),
    "dlc_heavy_games": (jobs.dlc_heavy_games, R.DLC_HEAVY_GAMES),
    "duplicate_titles": (jobs.duplicate_titles, R.DUPLICATE_TITLES),
    "namesake_studios": (jobs.namesake_studios, R.NAMESAKE_STUDIOS),
    "roi_by_publisher_tier": (jobs.roi_by_publisher_tier, R.ROI_BY_PUBLISHER_TIER),
    "intake_batch_summary": (jobs.intake_batch_summary, R.INTAKE_BATCH_SUMMARY),
    "dlc_attach_rate_by_genre": (jobs.dlc_attach_rate_by_genre, R.DLC_ATTACH_RATE_BY_GENRE),
    "engine_adoption_by_year": (jobs.engine_adoption_by_year, R.ENGINE_ADOPTION_BY_YEAR),
    "publisher_tier_market_share": (jobs.publisher_tier_market_share, R.PUBLISHER_TIER_MARKET_SHARE),
    "dlc_release_lag": (jobs.dlc_release_lag, R.DLC_RELEASE_LAG),
    "developer_portfolio": (jobs.developer_portfolio, R.DEVELOPER_PORTFOLIO),
    "platform_catalog_stats": (jobs.platform_catalog_stats, R.PLATFORM_CATALOG_STATS),
    "funding_performance": (jobs.funding_performance, R.FUNDING_PERFORMANCE),
    "roi_by_genre": (jobs.roi_by_genre, R.ROI_BY_GENRE),
    "tier_mix_by_genre": (jobs.tier_mix_by_genre, R.TIER_MIX_BY_GENRE),
    "top_games_per_genre": (jobs.top_games_per_genre, R.TOP_GAMES_PER_GENRE),
    "propagate_subscription": (jobs.propagate_subscription, R.PROPAGATE_SUBSCRIPTION),
    "game_lifecycle": (jobs.game_lifecycle, R.GAME_LIFECYCLE),
    "check_score_range": (jobs.check_score_range, R.CHECK_SCORE_RANGE),
}


def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def rows(values):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in values), key=repr)


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert rows(got) == rows(expected)


def test_top_rated_order(spark, small):
    got = jobs.top_rated(spark, small).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    keys = [(-r.metacritic_score, r.game_id) for r in got]
    assert keys == sorted(keys)
