"""Game versions and comparable games against plain-Python versions of their definitions."""

import collections
import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.functions.names import fold_text
from ludex.operators import comparables, ingest
from ludex.operators.comparables import comparable_games
from ludex.operators.history import game_history, listing_price_drift
from ludex.operators.quality import validate_game_records
from ludex.sources.catalog import scan_feed


def test_versions_follow_the_patches(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    # Some patches at one moment, and one that repeats what is stored.
    busy = feed.where("game_id = 1").withColumn("changed_at", F.date_trunc("hour", "changed_at"))
    feed = feed.where("game_id is null or game_id <> 1").union(busy)
    same = db_small.game.where("game_id = 2").first()
    repeat = feed.where("game_id is not null").limit(1).withColumns(
        {"record_id": F.lit(10**9), "game_id": F.lit(2), "fields": F.array(F.lit("title")), "title": F.lit(same.title)}
    )
    feed = feed.union(repeat)
    patches = validate_game_records(ingest.patch_records(feed), db_small).where(F.size("violations") == 0)
    moments = collections.defaultdict(list)
    for r in patches.orderBy("changed_at", "record_id").collect():
        moments[r["game_id"], r["changed_at"]].append(r)
    expected = {}
    for game in db_small.game.collect():
        now = [game[c] for c in S.GAME_FEED_COLUMNS]
        found = [(None, now)]
        for key in sorted(k for k in moments if k[0] == game["game_id"]):
            now = [*found[-1][1]]
            for r in moments[key]:
                now = [r[c] if c in r["fields"] else v for c, v in zip(S.GAME_FEED_COLUMNS, now)]
            if now != found[-1][1]:
                found.append((key[1], now))
        for k, (start, values) in enumerate(found):
            end = found[k + 1][0] if k + 1 < len(found) else None
            expected[game["game_id"], k + 1] = (start, end, *values)
    history = game_history(db_small, feed).checkpoint()
    assert {tuple(r[:2]): tuple(r[2:]) for r in history.collect()} == expected
    assert history.count() == len(expected) and max(k[1] for k in expected) > 3
    last = history.where("valid_to is null").select(*S.GAME.columns)
    merged = ingest.merge_game_patches(db_small, feed).games.select(*S.GAME.columns)
    assert last.exceptAll(merged).isEmpty() and merged.exceptAll(last).isEmpty()


def comparables_by_hand(db, count):
    names = {r["genre_id"]: fold_text(r["name"]) for r in db.genre.collect()}
    genres = collections.defaultdict(set)
    for r in db.game_genre.collect():
        if r["genre_id"] in names:
            genres[r["game_id"]].add(names[r["genre_id"]])
    games = [r for r in db.game.collect() if r["dev_budget_usd"] is not None]
    for x in games:
        near = sorted(
            (abs(x["dev_budget_usd"] - y["dev_budget_usd"]), y["game_id"], y["revenue_est_usd"])
            for y in games
            if y["game_id"] != x["game_id"] and y["revenue_est_usd"] is not None and genres[x["game_id"]] & genres[y["game_id"]]
        )
        for k, (gap, other, revenue) in enumerate(near[:count]):
            yield x["game_id"], k + 1, other, gap, revenue


@pytest.mark.parametrize("budget", ["dev_budget_usd", "dev_budget_usd div 100000000", "if(game_id % 7 = 0, dev_budget_usd, 5)"])
def test_comparables_match_all_pairs(db_small, budget, monkeypatch):
    monkeypatch.setattr(comparables, "BLOCK", 16)
    db = db_small.replace(
        game=db_small.game.withColumn("dev_budget_usd", F.expr(budget).cast("long")).withColumn(
            "revenue_est_usd", F.when(F.col("game_id") % 3 > 0, F.col("revenue_est_usd"))
        )
    )
    assert sorted(map(tuple, comparable_games(db).collect())) == sorted(comparables_by_hand(db, 10))


def test_prices_stand_until_they_are_replaced(spark, db_small, small):
    feed = scan_feed(spark, small, "listing_intake").where("record_id % 3 > 0")
    records = ingest.price_records(db_small, feed).select("game_id", "platform_id", "changed_at", "record_id", "price").collect()
    base = {r["game_id"]: r["base_price_usd"] for r in db_small.game.where("base_price_usd is not null").collect()}
    used = sorted((r["changed_at"], r["record_id"], r["game_id"], r["platform_id"], r["price"]) for r in records if r["game_id"] in base)
    last, expected = used[-1][0], {}
    for game in {r[2] for r in used}:
        own = [r for r in used if r[2] == game]
        year, month = own[0][0].year, own[0][0].month
        while (year, month) <= (last.year, last.month):
            now = {r[3]: r[4] for r in own if (r[0].year, r[0].month) <= (year, month)}
            gaps = [price - base[game] for price in now.values()]
            mean = (sum(gaps) / len(gaps)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            expected[game, datetime.date(year, month, 1)] = (len(gaps), sum(g != 0 for g in gaps), mean)
            year, month = year + month // 12, month % 12 + 1
    found = {tuple(r[:2]): tuple(r[2:]) for r in listing_price_drift(db_small, feed).collect()}
    assert found == expected
