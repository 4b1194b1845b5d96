"""Loads: ids, splits, idempotent insert rules, patches and registrations."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators import ingest
from ludex.operators.ids import sequence_ids
from ludex.sources.catalog import scan_feed
from tests.feed_rows import T0, game_record


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("record_id"),
        (F.lit(dt.datetime(2026, 1, 1)) + F.make_interval(secs=(F.col("id") % 97).cast("int"))).alias("changed_at"),
    )
    a = {r.record_id: r.n for r in sequence_ids(df, ["changed_at", "record_id"], "n", 100, partitions=3).collect()}
    b = {r.record_id: r.n for r in sequence_ids(df.repartition(11), ["changed_at", "record_id"], "n", 100, partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    order = sorted(df.collect(), key=lambda r: (r.changed_at, r.record_id))
    assert [a[r.record_id] for r in order] == list(range(101, 5101))


def test_game_intake_split_and_ids(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    result = ingest.ingest_game_intake(db_small, feed)
    status = result.status.collect()
    new_ids = {r.record_id for r in feed.where(F.col("game_id").isNull()).select("record_id").distinct().collect()}
    assert {r.record_id for r in status} == new_ids
    accepted = sorted((r for r in status if r.status == "ACCEPTED"), key=lambda r: r.game_id)
    top = db_small.game.agg(F.max("game_id")).first()[0]
    assert [r.game_id for r in accepted] == list(range(top + 1, top + 1 + len(accepted)))
    assert all(r.violations for r in status if r.status == "REJECTED")
    assert result.games.count() == db_small.game.count() + len(accepted)
    assert result.quarantine.count() == len(status) - len(accepted)


def test_free_to_play_rule_is_idempotent(spark, db_small):
    once = ingest.flag_free_to_play(db_small.game)
    twice = ingest.flag_free_to_play(once)
    assert once.exceptAll(twice).count() == 0
    assert once.where((F.col("base_price_usd") == 0) & ~F.col("is_free_to_play")).count() == 0


def test_subscription_rule_is_idempotent(spark, db_small):
    once = ingest.propagate_subscription(db_small.game, db_small.listing)
    twice = ingest.propagate_subscription(once, db_small.listing)
    assert once.exceptAll(twice).count() == 0
    subs = {r.game_id for r in db_small.listing.where("subscription_included").select("game_id").collect()}
    flagged = {r.game_id for r in once.where("on_subscription_day1").collect()}
    assert subs <= flagged


def test_patches_are_checked_once_for_all_outputs(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    assert feed.inputFiles()
    result = ingest.merge_game_patches(db_small, feed)
    # Answers come from the stored outcome of the check, not from the feed again.
    assert not result.status.inputFiles()


def test_latest_valid_patch_wins_regardless_of_arrival(spark, db_small):
    gid = db_small.game.orderBy("game_id").first().game_id
    rows = []
    later = T0 + dt.timedelta(days=3)
    # Arrives first but is the newest change.
    game_record(rows, 10, game_id=gid, fields=["title"], title="Newest", changed=later, received=later)
    game_record(rows, 11, game_id=gid, fields=["title", "award_count"], title="Older", award_count=7, changed=T0,
                received=later + dt.timedelta(days=1))
    # Invalid patch: changes nothing at all.
    game_record(rows, 12, game_id=gid, fields=["award_count", "metacritic_score"], award_count=99,
                metacritic_score=150, changed=later + dt.timedelta(days=1))
    game_record(rows, 13, game_id=gid, fields=["esrb_rating"], esrb_rating="m", changed=T0)
    game_record(rows, 14, game_id=gid, fields=["engine_id"], engine_id=None, changed=T0)
    feed = spark.createDataFrame(rows, S.GAME_INTAKE_SCHEMA)
    result = ingest.merge_game_patches(db_small, feed)
    g = result.games.where(F.col("game_id") == gid).first()
    assert (g.title, g.award_count, g.esrb_rating, g.engine_id) == ("Newest", 7, "M", None)
    status = {r.record_id: r.status for r in result.status.collect()}
    assert status == {10: "ACCEPTED", 11: "ACCEPTED", 12: "REJECTED", 13: "ACCEPTED", 14: "ACCEPTED"}
    assert result.games.count() == db_small.game.count()


def test_registration_is_all_or_nothing(spark, db_small, small):
    requests = scan_feed(spark, small, "registration_request")
    result = ingest.register_games(db_small, requests)
    status = result.status.collect()
    ok = [r for r in status if r.status == "SUCCESS"]
    assert len(status) == requests.select("request_id").distinct().count()
    assert result.games.count() - db_small.game.count() == len(ok)
    assert result.game_genre.count() - db_small.game_genre.count() == len(ok)
    assert result.listings.count() - db_small.listing.count() == len(ok)
    assert all(r.reasons and r.registered_game_id is None for r in status if r.status == "FAILED")
    new_games = result.games.join(db_small.game.select("game_id"), "game_id", "left_anti")
    zero = new_games.where(F.col("base_price_usd") == Decimal("0.00"))
    assert zero.where(~F.col("is_free_to_play")).count() == 0


def test_update_refuses_bad_score(spark, db_small):
    import pytest

    with pytest.raises(ingest.RuleViolation, match="Metacritic score must be between 0 and 100"):
        ingest.update_where(db_small.game, F.lit(True), {"metacritic_score": 101})


def test_compacted_patches_merge_like_all_patches(spark, db_small, small):
    from ludex.operators.quality import validate_game_records

    feed = scan_feed(spark, small, "game_intake")
    valid = validate_game_records(ingest.patch_records(feed), db_small).where(F.size("violations") == 0)
    rows = valid.select(*ingest.PATCH_COLUMNS)
    older, newer = rows.where(F.col("record_id") % 2 == 0), rows.where(F.col("record_id") % 2 == 1)
    whole = ingest.apply_patches(db_small.game, rows)
    folded = ingest.apply_patches(db_small.game, ingest.compact_patches(older).unionByName(newer))
    assert whole.exceptAll(folded).count() == 0 and folded.exceptAll(whole).count() == 0
    assert ingest.compact_patches(rows).count() <= rows.count()
