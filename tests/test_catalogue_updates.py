"""Runs that take several steps: updating from all feeds at once, and reloading rejected games."""

import pytest
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators import ingest
from ludex.operators.quality import validate_game_records
from ludex.plans import loads
from ludex.sources import store
from tests.feed_rows import add_feed_records


def test_steps_of_an_update_equal_single_loads(spark, small, tmp_path):
    for load in (loads.register_games, loads.ingest_game_intake, loads.merge_game_patches, loads.ingest_listing_intake):
        load(spark, small, str(tmp_path / "one"))
    loads.update_catalog(spark, small, str(tmp_path / "all"))
    single, together = (loads.published_catalog(spark, str(tmp_path / name)) for name in ("one", "all"))
    for table in S.CATALOG_TABLES:
        assert single.table(table).exceptAll(together.table(table)).isEmpty()
        assert together.table(table).exceptAll(single.table(table)).isEmpty()


def test_rejected_games_are_rescued_once(spark, small, folder):
    root, out = str(folder), str(folder / "store")
    found = {r["record_id"]: r for r in loads.reload_rejected_games(spark, root, out).collect()}
    first = {r["record_id"]: r for r in store.read_current(spark, out, "game_intake_status").where("status = 'REJECTED'").collect()}
    assert found.keys() == first.keys() and len(found) > 5
    games = {r["game_id"]: r for r in loads.published_catalog(spark, out).game.collect()}
    raw = {r["record_id"]: r for r in spark.read.parquet(f"{small}/game_intake.parquet").collect()}
    required = {"title", "developer_id", "publisher_id"}
    rescued = sorted((raw[k]["changed_at"], k) for k, r in found.items() if r["status"] == "ACCEPTED")
    ids = [found[k]["game_id"] for _, k in rescued]
    assert rescued and ids == list(range(ids[0], ids[0] + len(ids))) and max(games) == ids[-1]
    for k, r in found.items():
        assert r["cleared"] == sorted(r["cleared"]) and not required & {*r["cleared"]}
        assert all(raw[k][c] is not None for c in r["cleared"])
        if r["status"] == "ACCEPTED":
            assert r["cleared"] and all(games[r["game_id"]][c] is None for c in r["cleared"])
        else:
            assert {*r["violations"]} <= {S.RULE_REQUIRED, S.RULE_TOO_LONG, S.RULE_UNKNOWN_REFERENCE}
    left = store.read_current(spark, out, "game_reload_quarantine")
    assert {*raw[next(iter(raw))].asDict()} <= {*left.columns} and left.count() == len(found) - len(rescued)

    versions = store.published_versions(spark, out)
    assert loads.reload_rejected_games(spark, root, out).count() == len(found)
    assert store.published_versions(spark, out) == versions
    add_feed_records(spark, small, folder, 1)
    assert loads.reload_rejected_games(spark, root, out).count() > len(found)
    db = loads.published_catalog(spark, out)
    assert db.game.count() == db.game.select("game_id").distinct().count()


def test_only_failing_values_are_cleared(spark, db_small, small):
    feed = spark.read.parquet(f"{small}/game_intake.parquet")
    rejected = ingest.ingest_game_intake(db_small, feed).quarantine
    result = ingest.reload_rejected_games(db_small, rejected)
    cleared = rejected.drop("violations").join(result.status.select("record_id", "cleared"), "record_id")
    for column in sorted({c for r in result.status.collect() for c in r["cleared"]}):
        # A record that is given back one cleared value fails for it.
        one = cleared.where(F.array_contains("cleared", column)).withColumns(
            {c: F.when((F.lit(c) == column) | ~F.array_contains("cleared", c), F.col(c)) for c in S.GAME_FEED_COLUMNS}
        )
        checked = validate_game_records(one.drop("cleared"), db_small, defaults=True)
        assert checked.where(F.size("violations") == 0).isEmpty(), column
