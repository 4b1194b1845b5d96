"""Loads into one named store build on each other and take up new feed records."""

from pyspark.sql import functions as F

from ludex.operators import ingest
from ludex.plans import loads
from ludex.sources import store
from tests.feed_rows import add_feed_records

def test_loads_keep_each_others_rows(spark, small, folder):
    root, out = str(folder), str(folder / "store")
    steps = (loads.ingest_game_intake, loads.register_games, loads.merge_game_patches, loads.ingest_listing_intake)
    for half in (0, 1):
        if half:
            add_feed_records(spark, small, folder, half)
        for step in steps:
            step(spark, root, out)
    versions = store.published_versions(spark, out)
    assert len(versions) == 2 * len(steps)
    for step in steps:
        step(spark, root, out)
    assert store.published_versions(spark, out) == versions

    db = loads.published_catalog(spark, out)
    taken = store.read_current(spark, out, "game_intake_status").where(F.col("status") == ingest.ACCEPTED).count()
    registered = store.read_current(spark, out, "registration_status").where(F.col("status") == ingest.SUCCESS).count()
    assert taken and registered
    before = spark.read.parquet(f"{small}/game.parquet").count()
    assert db.game.count() == db.game.select("game_id").distinct().count() == before + taken + registered
    assert db.listing.count() == db.listing.select("listing_id").distinct().count()
    for feed, status, key in (
        ("registration_request", "registration_status", "request_id"),
        ("listing_intake", "listing_intake_status", "record_id"),
    ):
        answers = store.read_current(spark, out, status)
        assert answers.count() == spark.read.parquet(f"{small}/{feed}.parquet").select(key).distinct().count()


def test_patches_in_two_runs_equal_one_run(spark, small, folder):
    out = str(folder / "store")
    loads.merge_game_patches(spark, str(folder), out)
    add_feed_records(spark, small, folder, 1)
    twice = loads.merge_game_patches(spark, str(folder), out)
    once = loads.merge_game_patches(spark, small)
    assert twice.exceptAll(once).count() == once.exceptAll(twice).count() == 0


def test_reports_follow_the_tables(spark, small, folder):
    root, reports = str(folder), str(folder / "reports")

    def tiers(**source):
        rows = loads.refresh_reports(spark, root, reports, **source).collect()
        return {r.report_name: r.row_count for r in rows}["classify_tier"]

    before = tiers()
    more = spark.read.parquet(f"{small}/game.parquet").withColumn("game_id", F.col("game_id") + 1_000_000)
    more.write.mode("append").parquet(str(folder / "game.parquet"))
    assert tiers() == 2 * before
    loads.register_games(spark, root, str(folder / "store"))
    assert tiers(catalogue=str(folder / "store")) > 2 * before
