"""Streams over a staged feed folder agree with the batch jobs, across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from ludex.operators import ingest, monitoring
from ludex.sources.catalog import scan_feed
from ludex.streaming import feeds


def stage_halves(spark, df, time_col, key, folder):
    """Write the feed as two arrival-ordered halves; returns a writer per half."""
    cut = df.select(F.percentile_approx(F.unix_micros(time_col), 0.5, 10000)).first()[0]
    first = df.where(F.unix_micros(time_col) <= cut)
    second = df.where(F.unix_micros(time_col) > cut)
    return [lambda part=part: part.orderBy(time_col, key).coalesce(1).write.mode("append").parquet(folder)
            for part in (first, second)]


def run_twice(spark, df, time_col, key, run):
    base = tempfile.mkdtemp(prefix="ludex-stream-")
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    result = None
    for write in stage_halves(spark, df, time_col, key, feed_dir):
        write()
        result = run(feed_dir, out)
    return result


def test_monitor_equals_batch_summary(spark, small):
    feed = scan_feed(spark, small, "game_intake")
    streamed = run_twice(spark, feed, "received_at", "record_id", lambda d, o: feeds.monitor_intake(spark, d, o))
    assert sorted(streamed.collect()) == sorted(monitoring.intake_batch_summary(feed).collect())


def test_game_stream_equals_batch_loads(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    base = tempfile.mkdtemp(prefix="ludex-stream-")
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    for write in stage_halves(spark, feed, "received_at", "record_id", feed_dir):
        write()
        streamed = feeds.apply_game_intake(spark, db_small, feed_dir, out)
    got = {r.record_id: (r.status, r.violations) for r in streamed.collect()}
    assert len(got) == streamed.count()
    batch_new = {r.record_id: (r.status, r.violations) for r in ingest.ingest_game_intake(db_small, feed).status.collect()}
    batch_patch = {r.record_id: (r.status, r.violations) for r in ingest.merge_game_patches(db_small, feed).status.collect()}
    assert got == {**batch_new, **batch_patch}
    merged = ingest.merge_game_patches(db_small, feed).games
    table = feeds.current_games(spark, db_small, out)
    stored_ids = db_small.game.select("game_id")
    assert table.join(stored_ids, "game_id", "left_semi").exceptAll(merged).count() == 0
    new = table.join(stored_ids, "game_id", "left_anti")
    top = db_small.game.agg(F.max("game_id")).first()[0]
    assert new.count() == sum(1 for s, _ in batch_new.values() if s == "ACCEPTED")
    assert new.where(F.col("game_id") <= top).count() == 0
    assert new.select("game_id").distinct().count() == new.count()


def test_registration_stream_equals_batch(spark, db_small, small):
    requests = scan_feed(spark, small, "registration_request")
    streamed = run_twice(spark, requests, "requested_at", "request_id",
                         lambda d, o: feeds.serve_registrations(spark, db_small, d, o))
    batch = ingest.register_games(db_small, requests).status
    assert {(r.request_id, r.status, tuple(r.reasons)) for r in streamed.collect()} == {
        (r.request_id, r.status, tuple(r.reasons)) for r in batch.collect()
    }


def test_listing_stream_keeps_latest_valid_record(spark, db_small, small):
    feed = scan_feed(spark, small, "listing_intake")
    streamed = run_twice(spark, feed, "received_at", "record_id",
                         lambda d, o: feeds.sync_listing_prices(spark, db_small, d, o))
    valid = feeds.valid_listing_updates(feed, db_small)
    latest = valid.groupBy("game_id", "platform_id").agg(
        F.max_by(F.struct(F.col("price").alias("p"), F.col("changed_at").alias("c")),
                 F.struct("changed_at", "record_id")).alias("w")
    ).select("game_id", "platform_id", "w.p", "w.c")
    got = {(r.game_id, r.platform_id): (r.price_usd, r.last_changed_at) for r in streamed.collect()}
    for r in latest.collect():
        assert got[(r.game_id, r.platform_id)] == (r.p, r.c)
    stored = {(r.game_id, r.platform_id) for r in db_small.listing.collect()}
    assert stored <= set(got)
    assert len(got) == streamed.count()


def test_registration_stream_publishes_whole_tables(spark, db_small, small):
    from ludex.sources import store

    requests = scan_feed(spark, small, "registration_request")
    base = tempfile.mkdtemp(prefix="ludex-stream-")
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    for write in stage_halves(spark, requests, "requested_at", "request_id", feed_dir):
        write()
        status = feeds.serve_registrations(spark, db_small, feed_dir, out)
    ok = status.where("status = 'SUCCESS'").count()
    tables = os.path.join(out, "tables")
    assert store.read_current(spark, tables, "game").count() == db_small.game.count() + ok
    assert store.read_current(spark, tables, "game_genre").count() == db_small.game_genre.count() + ok
    assert store.read_current(spark, tables, "listing").count() == db_small.listing.count() + ok
    assert len(store.published_versions(spark, tables)) == 2


def test_registrations_in_any_file_order_are_answered_once(spark, db_small, small):
    requests = scan_feed(spark, small, "registration_request")
    base = tempfile.mkdtemp(prefix="ludex-stream-")
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    # The latest requests come first, and every request comes again after the restart.
    for part in (requests.orderBy(F.desc("requested_at")).limit(20), requests.repartition(2)):
        part.write.mode("append").parquet(feed_dir)
        status = feeds.serve_registrations(spark, db_small, feed_dir, out)
    answered = [r.request_id for r in status.collect()]
    assert sorted(answered) == sorted(r.request_id for r in requests.select("request_id").distinct().collect())


def test_game_records_in_any_file_order_are_applied_once(spark, db_small, small):
    feed = scan_feed(spark, small, "game_intake")
    base = tempfile.mkdtemp(prefix="ludex-stream-")
    feed_dir, out = os.path.join(base, "feed"), os.path.join(base, "out")
    for part in (feed.orderBy(F.desc("received_at")).limit(20), feed):
        part.coalesce(1).write.mode("append").parquet(feed_dir)
        status = feeds.apply_game_intake(spark, db_small, feed_dir, out)
    answered = [r.record_id for r in status.collect()]
    assert sorted(answered) == sorted(r.record_id for r in feed.select("record_id").distinct().collect())
