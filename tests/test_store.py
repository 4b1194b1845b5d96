"""Versioned table sets: appends write only the delta, publishing switches readers at once."""

import os
import tempfile

from pyspark.sql import functions as F

from ludex.plans import loads
from ludex.sources import store


def test_append_writes_only_new_rows_and_switches_once(spark):
    root = tempfile.mkdtemp(prefix="ludex-store-")
    base = spark.range(0, 10).withColumnRenamed("id", "k")
    store.commit_version(spark, root, "v1", {"t": base}, {})
    assert store.read_current(spark, root, "t").count() == 10
    first = store.manifest(spark, root, "v1")
    store.commit_version(spark, root, "v2", {}, first, {"t": spark.range(10, 13).withColumnRenamed("id", "k")})
    assert store.manifest(spark, root, "v2")["t"][0] == first["t"][0]
    assert len(store.manifest(spark, root, "v2")["t"]) == 2
    assert store.read_current(spark, root, "t").agg(F.count("k"), F.max("k")).first() == (13, 12)
    assert store.published_versions(spark, root) == ["v1", "v2"]


def test_unpublished_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="ludex-store-")
    store.commit_version(spark, root, "v1", {"t": spark.range(3)}, {})
    store.write_version(root, "v2", {"t": spark.range(100)})
    assert store.current_version(spark, root) == "v1"
    assert store.read_current(spark, root, "t").count() == 3


def test_load_rerun_adds_nothing_twice(spark, small):
    out = tempfile.mkdtemp(prefix="ludex-store-")
    first = loads.register_games(spark, small, out=out).collect()
    again = loads.register_games(spark, small, out=out).collect()
    assert sorted(first) == sorted(again)
    assert len(store.published_versions(spark, out)) == 1
    game = store.read_current(spark, out, "game")
    ok = sum(1 for r in first if r.status == "SUCCESS")
    assert game.count() == spark.read.parquet(os.path.join(small, "game.parquet")).count() + ok
    assert game.select("game_id").distinct().count() == game.count()
