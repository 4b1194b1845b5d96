"""Declared rules on appended batches and on whole exports.  The rows are made up for the tests."""

import collections
import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators.constraints import append_rows, check_rows, flag_repeats, flag_unknown, restore_catalog
from ludex.operators.ingest import RuleViolation
from ludex.plans import loads
from ludex.sources import store
from ludex.sources.catalog import Catalog, read_catalog


@pytest.fixture(scope="module")
def stored(spark):
    """One row of every table, so that each reference can be right or wrong."""
    rows = {
        "developer": {"developer_id": 1, "name": "A"},
        "publisher": {"publisher_id": 1, "name": "B"},
        "game_engine": {"engine_id": 1, "name": "C"},
        "platform": {"platform_id": 1, "name": "D"},
        "genre": {"genre_id": 1, "name": "E"},
        "game": {"game_id": 1, "title": "F", "developer_id": 1, "publisher_id": 1, "on_subscription_day1": False},
        "game_genre": {"game_id": 1, "genre_id": 1},
        "listing": {"listing_id": 1, "game_id": 1, "platform_id": 1},
        "dlc": {"dlc_id": 1, "game_id": 1},
    }
    return {t: spark.createDataFrame([tuple(r.get(c) for c in S.CATALOG[t].columns)], S.CATALOG[t].schema) for t, r in rows.items()}


# For every rule: a batch that is taken in, the change that breaks it, and the reason given.
GAME = "2L as game_id, 'x' as title, 1L as developer_id, 1L as publisher_id"
BATCHES = [
    ("developer", "2L as developer_id, 'x' as name, 2155 as founded_year", "2L as developer_id, 'x' as name, 2156 as founded_year", "out_of_range:founded_year"),
    ("developer", "2L as developer_id, 'x' as name, 0 as founded_year", "2L as developer_id, 'x' as name, 1900 as founded_year", "out_of_range:founded_year"),
    ("developer", "2L as developer_id, repeat('é', 100) as name", "2L as developer_id, repeat('é', 101) as name", "too_long:name"),
    ("developer", "2L as developer_id, 'x' as name", "2L as developer_id", "required:name"),
    ("developer", "2L as developer_id, 'x' as name", "1L as developer_id, 'x' as name", "duplicate_key:developer_id"),
    ("publisher", "2L as publisher_id, 'x' as name, 'mid' as tier", "2L as publisher_id, 'x' as name, 'middle' as tier", "bad_label:tier"),
    ("game_engine", "2L as engine_id, 'x' as name, 'Aaa' as typical_scale", "2L as engine_id, 'x' as name, 'B' as typical_scale", "bad_label:typical_scale"),
    ("platform", "2L as platform_id, 'x' as name, 1999 as launch_year", "2L as platform_id, 'x' as name, 99 as launch_year", "out_of_range:launch_year"),
    ("genre", "2L as genre_id, 'x' as name, 2L as parent_genre_id", "2L as genre_id, 'x' as name, 3L as parent_genre_id", "unknown_reference:parent_genre_id"),
    ("game", GAME + ", 100 as metacritic_score", GAME + ", 101 as metacritic_score", S.MSG_SCORE_RANGE),
    ("game", GAME + ", 1L as engine_id", GAME + ", 9L as engine_id", "unknown_reference:engine_id"),
    ("game", GAME + ", '9.995' as base_price_usd", GAME + ", 'free' as base_price_usd", "bad_number:base_price_usd"),
    ("game", GAME + ", 9999.99 as base_price_usd", GAME + ", 10000.00 as base_price_usd", "out_of_range:base_price_usd"),
    ("game", GAME + ", '2024-02-29' as release_date", GAME + ", '2023-02-29' as release_date", "bad_date:release_date"),
    ("game_genre", "1L as game_id, 2L as genre_id", "1L as game_id, 1L as genre_id", "duplicate_key:game_id,genre_id"),
    ("listing", "2L as listing_id, 1L as game_id, 2L as platform_id, 0 as price_usd", "2L as listing_id, 1L as game_id, 2L as platform_id, -0.01 as price_usd", S.MSG_NEGATIVE_PRICE),
    ("listing", "2L as listing_id, 1L as game_id, 2L as platform_id", "2L as listing_id, 1L as game_id, 1L as platform_id", "duplicate_key:game_id,platform_id"),
    ("dlc", "2L as dlc_id, 1L as game_id, -1 as price_usd", "2L as dlc_id, 8L as game_id", "unknown_reference:game_id"),
]


@pytest.mark.parametrize(("table", "good", "bad", "reason"), BATCHES)
def test_each_rule_accepts_and_refuses(spark, stored, table, good, bad, reason):
    second = {
        "platform": stored["platform"].union(stored["platform"].withColumn("platform_id", F.lit(2).cast("long"))),
        "genre": stored["genre"].union(stored["genre"].withColumn("genre_id", F.lit(2).cast("long"))),
    }
    tables = stored | {name: df for name, df in second.items() if name != table}
    added = append_rows(table, tables, spark.sql(f"select {good}"))
    assert added.rows.count() == 1 and added.rows.schema.simpleString() == S.CATALOG[table].schema.simpleString()
    # A good row beside the bad one does not save the batch.
    beside = good if table == "game_genre" else good.replace("2L as", "7L as", 1)
    batch = spark.sql(f"select {beside}").unionByName(spark.sql(f"select {bad}"), allowMissingColumns=True)
    with pytest.raises(RuleViolation, match=reason):
        append_rows(table, tables, batch)


def test_inserts_have_their_effects(spark, stored):
    games = append_rows("game", stored, spark.sql(f"select {GAME}, 0 as base_price_usd, false as is_free_to_play")).rows
    assert games.first().is_free_to_play is True
    platforms = stored["platform"].union(stored["platform"].withColumn("platform_id", F.lit(2).cast("long")))
    batch = spark.sql("select 2L as listing_id, 1L as game_id, 2L as platform_id, true as subscription_included")
    added = append_rows("listing", stored | {"platform": platforms}, batch)
    assert added.games.first().on_subscription_day1 is True
    assert append_rows("listing", stored | {"platform": platforms}, batch.drop("subscription_included")).games is None
    with pytest.raises(RuleViolation, match="no column colour"):
        append_rows("genre", stored, spark.sql("select 5L as genre_id, 'x' as name, 1 as colour"))


def test_appends_into_a_store_are_not_repeated(spark, small, tmp_path):
    out = str(tmp_path / "store")
    pairs = spark.read.parquet(f"{small}/listing.parquet").where("game_id = 2").select("platform_id")
    free = spark.read.parquet(f"{small}/platform.parquet").select("platform_id").subtract(pairs).first()[0]
    batch = spark.sql(f"select 900001L as listing_id, 2L as game_id, {free}L as platform_id, true as subscription_included")
    first = loads.append_rows(spark, small, "listing", batch, out)
    loads.append_rows(spark, small, "genre", spark.sql("select 900L as genre_id, 'New' as name"), out)
    assert loads.append_rows(spark, small, "listing", batch, out).count() == first.count()
    assert len(store.published_versions(spark, out)) == 2
    assert loads.published_catalog(spark, out).game.where("game_id = 2").first().on_subscription_day1 is True
    created = loads.append_rows(spark, None, "developer", spark.sql("select 1L as developer_id, 'x' as name"), str(tmp_path / "new"))
    assert created.first().is_independent is True


def restored_by_hand(tables):
    """What a restore takes in, row by row: {table: {key: row}} and the number rejected."""
    kept, counts = {}, {}
    for table, spec in S.CATALOG.items():
        good = []
        for row in tables[table]:
            row = dict(row)
            ok = all(row[c] is not None for c in spec.required)
            ok &= all(row[c] is None or len(row[c]) <= n for c, n in spec.max_length.items())
            for c, labels in spec.labels.items():
                match = [v for v in labels if row[c] is not None and v.upper() == row[c].upper()]
                ok &= row[c] is None or bool(match)
                row[c] = match[0] if match else None
            ok &= all(row[c] in (None, 0) or 1901 <= row[c] <= 2155 for c in spec.years)
            ok &= all(row[c] is None or 0 <= row[c] <= 100 for c in spec.score_range)
            ok &= table != "listing" or row["price_usd"] is None or row["price_usd"] >= 0
            ok &= all(row[c] is None or parent == table or (row[c],) in kept[parent] for c, parent, _ in spec.references)
            if ok:
                good.append(row)
        found = {}
        for row in good:
            found.setdefault(tuple(row[c] for c in spec.key), row)
        if table == "genre":
            while lost := [k for k, r in found.items() if r["parent_genre_id"] is not None and (r["parent_genre_id"],) not in found]:
                for k in lost:
                    del found[k]
        if table == "listing":
            pairs = {}
            for k in sorted(found):
                pairs.setdefault((found[k]["game_id"], found[k]["platform_id"]), k)
            found = {k: found[k] for k in pairs.values()}
        kept[table], counts[table] = found, len(tables[table]) - len(found)
    for row in kept["game"].values():
        if row["base_price_usd"] == 0:
            row["is_free_to_play"] = True
    for row in kept["listing"].values():
        if row["subscription_included"]:
            kept["game"][row["game_id"],]["on_subscription_day1"] = True
    return kept, counts


@pytest.fixture(scope="module")
def damaged(spark, odd):
    """A small export with broken rows of every kind added, a chain of genres under a bad one among them."""
    db = read_catalog(spark, odd)
    values = {
        "developer": [{"developer_id": 90001, "name": "x", "founded_year": 1850}, {"developer_id": 90002}],
        "genre": [
            {"genre_id": 901, "name": "n" * 61},
            *[{"genre_id": 901 + k, "name": "x", "parent_genre_id": 900 + k} for k in range(1, 8)],
            {"genre_id": 950, "name": "ring", "parent_genre_id": 951},
            {"genre_id": 951, "name": "ring", "parent_genre_id": 950},
        ],
        "game": [
            {"game_id": 90001, "title": "x", "developer_id": 90001, "publisher_id": 1},
            {"game_id": 90002, "title": "x", "developer_id": 1, "publisher_id": 1, "esrb_rating": "unrated", "base_price_usd": Decimal("0.00")},
            {"game_id": 90003, "title": "x", "developer_id": 1, "publisher_id": 1, "metacritic_score": 101},
        ],
        "game_genre": [{"game_id": 90002, "genre_id": 905}, {"game_id": 90002, "genre_id": 950}],
        "listing": [
            {"listing_id": 90003, "game_id": 90002, "platform_id": 1, "subscription_included": True},
            {"listing_id": 90002, "game_id": 90002, "platform_id": 1, "price_usd": Decimal("1.00")},
            {"listing_id": 90001, "game_id": 90002, "platform_id": 1, "price_usd": Decimal("-1.00")},
            {"listing_id": 90004, "game_id": 90002, "platform_id": 2, "subscription_included": True},
        ],
        "dlc": [{"dlc_id": 9000001, "game_id": 90001}, {"dlc_id": 9000002, "game_id": 90002, "release_date": datetime.date(2020, 1, 1)}],
    }
    more = {
        t: spark.createDataFrame([tuple(r.get(c) for c in S.CATALOG[t].columns) for r in rows], S.CATALOG[t].schema)
        for t, rows in values.items()
    }
    return Catalog(**{t: df.union(more[t]) if t in more else df for t, df in db.items()})


def test_restore_matches_row_by_row_inserts(damaged):
    exported = {t: [r.asDict() for r in df.collect()] for t, df in damaged.items()}
    kept, rejected = restored_by_hand(exported)
    found = restore_catalog(damaged)
    for table, df in found.tables.items():
        keys = S.CATALOG[table].key
        got = {tuple(r[c] for c in keys): r.asDict() for r in df.collect()}
        assert got.keys() == kept[table].keys(), table
        repeated = collections.Counter(tuple(r[c] for c in keys) for r in exported[table])
        assert all(got[k] == kept[table][k] for k in got if repeated[k] == 1), table
    report = {r["table_name"]: r for r in found.report.collect()}
    for table in S.CATALOG_TABLES:
        assert (report[table]["rejected"], report[table]["accepted"]) == (rejected[table], len(kept[table]))
        assert report[table]["rows_read"] == len(exported[table])
    assert report["game"]["changed"] >= 1 and report["developer"]["changed"] == 0
    reasons = {(r["table_name"], r["record"]): r["violations"] for r in found.quarantine.where("table_name = 'genre'").collect()}
    assert len(reasons) == 8 and sum(v == ["unknown_reference:parent_genre_id"] for v in reasons.values()) == 7


def test_restored_catalogue_is_published_once(spark, small, tmp_path):
    out = str(tmp_path / "store")
    report = loads.restore_catalog(spark, small, out).collect()
    assert sorted(report) == sorted(loads.restore_catalog(spark, small, out).collect())
    db = loads.published_catalog(spark, out)
    assert {r["table_name"]: r["accepted"] for r in report} == {t: df.count() for t, df in db.items()}
    negative = spark.read.parquet(f"{small}/listing.parquet").where("price_usd < 0").count()
    assert db.listing.where("price_usd < 0").count() == 0
    assert store.read_current(spark, out, "restore_quarantine").where("table_name = 'listing'").count() == negative


def test_checks_do_not_shuffle_valid_rows(spark, small, capsys):
    db = read_catalog(spark, small)
    rows = flag_unknown(check_rows("game", db.game), "developer_id", db.developer.where("developer_id > 5"), "developer_id")
    rows = flag_repeats(rows, ("game_id",), S.GAME.columns)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert rows.where("size(violations) > 0").count() == db.game.where("developer_id <= 5").count() > 0
