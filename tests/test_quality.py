"""Feed validation rules on small made-up records, one rule at a time."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators import quality
from tests.feed_rows import T0, game_record, listing_record


def feed(spark, rows):
    return spark.createDataFrame(rows, S.GAME_INTAKE_SCHEMA)


@pytest.mark.parametrize(
    "text,value,rule",
    [
        ("19.99", Decimal("19.99"), None),
        (" 19.99", Decimal("19.99"), None),
        ("29.99 ", Decimal("29.99"), None),
        ("1.005", Decimal("1.01"), None),
        ("4.995", Decimal("5.00"), None),
        ("-0.005", Decimal("-0.01"), None),
        ("1e2", Decimal("100.00"), None),
        ("0", Decimal("0.00"), None),
        ("9999.994", Decimal("9999.99"), None),
        ("9999.995", None, "out_of_range"),
        ("10000.00", None, "out_of_range"),
        ("99999.99", None, "out_of_range"),
        ("12,99", None, "bad_number"),
        ("free", None, "bad_number"),
        ("n/a", None, "bad_number"),
        ("", None, "bad_number"),
        (None, None, None),
    ],
)
def test_price_conversion(spark, text, value, rule):
    rows = []
    game_record(rows, 1, base_price_usd=text)
    out = quality.conform_types(feed(spark, rows)).first()
    assert out.base_price_usd == value
    assert out.type_violations == ([rule] if rule else [])


@pytest.mark.parametrize(
    "text,ok", [("2024-02-29", True), ("2024-02-30", False), ("2023/05/01", False), ("31-12-2021", False),
                ("TBA", False), ("Q3 2024", False), ("", False), (" 2024-01-01", False)]
)
def test_dates(spark, text, ok):
    rows = []
    game_record(rows, 1, release_date=text)
    out = quality.conform_types(feed(spark, rows)).first()
    assert (out.release_date is not None) == ok
    assert out.type_violations == ([] if ok else ["bad_date"])


def test_only_named_fields_are_checked(spark):
    rows = []
    game_record(rows, 1, fields=["title"], title="ok", base_price_usd="free", release_date="TBA")
    out = quality.conform_types(feed(spark, rows)).first()
    assert out.type_violations == [] and out.base_price_usd is None and out.release_date is None


def test_length_and_int32(spark):
    rows = []
    game_record(rows, 1, title="x" * 150, peak_ccu=2**31 - 1)
    game_record(rows, 2, title="x" * 151, peak_ccu=2**31, metacritic_score=-(2**31) - 1)
    got = {r.record_id: r.type_violations for r in quality.conform_types(feed(spark, rows)).collect()}
    assert got == {1: [], 2: ["out_of_range", "too_long"]}


def test_enum_labels(spark):
    rows = []
    game_record(rows, 1, esrb_rating="e10+", funding_source="self_funded", monetization_model="Premium")
    game_record(rows, 2, esrb_rating="E ", funding_source="GRANT", monetization_model="free")
    game_record(rows, 3)
    got = {r.record_id: r for r in quality.check_enum(feed(spark, rows)).collect()}
    assert (got[1].esrb_rating, got[1].funding_source, got[1].monetization_model) == ("E10+", "SELF_FUNDED", "PREMIUM")
    assert got[1].enum_violations == []
    assert got[2].bad_columns == ["esrb_rating", "monetization_model"] and got[2].esrb_rating is None
    assert got[2].enum_violations == ["bad_label"]
    assert got[3].bad_columns == [] and got[3].esrb_rating is None


def test_required_for_new_games_and_patches(spark):
    rows = []
    game_record(rows, 1, title="a", developer_id=1, publisher_id=1)
    game_record(rows, 2, title=None, developer_id=1)
    game_record(rows, 3, game_id=5, fields=["title"], title=None)
    game_record(rows, 4, game_id=5, fields=["award_count"], award_count=1)
    game_record(rows, 5, title="  ", developer_id=1, publisher_id=1)
    got = {r.record_id: r.missing for r in quality.check_required(feed(spark, rows)).collect()}
    assert got == {1: [], 2: ["publisher_id", "title"], 3: ["title"], 4: [], 5: []}


def test_references(spark, db_small):
    rows = []
    game_record(rows, 1, developer_id=1, publisher_id=1, engine_id=None)
    game_record(rows, 2, developer_id=10**9, publisher_id=1, engine_id=10**9)
    game_record(rows, 3, game_id=10**9, fields=["title"], title="x")
    game_record(rows, 4, game_id=1, fields=["title"], title="x")
    got = {r.record_id: r.unknown for r in quality.check_references(feed(spark, rows), db_small).collect()}
    assert got == {1: [], 2: ["developer_id", "engine_id"], 3: ["game_id"], 4: []}


def test_defaults_keep_explicit_nulls(spark):
    rows = []
    game_record(rows, 1, fields=["title"], title="a")
    game_record(rows, 2, fields=["is_free_to_play", "base_price_usd"], is_free_to_play=None, base_price_usd=None)
    got = {r.record_id: r for r in quality.fill_defaults(feed(spark, rows)).collect()}
    assert (got[1].base_price_usd, got[1].is_free_to_play, got[1].award_count) == ("0.00", False, 0)
    assert (got[2].base_price_usd, got[2].is_free_to_play, got[2].early_access) == (None, None, False)


def test_copies_count_once(spark):
    rows = []
    game_record(rows, 1, title="a")
    game_record(rows, 1, title="a")
    assert quality.distinct_records(feed(spark, rows)).count() == 1


def test_check_unique(spark, db_small):
    stored = db_small.listing.first()
    rows = []
    listing_record(rows, 1, stored.game_id, stored.platform_id, "1.00")
    listing_record(rows, 2, 10**9, 1, "1.00", changed=T0 + dt.timedelta(hours=1))
    listing_record(rows, 3, 10**9, 1, "1.00", changed=T0)
    listing_record(rows, 4, 10**9, 1, "1.00", changed=T0)
    listing_record(rows, 5, None, 1, "1.00")
    recs = spark.createDataFrame(rows, S.LISTING_INTAKE_SCHEMA)
    got = {r.record_id: r.is_duplicate for r in quality.check_unique(recs, db_small.listing).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True}


def test_negative_listing_price(spark):
    rows = []
    listing_record(rows, 1, 1, 1, "-0.01")
    listing_record(rows, 2, 1, 1, "0.00")
    listing_record(rows, 3, 1, 1, "-0.004")
    listing_record(rows, 4, 1, 1, "free")
    recs = spark.createDataFrame(rows, S.LISTING_INTAKE_SCHEMA)
    got = [(r.record_id, r.price_usd, r.message) for r in quality.check_listing_price(recs).collect()]
    assert got == [(1, Decimal("-0.01"), "Price cannot be negative")]


def test_score_rule_message(spark):
    rows = []
    for i, s in enumerate([-1, 0, 100, 101, 1000, None]):
        game_record(rows, i, metacritic_score=s)
    out = quality.check_score_range(feed(spark, rows)).where(F.size("score_violations") > 0)
    assert sorted(r.metacritic_score for r in out.collect()) == [-1, 101, 1000]
    assert {tuple(r.score_violations) for r in out.collect()} == {(S.MSG_SCORE_RANGE,)}
