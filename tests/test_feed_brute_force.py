"""Every record of a real feed against a plain-Python statement of the conversion rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ludex.operators import quality
from ludex.sources.catalog import scan_feed

NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_COLUMNS = ["dev_duration_months", "team_size_at_launch", "copies_sold_est", "peak_ccu",
               "metacritic_score", "total_reviews", "award_count"]


def to_decimal(text, precision):
    if text is None:
        return None, None
    if not NUMBER.match(text):
        return None, "bad_number"
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, "out_of_range"
    if abs(value) >= Decimal(10) ** (precision - 2):
        return None, "out_of_range"
    return value, None


def to_date(text):
    if text is None:
        return None, None
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", text):
        return None, "bad_date"
    try:
        return dt.date.fromisoformat(text), None
    except ValueError:
        return None, "bad_date"


def expected(row):
    given = set(row.fields or [])
    rules = set()
    out = {"release_date": None, "base_price_usd": None, "user_review_pct": None}
    if "title" in given and row.title is not None and len(row.title) > 150:
        rules.add("too_long")
    if "release_date" in given:
        out["release_date"], r = to_date(row.release_date)
        rules.discard(None)
        if r:
            rules.add(r)
    for column, precision in (("base_price_usd", 6), ("user_review_pct", 5)):
        if column in given:
            out[column], r = to_decimal(getattr(row, column), precision)
            if r:
                rules.add(r)
    for column in INT_COLUMNS:
        v = getattr(row, column)
        if column in given and v is not None and not -(2**31) <= v <= 2**31 - 1:
            rules.add("out_of_range")
    return out, sorted(rules)


@pytest.mark.parametrize("folder_fixture", ["medium", "odd"])
def test_conform_types_on_every_record(spark, request, folder_fixture):
    feed = quality.distinct_records(scan_feed(spark, request.getfixturevalue(folder_fixture), "game_intake"))
    raw = {r.record_id: r for r in feed.collect()}
    got = {r.record_id: r for r in quality.conform_types(feed).collect()}
    assert set(got) == set(raw)
    for rid, row in raw.items():
        values, rules = expected(row)
        g = got[rid]
        assert (g.release_date, g.base_price_usd, g.user_review_pct) == (
            values["release_date"], values["base_price_usd"], values["user_review_pct"]
        ), rid
        assert g.type_violations == rules, rid


@pytest.mark.parametrize("folder_fixture", ["medium", "odd"])
def test_labels_and_required_on_every_record(spark, request, folder_fixture):
    from ludex import schema as S

    feed = quality.distinct_records(scan_feed(spark, request.getfixturevalue(folder_fixture), "game_intake"))
    rows = quality.check_required(quality.check_enum(feed)).collect()
    raw = {r.record_id: r for r in feed.collect()}
    for g in rows:
        r = raw[g.record_id]
        bad = []
        for column, labels in S.GAME.labels.items():
            v = getattr(r, column)
            match = [label for label in labels if v is not None and v.upper() == label.upper()]
            assert getattr(g, column) == (match[0] if match else None)
            if v is not None and not match:
                bad.append(column)
        assert g.bad_columns == sorted(bad)
        given = set(r.fields or [])
        missing = [c for c in ("developer_id", "publisher_id", "title")
                   if getattr(r, c) is None and (r.game_id is None or c in given)]
        assert g.missing == missing


@pytest.mark.parametrize("folder_fixture", ["medium", "odd"])
def test_references_on_every_record(spark, request, folder_fixture):
    from ludex.sources.catalog import read_catalog

    folder = request.getfixturevalue(folder_fixture)
    db = read_catalog(spark, folder)
    feed = quality.distinct_records(scan_feed(spark, folder, "game_intake"))
    known = {
        "developer_id": {r[0] for r in db.developer.select("developer_id").collect()},
        "engine_id": {r[0] for r in db.game_engine.select("engine_id").collect()},
        "game_id": {r[0] for r in db.game.select("game_id").collect()},
        "publisher_id": {r[0] for r in db.publisher.select("publisher_id").collect()},
    }
    got = {r.record_id: r.unknown for r in quality.check_references(feed, db).collect()}
    raw = feed.collect()
    assert set(got) == {r.record_id for r in raw}
    for r in raw:
        expected = sorted(c for c, ids in known.items() if getattr(r, c) is not None and getattr(r, c) not in ids)
        assert got[r.record_id] == expected, r.record_id
