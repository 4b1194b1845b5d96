"""Comparable-title analyses: brute force in pandas, and request tables equal single calls."""

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import functions as F

from ludex.functions.names import fold_text
from ludex.operators import analyses


def half_away(value: Fraction, scale: int) -> Decimal:
    q = value * 10**scale
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * whole).scaleb(-scale)


def mean(values, scale):
    vals = [Fraction(v) for v in values if v is not None and not pd.isna(v)]
    return half_away(sum(vals) / len(vals), scale) if vals else None


def brute_genre_opportunity(db, budget, team):
    game = db.game.toPandas()
    links = db.game_genre.toPandas().merge(db.genre.toPandas(), on="genre_id").merge(game, on="game_id")
    lo_b, hi_b = Fraction(budget) / 10, Fraction(budget) * 10
    lo_t, hi_t = Fraction(team) / 5, Fraction(team) * 5
    out = {}
    for _, r in links.iterrows():
        b, t = r.dev_budget_usd, r.team_size_at_launch
        if pd.isna(b) or pd.isna(t) or not (lo_b <= int(b) <= hi_b and lo_t <= int(t) <= hi_t):
            continue
        out.setdefault(fold_text(r["name"]), []).append(r)
    result = {}
    for key, rs in out.items():
        result[min(x["name"] for x in rs)] = (
            len(rs),
            mean([x.revenue_est_usd for x in rs], 4),
            mean([x.metacritic_score for x in rs], 4),
            mean([x.copies_sold_est for x in rs], 4),
        )
    return result


def test_genre_opportunity_brute_force(db_small):
    got = {r.genre: (r.game_count, r.avg_revenue, r.avg_score, r.avg_copies)
           for r in analyses.genre_opportunity(db_small, 20_000_000, 60).collect()}
    assert got == brute_genre_opportunity(db_small, 20_000_000, 60)


def test_genre_opportunity_order(db_small):
    rows = analyses.genre_opportunity(db_small, 1_000_000, 10).collect()
    keys = [(r.avg_revenue is None, -(r.avg_revenue or 0), r.genre) for r in rows]
    assert keys == sorted(keys)


def test_requests_equal_single_calls(spark, db_small):
    cases = [(1, 20000000, 60), (2, 1000000, 10), (3, 0, 5), (4, None, 60), (5, -5000000, 60)]
    req = spark.createDataFrame(cases, "request_id bigint, budget bigint, team_size bigint")
    many = {(r.request_id, r.genre): r[2:] for r in analyses.genre_opportunity_requests(db_small, req).collect()}
    single = {}
    for rid, b, t in cases:
        for r in analyses.genre_opportunity(db_small, b, t).collect():
            single[(rid, r.genre)] = tuple(r)[1:]
    assert many == single
    assert not any(k[0] in (4, 5) for k in many)


def test_developer_benchmark_requests_equal_single_calls(spark, db_small):
    names = [r.name for r in db_small.developer.orderBy("developer_id").limit(3).collect()]
    req = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)] + [(9, "No Such Studio"), (10, None)],
                                "request_id bigint, developer_name string")
    many = sorted(tuple(r)[:1] + tuple(r)[2:] for r in analyses.developer_benchmark_requests(db_small, req).collect())
    single = []
    for i, n in enumerate(names):
        single += [(i + 1,) + tuple(r) for r in analyses.developer_benchmark(db_small, n).collect()]
    assert many == sorted(single)
    assert analyses.developer_benchmark(db_small, "No Such Studio").count() == 0


def test_developer_benchmark_brute_force(db_small):
    dev = db_small.developer.toPandas()
    game = db_small.game.toPandas()
    name = dev.sort_values("developer_id").iloc[0]["name"]
    ids = set(dev[dev["name"].map(fold_text) == fold_text(name)].developer_id)
    budgets = [int(b) for b in game[game.developer_id.isin(ids)].dev_budget_usd if not pd.isna(b)]
    centre = half_away(Fraction(sum(budgets), len(budgets)), 0)
    expected = set()
    for did, grp in game.groupby("developer_id"):
        if did not in set(dev.developer_id):
            continue
        m = mean(list(grp.dev_budget_usd), 4)
        if m is not None and centre * Decimal("0.5") <= m <= centre * 2:
            expected.add((dev[dev.developer_id == did]["name"].iloc[0], len(grp)))
    got = {(r.developer_name, r.total_games) for r in analyses.developer_benchmark(db_small, name).collect()}
    assert got == expected


def test_dlc_strategy_brute_force(db_small):
    game = db_small.game.toPandas()
    genre = db_small.genre.toPandas()
    name = genre.sort_values("genre_id").iloc[0]["name"]
    price = Decimal("19.99")
    links = db_small.game_genre.toPandas().merge(genre, on="genre_id")
    links = links[links["name"].map(fold_text) == fold_text(name)].merge(game, on="game_id")
    links = links[links.base_price_usd.map(lambda p: p is not None and not pd.isna(p) and price / 2 <= p <= price * 2)]
    rows = links[["game_id", "user_review_pct"]].merge(db_small.dlc.toPandas(), on="game_id")
    expected = {}
    for t, grp in rows.groupby(rows.dlc_type.fillna("<null>")):
        expected[None if t == "<null>" else t] = (
            len(grp), mean(list(grp.price_usd), 6), mean(list(grp.user_review_pct), 6)
        )
    got = {r.dlc_type: (r.dlc_count, r.avg_dlc_price, r.avg_review_with_dlc)
           for r in analyses.dlc_strategy(db_small, name, price).collect()}
    assert got == expected


def test_dlc_strategy_rounds_price_first(spark, db_small):
    a = analyses.dlc_strategy(db_small, "Action", Decimal("1.005")).collect()
    b = analyses.dlc_strategy(db_small, "Action", Decimal("1.01")).collect()
    assert a == b


def test_decade_is_exact_on_powers_of_ten(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 9, 10, 99, 100, 999, 1000, 10**12]], "x bigint")
    got = [r.d for r in df.select(analyses.decade(F.col("x")).alias("d")).collect()]
    assert got == [-100, 0, 0, 1, 1, 2, 2, 3, 12]


def test_publisher_benchmark_brute_force(db_small):
    pub = db_small.publisher.toPandas()
    game = db_small.game.toPandas()
    name = pub.sort_values("publisher_id").iloc[0]["name"]
    ids = set(pub[pub["name"].map(fold_text) == fold_text(name)].publisher_id)
    budgets = [int(b) for b in game[game.publisher_id.isin(ids)].dev_budget_usd if not pd.isna(b)]
    centre = half_away(Fraction(sum(budgets), len(budgets)), 0)
    expected = set()
    for pid, grp in game.groupby("publisher_id"):
        if pid not in set(pub.publisher_id):
            continue
        m = mean(list(grp.dev_budget_usd), 4)
        if m is not None and centre * Decimal("0.5") <= m <= centre * 2:
            expected.add((pub[pub.publisher_id == pid]["name"].iloc[0], len(grp), mean(list(grp.metacritic_score), 4)))
    got = {(r.publisher_name, r.total_games, r.avg_score) for r in analyses.publisher_benchmark(db_small, name).collect()}
    assert got == expected
