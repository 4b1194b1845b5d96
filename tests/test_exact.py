"""Exact decimal means, ROI and score ladders against Python's exact arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ludex.functions.exact import aggregate, exact_mean, roi


def half_away(value: Fraction, scale: int) -> Decimal:
    q = value * 10**scale
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if q - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * whole).scaleb(-scale)


def test_exact_mean_matches_fractions(spark):
    rng = random.Random(5)
    rows = []
    for g in range(120):
        for _ in range(rng.choice([1, 2, 3, 8, 400])):
            x = rng.choice([None, rng.randint(-10**12, 10**12)])
            p = Decimal(rng.randint(-999999, 999999)) / 100
            rows.append((g, x, p))
    # Ties at the rounding digit: means of k and k+1 with two values.
    rows += [(1000, 1, Decimal("0.01")), (1000, 2, Decimal("0.02"))]
    rows += [(1001, -1, Decimal("-0.01")), (1001, -2, Decimal("-0.02"))]
    df = spark.createDataFrame(rows, "g int, x bigint, p decimal(8,2)")
    got = {r.g: r for r in aggregate(df.groupBy("g"), ["g"], [("mx", exact_mean("x", 0)), ("mp", exact_mean("p", 2))]).collect()}
    by = {}
    for g, x, p in rows:
        by.setdefault(g, []).append((x, p))
    for g, vals in by.items():
        xs = [x for x, _ in vals if x is not None]
        ps = [p for _, p in vals]
        ex = half_away(Fraction(sum(xs), len(xs)), 4) if xs else None
        ep = half_away(sum(Fraction(p) for p in ps) / len(ps), 6)
        assert got[g].mx == ex, g
        assert got[g].mp == ep, g


def test_mean_is_null_for_empty_group(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g int, x int")
    row = aggregate(df.groupBy("g"), ["g"], [("m", exact_mean("x", 0))]).first()
    assert row.m is None


@pytest.mark.parametrize(
    "revenue,budget,expected",
    [
        (100, None, Decimal("0.00")),
        (None, 0, Decimal("0.00")),
        (None, None, Decimal("0.00")),
        (None, 5, None),
        (150, 100, Decimal("50.00")),
        (1, 3, Decimal("-66.67")),
        (2, 3, Decimal("-33.33")),
        (-5, -10, Decimal("-50.00")),
        (1, -3, Decimal("-133.33")),
        (1, 8, Decimal("-87.50")),
        (1000000, 1, Decimal("99999900.00")),
    ],
)
def test_roi_cases(spark, revenue, budget, expected):
    df = spark.createDataFrame([(revenue, budget)], "r bigint, b bigint")
    assert df.select(roi("r", "b").alias("v")).first().v == expected


def test_roi_overflow_fails(spark):
    df = spark.createDataFrame([(10**12, 1)], "r bigint, b bigint")
    with pytest.raises(Exception):
        df.select(roi("r", "b")).collect()


def test_sql_roi_function_matches_column_roi(spark, db_small):
    from ludex.functions.exact import register_sql_functions

    register_sql_functions(spark)
    db_small.game.createOrReplaceTempView("roi_probe_game")
    via_sql = spark.sql("SELECT game_id, ludex_roi(revenue_est_usd, dev_budget_usd) AS roi FROM roi_probe_game")
    via_col = db_small.game.select("game_id", roi("revenue_est_usd", "dev_budget_usd").alias("roi"))
    assert sorted(via_sql.collect()) == sorted(via_col.collect())
    cases = spark.createDataFrame([(1, 3), (-5, -10), (1, -3), (None, 0), (None, 4), (7, None)], "r bigint, b bigint")
    cases.createOrReplaceTempView("roi_cases")
    a = spark.sql("SELECT r, b, ludex_roi(r, b) AS v FROM roi_cases").collect()
    b = cases.select("r", "b", roi("r", "b").alias("v")).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
