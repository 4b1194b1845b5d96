"""Comparable-title analyses answered for whole tables of requests.

Each analysis takes a DataFrame of requests and answers all of them in one
Spark job; the single-question form is the same plan over a one-row
request table, so both agree by construction.

Band conditions (``centre*lo <= x <= centre*hi``) are not equi-joins.
Instead of a nested-loop join, both sides are keyed by the *decade* of
the value (the exact number of integer digits), each request is exploded
into the few decades its band spans, and the exact decimal band is
re-applied after an equi-join.  Spark can then broadcast a small request
table or shuffle a large one by key, and games are pre-aggregated by the
values the band looks at before the join, so the join sees one row per
distinct (group, value) instead of one per game.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.exact import Mean, aggregate, band, exact_mean, merge_partials, partial_aggregate, round_ratio
from ludex.functions.names import fold_key
from ludex.operators.reports import genre_names, links
from ludex.sources.catalog import Catalog

_ZERO_DECADE = -100  # bucket of exactly zero, kept apart from (0, 1)


def decade(x: Column) -> Column:
    """Exact decade of a non-negative number: digits of its integer part minus one.

    0 maps to its own bucket, (0, 1) to -1; negative and NULL give NULL.
    """
    whole = F.floor(x.cast(T.DecimalType(38, 4))).cast(T.DecimalType(38, 0))
    return (
        F.when(x == 0, F.lit(_ZERO_DECADE))
        .when(x < 1, F.lit(-1))
        .when(x >= 1, F.length(whole.cast("string")) - 1)
    )


def decades_spanned(lo: Column, hi: Column) -> Column:
    """Array of decades that any value in ``[lo, hi]`` can fall into; empty when none can."""
    d_lo, d_hi = decade(lo), decade(hi)
    return F.when(
        (lo >= 0) & (lo <= hi) & d_lo.isNotNull() & d_hi.isNotNull(),
        F.sequence(d_lo, d_hi),
    ).otherwise(F.array().cast("array<int>"))


# ---------------------------------------------------------------- genre opportunity

BUDGET_BAND = ("0.1", "10")
TEAM_BAND = ("0.2", "5")


def genre_opportunity_requests(db: Catalog, requests: DataFrame) -> DataFrame:
    """Rank genres among games of similar budget and team, per request.

    ``requests`` has ``request_id, budget, team_size``.  A game qualifies
    when both its budget and launch team lie in the request's bands
    (inclusive, exact); every genre link of a qualifying game counts.
    """
    g = db.game.select(
        "game_id", "dev_budget_usd", "team_size_at_launch", "revenue_est_usd", "metacritic_score", "copies_sold_est"
    ).where(F.col("dev_budget_usd").isNotNull() & F.col("team_size_at_launch").isNotNull())
    spec = [
        ("game_count", F.count(F.lit(1))),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_copies", exact_mean("copies_sold_est", 0)),
    ]
    # One row per (genre, budget, team) with mergeable parts: the band join
    # sees each distinct combination once, however many games share it.
    keys = ["genre_id", "dev_budget_usd", "team_size_at_launch"]
    partial = (
        partial_aggregate(links(db, primary_only=False).join(g, "game_id", "inner").groupBy(*keys), keys, spec)
        .withColumn("_bd", decade(F.col("dev_budget_usd")))
        .withColumn("_td", decade(F.col("team_size_at_launch")))
    )
    b = F.col("budget").cast(T.DecimalType(20, 0))
    t = F.col("team_size").cast(T.DecimalType(20, 0))
    req = (
        requests.select("request_id", "budget", "team_size")
        .withColumn("_bd", F.explode(decades_spanned(b * Decimal(BUDGET_BAND[0]), b * Decimal(BUDGET_BAND[1]))))
        .withColumn("_td", F.explode(decades_spanned(t * Decimal(TEAM_BAND[0]), t * Decimal(TEAM_BAND[1]))))
    )
    matched = req.join(partial, ["_bd", "_td"], "inner").where(
        band("dev_budget_usd", b, *BUDGET_BAND) & band("team_size_at_launch", t, *TEAM_BAND)
    )
    per_genre = merge_partials(matched.groupBy("request_id", "genre_id"), ["request_id", "genre_id"], spec, finish=False)
    named = per_genre.join(genre_names(db), "genre_id", "inner")
    return merge_partials(
        named.groupBy("request_id", "name_key"), ["request_id"], spec, extra=[("genre", F.min("name"))]
    )


def genre_opportunity(db: Catalog, budget: int | None, team_size: int | None) -> DataFrame:
    """Single request: genres ranked by average revenue, NULL last, ties by genre."""
    spark = db.game.sparkSession
    req = spark.createDataFrame([(1, budget, team_size)], "request_id bigint, budget bigint, team_size bigint")
    return (
        genre_opportunity_requests(db, req)
        .orderBy(F.desc_nulls_last("avg_revenue"), "genre")
        .drop("request_id")
    )


# ---------------------------------------------------------------- developer benchmark

PEER_BAND = ("0.5", "2")


def entity_stats(db: Catalog, entity: str = "developer") -> DataFrame:
    """Per studio (or publisher) id with games: name key, budget sums and exact means."""
    key = f"{entity}_id"
    per = aggregate(db.game.groupBy(key), [key], [
        ("total_games", F.count(F.lit(1))),
        ("budget_sum", F.sum(F.col("dev_budget_usd").cast(T.DecimalType(19, 0)))),
        ("budget_n", F.count("dev_budget_usd")),
        ("avg_budget", exact_mean("dev_budget_usd", 0)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_copies", exact_mean("copies_sold_est", 0)),
        ("avg_user_review", exact_mean("user_review_pct", 2)),
    ])
    names = db.table(entity).select(key, F.col("name").alias(f"{entity}_name"), fold_key("name").alias("name_key"))
    return per.join(names, key, "inner")


def developer_stats(db: Catalog) -> DataFrame:
    return entity_stats(db, "developer")


def peer_benchmark_requests(db: Catalog, requests: DataFrame, entity: str) -> DataFrame:
    """Entities whose mean budget is within half to double of each requested name's centre.

    ``requests`` has ``request_id`` and ``<entity>_name``.  The centre is the
    mean budget over all games of every entity with that name (ignoring case
    and accents), rounded half away from zero to a whole number.  Peers are
    found with a decade-keyed equi-join and an exact band re-check.
    """
    key, label = f"{entity}_id", f"{entity}_name"
    stats = entity_stats(db, entity)
    keyed = requests.select("request_id", fold_key(label).alias("name_key")).where(F.col("name_key").isNotNull())
    centres = (
        keyed.join(stats.select("name_key", "budget_sum", "budget_n"), "name_key", "inner")
        .groupBy("request_id")
        .agg(F.sum("budget_sum").alias("s"), F.sum("budget_n").alias("n"))
        .where(F.col("n") > 0)
        .select("request_id", round_ratio(F.col("s"), F.col("n")).alias("centre"))
    )
    lo, hi = PEER_BAND
    c = F.col("centre")
    req = centres.withColumn("_d", F.explode(decades_spanned(c * Decimal(lo), c * Decimal(hi))))
    peers = stats.where(F.col("avg_budget").isNotNull()).withColumn("_d", decade(F.col("avg_budget")))
    return (
        req.join(peers, "_d", "inner")
        .where(band("avg_budget", c, lo, hi))
        .select("request_id", key, label, "total_games", "avg_score", "avg_revenue", "avg_copies", "avg_user_review")
    )


def developer_benchmark_requests(db: Catalog, requests: DataFrame) -> DataFrame:
    """Studios with a mean budget within half to double of each requested studio's.

    ``requests`` has ``request_id, developer_name``.
    """
    return peer_benchmark_requests(db, requests, "developer")


def publisher_benchmark(db: Catalog, publisher_name: str | None) -> DataFrame:
    """Publishers whose mean game budget is within half to double of a named publisher's.

    Ordered by avg_score descending (NULL last), ties by publisher id.
    """
    spark = db.game.sparkSession
    req = spark.createDataFrame([(1, publisher_name)], "request_id bigint, publisher_name string")
    return (
        peer_benchmark_requests(db, req, "publisher")
        .orderBy(F.desc_nulls_last("avg_score"), "publisher_id")
        .select("publisher_name", "total_games", "avg_score", "avg_revenue", "avg_copies", "avg_user_review")
    )


def developer_benchmark(db: Catalog, developer_name: str | None) -> DataFrame:
    """Single request, ordered by avg_score descending (NULL last), ties by developer id."""
    spark = db.game.sparkSession
    req = spark.createDataFrame([(1, developer_name)], "request_id bigint, developer_name string")
    return (
        developer_benchmark_requests(db, req)
        .orderBy(F.desc_nulls_last("avg_score"), "developer_id")
        .select("developer_name", "total_games", "avg_score", "avg_revenue", "avg_copies", "avg_user_review")
    )


# ---------------------------------------------------------------- add-on strategy

PRICE_BAND = ("0.5", "2")


def dlc_by_game_type(db: Catalog) -> DataFrame:
    """Add-ons pre-aggregated per (game, type): a hot game becomes a handful of rows."""
    return db.dlc.groupBy("game_id", "dlc_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price_usd").alias("price_sum"),
        F.count("price_usd").alias("price_n"),
    )


def dlc_strategy_requests(db: Catalog, requests: DataFrame) -> DataFrame:
    """Add-on mix by type for games of a named genre and similar base price, per request.

    ``requests`` has ``request_id, genre_name, base_price``; the price is
    rounded half away from zero to two decimals first.  Every link to a
    genre of that name counts, so a game linked to two such genres counts
    twice.  ``avg_review_with_dlc`` weighs each game's review by its add-ons.
    """
    price = F.round(F.col("base_price").cast(T.DecimalType(38, 18)), 2).cast(T.DecimalType(22, 2))
    req = requests.select(
        "request_id", fold_key("genre_name").alias("name_key"), price.alias("centre")
    ).where(F.col("name_key").isNotNull() & F.col("centre").isNotNull())
    genres = db.genre.select("genre_id", fold_key("name").alias("name_key"))
    req_genres = req.join(genres, "name_key", "inner").select("request_id", "genre_id", "centre")
    lo, hi = PRICE_BAND
    g = db.game.select("game_id", "base_price_usd", "user_review_pct")
    rows = (
        req_genres.join(db.game_genre.select("game_id", "genre_id"), "genre_id", "inner")
        .join(g, "game_id", "inner")
        .where(band("base_price_usd", F.col("centre"), lo, hi))
        .join(dlc_by_game_type(db), "game_id", "inner")
    )
    return aggregate(rows.groupBy("request_id", "dlc_type"), ["request_id", "dlc_type"], [
        ("dlc_count", F.sum("n")),
        ("avg_dlc_price", Mean(None, 2, parts=("price_sum", "price_n"))),
        ("avg_review_with_dlc", Mean("user_review_pct", 2, weight="n")),
    ])


def dlc_strategy(db: Catalog, genre_name: str | None, base_price) -> DataFrame:
    """Single request, ordered by dlc_count descending, ties by dlc_type."""
    spark = db.game.sparkSession
    req = spark.createDataFrame(
        [(1, genre_name, None if base_price is None else Decimal(str(base_price)))],
        "request_id bigint, genre_name string, base_price decimal(38,18)",
    )
    return (
        dlc_strategy_requests(db, req)
        .orderBy(F.desc("dlc_count"), F.asc_nulls_first("dlc_type"))
        .drop("request_id")
    )
