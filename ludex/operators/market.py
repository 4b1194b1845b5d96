"""Market breakdowns: release calendar, add-on economics, engines, tiers, ROI.

Patterns used throughout:

* Aggregate the fact table by the join key *before* joining a dimension
  (publisher, engine), so hot keys are combined map-side.
* Add-ons are first collapsed per (game, type, ...) because one game owns
  a large share of them; the join with ``game`` then sees a few rows for
  that game instead of a skewed partition.
* Shares of a total use a window partitioned by the total's key over the
  already-aggregated result, never a global window over raw rows.
* Top-k per group uses ``row_number`` filtered to k, which Spark plans with
  a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.exact import Mean, aggregate, exact_mean, roi
from ludex.operators.reports import by_genre_name, dlc_totals, genre_names, links
from ludex.operators.scoring import classify_tier
from ludex.sources.catalog import Catalog


def _ranked(df: DataFrame, order: list, k: int, partition: list | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def dlc_heavy_games(db: Catalog, k: int = 100) -> DataFrame:
    """The k games with the most add-ons (ties by game id), with priced counts and value."""
    top = (
        dlc_totals(db)
        .join(db.game.select("game_id", "title"), "game_id", "inner")
        .orderBy(F.desc("dlc_count"), F.asc("game_id"))
        .limit(k)
    )
    return _ranked(top, [F.desc("dlc_count"), F.asc("game_id")], k).select(
        "rank", "game_id", "title", "dlc_count", "priced_dlc", "total_dlc_value"
    )


def dlc_release_lag(db: Catalog) -> DataFrame:
    """Per add-on type: how many days after the base game add-ons ship (mean, min, max)."""
    per_day = (
        db.dlc.where(F.col("release_date").isNotNull())
        .groupBy("game_id", "dlc_type", F.col("release_date").alias("dlc_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    games = db.game.where(F.col("release_date").isNotNull()).select("game_id", "release_date")
    lags = per_day.join(games, "game_id", "inner").withColumn(
        "lag", F.datediff("dlc_date", "release_date")
    )
    return aggregate(lags.groupBy("dlc_type"), ["dlc_type"], [
        ("addons", F.sum("n")),
        ("avg_lag_days", Mean("lag", 0, weight="n")),
        ("min_lag_days", F.min("lag").cast("int")),
        ("max_lag_days", F.max("lag").cast("int")),
    ])


def engine_adoption_by_year(db: Catalog) -> DataFrame:
    """Games per engine and release year, with the engine's share of that year's engine games."""
    per = (
        db.game.where(F.col("release_date").isNotNull() & F.col("engine_id").isNotNull())
        .groupBy("engine_id", F.year("release_date").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("games"))
        .join(db.game_engine.select("engine_id", F.col("name").alias("engine_name")), "engine_id", "inner")
    )
    year_total = F.sum("games").over(Window.partitionBy("release_year"))
    return per.select(
        "engine_id", "release_year", "engine_name", "games",
        (F.col("games") / year_total).cast("double").alias("share"),
    )


def publisher_tier_market_share(db: Catalog) -> DataFrame:
    """Per release year and publisher tier: games, revenue and share of the year's revenue."""
    per_pub = (
        db.game.where(F.col("release_date").isNotNull() & F.col("revenue_est_usd").isNotNull())
        .groupBy(F.year("release_date").alias("release_year"), "publisher_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("revenue_est_usd").alias("revenue"))
    )
    per_tier = (
        per_pub.join(db.publisher.select("publisher_id", "tier"), "publisher_id", "inner")
        .groupBy("release_year", "tier")
        .agg(F.sum("games").alias("games"), F.sum("revenue").alias("revenue"))
    )
    year_total = F.sum("revenue").over(Window.partitionBy("release_year"))
    return per_tier.select(
        "release_year", "tier", "games", "revenue",
        F.when(year_total != 0, F.col("revenue") / year_total).cast("double").alias("revenue_share"),
    )


def release_calendar(db: Catalog) -> DataFrame:
    """Games released per calendar month, with free and early-access counts and mean price."""
    g = db.game.where(F.col("release_date").isNotNull())
    return aggregate(
        g.groupBy(F.year("release_date").alias("release_year"), F.month("release_date").alias("release_month")),
        ["release_year", "release_month"],
        [
            ("games", F.count(F.lit(1))),
            ("free_games", F.count(F.when(F.col("is_free_to_play"), 1))),
            ("early_access_games", F.count(F.when(F.col("early_access"), 1))),
            ("avg_price", exact_mean("base_price_usd", 2)),
        ],
    )


def developer_portfolio(db: Catalog) -> DataFrame:
    """Per studio with games: games, AAA games, mean critic score, revenue, first and last release."""
    tiers = classify_tier(db).select("game_id", "tier")
    g = db.game.select("game_id", "developer_id", "metacritic_score", "revenue_est_usd", "release_date").join(
        tiers, "game_id", "inner"
    )
    per = aggregate(g.groupBy("developer_id"), ["developer_id"], [
        ("games", F.count(F.lit(1))),
        ("aaa_games", F.count(F.when(F.col("tier") == "AAA", 1))),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("total_revenue", F.sum("revenue_est_usd")),
        ("first_release", F.min("release_date")),
        ("last_release", F.max("release_date")),
    ])
    return per.join(db.developer.select("developer_id", "name"), "developer_id", "inner").select(
        "developer_id", "name", "games", "aaa_games", "avg_score", "total_revenue", "first_release", "last_release"
    )


def platform_catalog_stats(db: Catalog) -> DataFrame:
    """Per platform: listings, exclusives, subscription listings and price gaps to base price."""
    l = db.listing.select("platform_id", "game_id", "price_usd", "is_exclusive", "subscription_included").join(
        db.game.select("game_id", "base_price_usd"), "game_id", "inner"
    )
    differs = (
        F.col("price_usd").isNotNull() & F.col("base_price_usd").isNotNull() & (F.col("price_usd") != F.col("base_price_usd"))
    )
    per = aggregate(l.groupBy("platform_id"), ["platform_id"], [
        ("listings", F.count(F.lit(1))),
        ("exclusives", F.count(F.when(F.col("is_exclusive"), 1))),
        ("subscription_listings", F.count(F.when(F.col("subscription_included"), 1))),
        ("priced_differently", F.count(F.when(differs, 1))),
        ("avg_gap", exact_mean(F.when(differs, F.col("price_usd") - F.col("base_price_usd")), 2)),
    ])
    return per.join(db.platform.select("platform_id", "name"), "platform_id", "inner").select(
        "platform_id", "name", "listings", "exclusives", "subscription_listings", "priced_differently", "avg_gap"
    )


def subscription_day1_effect(db: Catalog) -> DataFrame:
    """Games launched into a subscription on day one versus the others."""
    return aggregate(db.game.groupBy("on_subscription_day1"), ["on_subscription_day1"], [
        ("games", F.count(F.lit(1))),
        ("avg_user_review", exact_mean("user_review_pct", 2)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_peak_ccu", exact_mean("peak_ccu", 0)),
    ])


def monetization_performance(db: Catalog) -> DataFrame:
    """Per monetization model: games, free games, mean revenue, review and price."""
    return aggregate(db.game.groupBy("monetization_model"), ["monetization_model"], [
        ("games", F.count(F.lit(1))),
        ("free_games", F.count(F.when(F.col("is_free_to_play"), 1))),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_user_review", exact_mean("user_review_pct", 2)),
        ("avg_price", exact_mean("base_price_usd", 2)),
    ])


def funding_performance(db: Catalog) -> DataFrame:
    """Per funding source: games, mean budget and revenue, mean return on budget."""
    g = db.game.withColumn("roi", roi("revenue_est_usd", "dev_budget_usd"))
    return aggregate(g.groupBy("funding_source"), ["funding_source"], [
        ("games", F.count(F.lit(1))),
        ("avg_budget", exact_mean("dev_budget_usd", 0)),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_roi", exact_mean("roi", 2)),
    ])


def roi_by_genre(db: Catalog) -> DataFrame:
    """Per genre name over every link: mean return on budget and share of loss makers."""
    g = db.game.select("game_id", roi("revenue_est_usd", "dev_budget_usd").alias("roi"))
    rows = links(db, primary_only=False).join(g, "game_id", "inner")
    merged = by_genre_name(db, rows, [
        ("links", F.count(F.lit(1))),
        ("avg_roi", exact_mean("roi", 2)),
        ("losses", F.count(F.when(F.col("roi") < 0, 1))),
        ("known", F.count("roi")),
    ])
    return merged.select(
        "genre", "links", "avg_roi",
        F.when(F.col("known") > 0, F.col("losses") / F.col("known")).cast("double").alias("loss_share"),
    )


def roi_by_publisher_tier(db: Catalog) -> DataFrame:
    """Per publisher tier: games, total revenue and budget, mean return on budget."""
    r = roi("revenue_est_usd", "dev_budget_usd")
    per_pub = db.game.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("revenue_est_usd").alias("revenue"),
        F.sum("dev_budget_usd").alias("budget"),
        F.sum(r).alias("roi_sum"),
        F.count(r).alias("roi_n"),
    )
    joined = per_pub.join(db.publisher.select("publisher_id", "tier"), "publisher_id", "inner")
    return aggregate(joined.groupBy("tier"), ["tier"], [
        ("games", F.sum("games")),
        ("total_revenue", F.sum("revenue")),
        ("total_budget", F.sum("budget")),
        ("avg_roi", Mean(None, 2, extra=4, parts=("roi_sum", "roi_n"))),
    ])


def tier_mix_by_genre(db: Catalog) -> DataFrame:
    """Primary-genre links per genre name and production tier."""
    tiers = classify_tier(db).select("game_id", "tier")
    rows = links(db, primary_only=True).join(tiers, "game_id", "inner")
    return by_genre_name(db, rows, [("links", F.count(F.lit(1)))], keys=("tier",)).select("genre", "tier", "links")


def top_games_per_genre(db: Catalog, k: int = 10) -> DataFrame:
    """The k highest-revenue games in each genre name (a game once per group; ties by id)."""
    from ludex.operators.approx import genre_spelling

    rows = links(db, primary_only=False)
    games = db.game.where(F.col("revenue_est_usd").isNotNull()).select("game_id", "title", "revenue_est_usd")
    distinct_pairs = (
        rows.join(genre_names(db).select("genre_id", "name_key"), "genre_id", "inner")
        .select("name_key", "game_id")
        .distinct()
        .join(games, "game_id", "inner")
    )
    top = _ranked(distinct_pairs, [F.desc("revenue_est_usd"), F.asc("game_id")], k, partition=["name_key"])
    return top.join(genre_spelling(db, rows), "name_key", "inner").select(
        "genre", "rank", "game_id", "title", "revenue_est_usd"
    )


def dlc_attach_rate_by_genre(db: Catalog) -> DataFrame:
    """Per genre name over every link: distinct games, games with add-ons, attach rate, add-ons per game.

    Add-ons are counted per game first, so the hot game's add-ons cost one
    row; a game linked to two genres of one name counts once in that group.
    """
    from ludex.operators.approx import genre_spelling

    rows = links(db, primary_only=False)
    counts = db.dlc.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    games = (
        rows.join(genre_names(db).select("genre_id", "name_key"), "genre_id", "inner")
        .select("name_key", "game_id")
        .distinct()
        .join(db.game.select("game_id"), "game_id", "inner")
        .join(counts, "game_id", "left")
    )
    per = aggregate(games.groupBy("name_key"), ["name_key"], [
        ("games", F.count(F.lit(1))),
        ("games_with_dlc", F.count("n")),
        ("avg_dlc_per_game", exact_mean(F.coalesce(F.col("n"), F.lit(0)), 0)),
    ])
    return per.join(genre_spelling(db, rows), "name_key", "inner").select(
        "genre",
        "games",
        "games_with_dlc",
        (F.col("games_with_dlc") / F.col("games")).cast("double").alias("attach_rate"),
        "avg_dlc_per_game",
    )
