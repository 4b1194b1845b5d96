"""The six market reports: one lazy DataFrame each, over a catalogue.

Each report is a star join around ``game``.  Where a report groups by a
dimension key, games are aggregated *before* the join (the key is unique
on the dimension side), so the shuffle carries one partial aggregate per
key and map task instead of every game row; hot publishers or studios are
combined map-side and never land whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.exact import Mean, aggregate, exact_mean, merge_partials, partial_aggregate
from ludex.functions.names import fold_key
from ludex.sources.catalog import Catalog


def game_summary(db: Catalog) -> DataFrame:
    """One wide row per game with its studio, publisher and optional engine.

    Games whose studio or publisher is missing are absent; a missing or
    unknown engine leaves the engine columns NULL.  ``team_size`` is the
    studio's, not the game's launch team.
    """
    g = db.game.select(
        "game_id", "title", "release_date", "base_price_usd", "metacritic_score",
        "user_review_pct", "revenue_est_usd", "copies_sold_est", "award_count",
        "developer_id", "publisher_id", "engine_id",
    )
    dev = db.developer.select("developer_id", F.col("name").alias("developer_name"), "team_size")
    pub = db.publisher.select(
        "publisher_id", F.col("name").alias("publisher_name"), F.col("tier").alias("publisher_tier")
    )
    eng = db.game_engine.select(
        "engine_id", F.col("name").alias("engine_name"), F.col("typical_scale").alias("engine_scale")
    )
    return (
        g.join(dev, "developer_id", "inner")
        .join(pub, "publisher_id", "inner")
        .join(eng, "engine_id", "left")
        .select(
            "game_id", "title", "release_date", "base_price_usd", "metacritic_score",
            "user_review_pct", "revenue_est_usd", "copies_sold_est", "award_count",
            "developer_name", "team_size", "publisher_name", "publisher_tier",
            "engine_name", "engine_scale",
        )
    )


def genre_names(db: Catalog) -> DataFrame:
    """genre_id with its stored name and folded grouping key."""
    return db.genre.select("genre_id", "name", fold_key("name").alias("name_key"))


def links(db: Catalog, primary_only: bool) -> DataFrame:
    """game_genre links (``game_id, genre_id``), optionally primary ones only."""
    rows = db.game_genre
    if primary_only:
        rows = rows.where(F.col("is_primary"))
    return rows.select("game_id", "genre_id")


def by_genre_name(
    db: Catalog, rows: DataFrame, spec: list[tuple[str, Column | Mean]], keys: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate link rows per genre *name* (ignoring case and accents, not spaces).

    Rows carry ``genre_id``.  They are hash-aggregated by genre id first (a
    numeric key, combined map-side), then the few per-genre partials are
    joined to the names and merged per folded name; ``genre`` is the
    group's smallest spelling.  Links to missing genres drop out at the
    name join.
    """
    per_genre = partial_aggregate(rows.groupBy(*keys, "genre_id"), [*keys, "genre_id"], spec)
    named = per_genre.join(genre_names(db), "genre_id", "inner")
    return merge_partials(named.groupBy(*keys, "name_key"), list(keys), spec, extra=[("genre", F.min("name"))])


def genre_performance(db: Catalog) -> DataFrame:
    """Per genre name, over primary links: count and exact means.

    Names group ignoring case and accents but not spaces; the group shows
    its smallest spelling.  A game linked to two same-named genres counts
    twice.
    """
    g = db.game.select("game_id", "revenue_est_usd", "metacritic_score", "user_review_pct", "base_price_usd")
    rows = links(db, primary_only=True).join(g, "game_id", "inner")
    return by_genre_name(db, rows, [
        ("game_count", F.count(F.lit(1))),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_user_review", exact_mean("user_review_pct", 2)),
        ("avg_price", exact_mean("base_price_usd", 2)),
    ])


def publisher_impact(db: Catalog) -> DataFrame:
    """Per publisher id with games: tier, game count, exact means.  Namesakes stay apart."""
    per_pub = aggregate(db.game.groupBy("publisher_id"), ["publisher_id"], [
        ("total_games", F.count(F.lit(1))),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_copies", exact_mean("copies_sold_est", 0)),
    ])
    pub = db.publisher.select("publisher_id", F.col("name").alias("publisher_name"), "tier")
    return per_pub.join(pub, "publisher_id", "inner").select(
        "publisher_name", "tier", "total_games", "avg_revenue", "avg_score", "avg_copies"
    )


def engine_performance(db: Catalog) -> DataFrame:
    """Per engine id in use: licence, scale, game count and exact means."""
    per_engine = aggregate(db.game.where(F.col("engine_id").isNotNull()).groupBy("engine_id"), ["engine_id"], [
        ("game_count", F.count(F.lit(1))),
        ("avg_price", exact_mean("base_price_usd", 2)),
        ("avg_score", exact_mean("metacritic_score", 0)),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
    ])
    eng = db.game_engine.select("engine_id", F.col("name").alias("engine_name"), "license_type", "typical_scale")
    return per_engine.join(eng, "engine_id", "inner").select(
        "engine_name", "license_type", "typical_scale", "game_count", "avg_price", "avg_score", "avg_revenue"
    )


def dlc_totals(db: Catalog) -> DataFrame:
    """Per game id: add-on count, priced count, price total and exact mean."""
    return aggregate(db.dlc.groupBy("game_id"), ["game_id"], [
        ("dlc_count", F.count(F.lit(1))),
        ("priced_dlc", F.count("price_usd")),
        ("total_dlc_value", F.sum("price_usd")),
        ("avg_dlc_price", exact_mean("price_usd", 2)),
    ])


def dlc_monetization(db: Catalog) -> DataFrame:
    """Per game with a known publisher: tier, add-on count, total and mean add-on price.

    Add-ons are aggregated per game before the join, so a game owning a
    large share of all add-ons costs one row in the join, not millions.
    """
    g = db.game.select("game_id", "title", "publisher_id", "user_review_pct")
    pub = db.publisher.select("publisher_id", F.col("tier").alias("publisher_tier"))
    return (
        g.join(pub, "publisher_id", "inner")
        .join(dlc_totals(db), "game_id", "left")
        .select(
            "title",
            "publisher_tier",
            F.coalesce("dlc_count", F.lit(0).cast("bigint")).alias("dlc_count"),
            "total_dlc_value",
            "avg_dlc_price",
            "user_review_pct",
        )
    )


def platform_pricing(db: Catalog) -> DataFrame:
    """One row per listing whose game and platform exist."""
    g = db.game.select("game_id", "title")
    p = db.platform.select("platform_id", F.col("name").alias("platform_name"))
    return (
        db.listing.select("game_id", "platform_id", "price_usd", "is_exclusive", "subscription_included")
        .join(g, "game_id", "inner")
        .join(p, "platform_id", "inner")
        .select("title", "platform_name", "price_usd", "is_exclusive", "subscription_included")
    )


REPORTS = {
    "game_summary": game_summary,
    "genre_performance": genre_performance,
    "publisher_impact": publisher_impact,
    "engine_performance": engine_performance,
    "dlc_monetization": dlc_monetization,
    "platform_pricing": platform_pricing,
}
