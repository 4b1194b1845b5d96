"""Runnable jobs: each takes a Spark session and a catalogue folder.

A job reads what it needs from ``root`` (``<table>.parquet`` per table),
builds one lazy plan with the operators, and returns the result
DataFrame; the caller decides whether to show, write or count it.
Parameter defaults that depend on the data (for example "the title of
the game with the smallest id") are resolved first with a top-1 read of
two columns, which brings back a single value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex import schema as S
from ludex.operators import analyses, approx, comparables, hierarchy, history, ingest, lookups, market, monitoring, predict, quality, reports, scoring
from ludex.operators.ids import first_by_id
from ludex.sources.catalog import Catalog, read_catalog, scan_feed, stored_version, table_path


_CATALOGS: dict[tuple[str, str], tuple[list, Catalog]] = {}


def _db(spark: SparkSession, root: str) -> Catalog:
    """The catalogue under ``root``; a session reuses its readers until a table is rewritten."""
    key = (spark.sparkContext.applicationId, root)
    versions = [stored_version(spark, table_path(root, table)) for table in S.CATALOG_TABLES]
    if key not in _CATALOGS or _CATALOGS[key][0] != versions:
        _CATALOGS[key] = versions, read_catalog(spark, root)
    return _CATALOGS[key][1]


# ------------------------------------------------------------------ reports

def game_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per game with studio, publisher and optional engine."""
    return reports.game_summary(_db(spark, root))


def genre_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per genre name over primary links: count and exact means."""
    return reports.genre_performance(_db(spark, root))


def publisher_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: tier, games and exact means."""
    return reports.publisher_impact(_db(spark, root))


def engine_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per engine in use: licence, scale, games and exact means."""
    return reports.engine_performance(_db(spark, root))


def dlc_monetization(spark: SparkSession, root: str) -> DataFrame:
    """Per game: publisher tier, add-on count, total and mean add-on price."""
    return reports.dlc_monetization(_db(spark, root))


def platform_pricing(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing with title, platform and pricing flags."""
    return reports.platform_pricing(_db(spark, root))


# ------------------------------------------------------------------ scoring

def game_roi(spark: SparkSession, root: str) -> DataFrame:
    """Return on development budget per game."""
    return scoring.game_roi(_db(spark, root))


def classify_tier(spark: SparkSession, root: str) -> DataFrame:
    """Tier label and scores per game."""
    return scoring.classify_tier(_db(spark, root))


# ------------------------------------------------------------------ analyses

def genre_opportunity(spark: SparkSession, root: str, budget: int = 20_000_000, team_size: int = 60) -> DataFrame:
    """Genres ranked by revenue among games of similar budget and team."""
    return analyses.genre_opportunity(_db(spark, root), budget, team_size)


def developer_benchmark(spark: SparkSession, root: str, developer_name: str | None = None) -> DataFrame:
    """Studios whose mean budget is within half to double of a named studio's.

    Without a name, the studio with the smallest developer_id is used.
    """
    db = _db(spark, root)
    if developer_name is None:
        developer_name = first_by_id(db.developer, "developer_id", "name")
    return analyses.developer_benchmark(db, developer_name)


def dlc_strategy(spark: SparkSession, root: str, genre_name: str = "Roguelike", base_price: str = "29.99") -> DataFrame:
    """Add-on mix by type for games of a genre at a similar price."""
    return analyses.dlc_strategy(_db(spark, root), genre_name, Decimal(base_price))


# ------------------------------------------------------------------ lookups

def find_by_title(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Games by title ignoring case and accents; default: the first game's title."""
    db = _db(spark, root)
    if title is None:
        title = first_by_id(db.game, "game_id", "title")
    return lookups.find_by_title(db, title)


def released_between(spark: SparkSession, root: str, start: str = "2020-01-01", end: str = "2020-12-31") -> DataFrame:
    """Games released within an inclusive date range."""
    return lookups.released_between(_db(spark, root), start, end)


def top_rated(spark: SparkSession, root: str, min_score: int = 90, k: int = 100) -> DataFrame:
    """The k best critic-scored games at or above a floor."""
    return lookups.top_rated(_db(spark, root), min_score, k)


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several games, ignoring case and accents."""
    return lookups.duplicate_titles(_db(spark, root))


def namesake_studios(spark: SparkSession, root: str) -> DataFrame:
    """Studio names shared by several developer ids."""
    return lookups.namesake_studios(_db(spark, root))


# ------------------------------------------------------------------ market breakdowns

def dlc_heavy_games(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The games with the most add-ons."""
    return market.dlc_heavy_games(_db(spark, root), k)


def dlc_release_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a game's release to its add-ons', per add-on type."""
    return market.dlc_release_lag(_db(spark, root))


def engine_adoption_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Games per engine and year with the engine's share of the year."""
    return market.engine_adoption_by_year(_db(spark, root))


def publisher_tier_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share per release year and publisher tier."""
    return market.publisher_tier_market_share(_db(spark, root))


def release_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Games released per month."""
    return market.release_calendar(_db(spark, root))


def developer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per studio: games, AAA games, score, revenue and release span."""
    return market.developer_portfolio(_db(spark, root))


def platform_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: listings, exclusives, subscriptions and price gaps."""
    return market.platform_catalog_stats(_db(spark, root))


def subscription_day1_effect(spark: SparkSession, root: str) -> DataFrame:
    """Day-one subscription launches versus the rest."""
    return market.subscription_day1_effect(_db(spark, root))


def monetization_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per monetization model: games and mean revenue, review and price."""
    return market.monetization_performance(_db(spark, root))


def funding_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per funding source: games, mean budget, revenue and ROI."""
    return market.funding_performance(_db(spark, root))


def roi_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Mean ROI and loss share per genre name."""
    return market.roi_by_genre(_db(spark, root))


def roi_by_publisher_tier(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, budget and mean ROI per publisher tier."""
    return market.roi_by_publisher_tier(_db(spark, root))


def tier_mix_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Primary-genre links per genre name and production tier."""
    return market.tier_mix_by_genre(_db(spark, root))


def top_games_per_genre(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The highest-revenue games of each genre name."""
    return market.top_games_per_genre(_db(spark, root), k)


# ------------------------------------------------------------------ genre tree and sketches

def genre_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and path of every genre; cycles flagged."""
    return hierarchy.genre_hierarchy(_db(spark, root))


def genre_rollup_performance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games and exact means per genre subtree."""
    return hierarchy.genre_rollup_performance(_db(spark, root))


def approx_median_revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median revenue per genre name."""
    return approx.approx_median_revenue_by_genre(_db(spark, root))


def approx_distinct_developers_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct studios per genre name."""
    return approx.approx_distinct_developers_by_genre(_db(spark, root))


def approx_revenue_quantiles_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate revenue percentiles per publisher tier."""
    return approx.approx_revenue_quantiles_by_tier(_db(spark, root))


# ------------------------------------------------------------------ feed validation

def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_feed(spark, root, name)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """New-game records with omitted columns defaulted (explicit NULLs kept)."""
    recs = quality.fill_defaults(ingest.new_game_records(_feed(spark, root, "game_intake")))
    return recs.select("record_id", "base_price_usd", "is_free_to_play", "early_access", "award_count", "on_subscription_day1")


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed values and conversion failures of every change-feed record."""
    recs = quality.conform_types(quality.distinct_records(_feed(spark, root, "game_intake")))
    return recs.select("record_id", "release_date", "base_price_usd", "user_review_pct", F.col("type_violations").alias("violations"))


def check_enum(spark: SparkSession, root: str) -> DataFrame:
    """Normalised labels and bad label columns of every change-feed record."""
    recs = quality.check_enum(quality.distinct_records(_feed(spark, root, "game_intake")))
    return recs.select(
        "record_id", "esrb_rating", "funding_source", "monetization_model", "bad_columns",
        F.col("enum_violations").alias("violations"),
    )


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Missing required columns of every change-feed record."""
    recs = quality.check_required(quality.distinct_records(_feed(spark, root, "game_intake")))
    return recs.select("record_id", "missing", F.col("required_violations").alias("violations"))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Unknown studio, publisher, engine or patched game per change-feed record."""
    db = _db(spark, root)
    recs = quality.check_references(quality.distinct_records(_feed(spark, root, "game_intake")), db)
    return recs.select("record_id", "unknown", F.col("reference_violations").alias("violations"))


def check_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Change-feed records with a critic score outside 0-100."""
    recs = quality.distinct_records(_feed(spark, root, "game_intake"))
    return recs.where(quality.score_out_of_range(F.col("metacritic_score"))).select(
        "record_id", "metacritic_score", F.lit(S.MSG_SCORE_RANGE).alias("message")
    )


def check_listing_price(spark: SparkSession, root: str) -> DataFrame:
    """Storefront records with a negative price."""
    return quality.check_listing_price(quality.distinct_records(_feed(spark, root, "listing_intake")))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Storefront records that repeat a stored or earlier game-platform pair."""
    db = _db(spark, root)
    return quality.check_unique(quality.distinct_records(_feed(spark, root, "listing_intake")), db.listing)


def flag_free_to_play(spark: SparkSession, root: str) -> DataFrame:
    """New-game records with the free-to-play rule applied to their converted price."""
    recs = quality.fill_defaults(ingest.new_game_records(_feed(spark, root, "game_intake")))
    price, bad_number, out_of_range = quality.parse_decimal(F.col("base_price_usd"), 6, 2)
    converted = recs.where(~bad_number & ~out_of_range).withColumn("base_price_usd", price)
    return ingest.flag_free_to_play(converted).select("record_id", "base_price_usd", "is_free_to_play")


def propagate_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Games with the day-one subscription flag set from their listings."""
    db = _db(spark, root)
    return ingest.propagate_subscription(db.game, db.listing).select("game_id", "on_subscription_day1")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New-game records numbered above the largest stored game id."""
    db = _db(spark, root)
    return ingest.assign_ids(_feed(spark, root, "game_intake"), db.game)


def comparable_games(spark: SparkSession, root: str) -> DataFrame:
    """For every game, the ten games of a shared genre with the closest development budget."""
    return comparables.comparable_games(_db(spark, root))


def listing_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per game and month, how far its latest storefront prices are from its base price."""
    return history.listing_price_drift(_db(spark, root), _feed(spark, root, "listing_intake"))


def game_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per game, how long it keeps getting releases after launch, and its longest quiet time."""
    return history.game_lifecycle(_db(spark, root))


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Valid storefront prices per game and platform: count, first, last, min, max."""
    db = _db(spark, root)
    return ingest.listing_price_history(db, _feed(spark, root, "listing_intake"))


def intake_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival batch of the change feed: records, copies, late records, delays."""
    return monitoring.intake_batch_summary(_feed(spark, root, "game_intake"))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """New-game records rejected per validation rule."""
    db = _db(spark, root)
    return monitoring.rejection_summary(ingest.validated_new_games(_feed(spark, root, "game_intake"), db))


# ------------------------------------------------------------------ prediction

def predict_success(spark: SparkSession, root: str) -> DataFrame:
    """Hit probability for every game; games with ids divisible by 5 are held out of training."""
    return predict.predict_success(_db(spark, root), holdout=F.col("game_id") % 5 == 0)


def publisher_benchmark(spark: SparkSession, root: str, publisher_name: str | None = None) -> DataFrame:
    """Publishers with a mean game budget within half to double of a named publisher's.

    Without a name, the publisher with the smallest publisher_id is used.
    """
    db = _db(spark, root)
    if publisher_name is None:
        publisher_name = first_by_id(db.publisher, "publisher_id", "name")
    return analyses.publisher_benchmark(db, publisher_name)


def dlc_attach_rate_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Share of each genre name's games that have add-ons, and add-ons per game."""
    return market.dlc_attach_rate_by_genre(_db(spark, root))
