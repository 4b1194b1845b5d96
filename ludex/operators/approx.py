"""Approximate medians, quantiles and distinct counts with stated error.

These use Spark's mergeable sketches, so they aggregate partially on the
map side like a sum and never gather a group's values in one place:

* ``percentile_approx`` (Greenwald-Khanna) returns a value that occurs in
  the group, with rank error at most ``n / accuracy``.  With
  ``QUANTILE_ACCURACY = 10_000`` that is 0.01% of the group, well inside a
  1% rank tolerance.
* HyperLogLog sketches (``hll_sketch_agg``, ``hll_union_agg``) with
  ``2^HLL_LG_K`` buckets: relative standard error about 0.4%, and small
  cardinalities are counted exactly by the sketch's list mode.  Sketches
  of different groups union without revisiting the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import genre_names, links
from ludex.sources.catalog import Catalog

QUANTILE_ACCURACY = 10_000
HLL_LG_K = 16


def genre_spelling(db: Catalog, rows: DataFrame) -> DataFrame:
    """``name_key, genre``: each name group's smallest spelling among the genres in ``rows``."""
    used = rows.groupBy("genre_id").agg(F.count(F.lit(1)).alias("_n"))
    return used.join(genre_names(db), "genre_id", "inner").groupBy("name_key").agg(F.min("name").alias("genre"))


def approx_median_revenue_by_genre(db: Catalog) -> DataFrame:
    """Approximate median revenue per genre name over its distinct games."""
    rows = links(db, primary_only=False).join(db.game.select("game_id", "revenue_est_usd"), "game_id", "inner")
    distinct_games = (
        rows.where(F.col("revenue_est_usd").isNotNull())
        .join(genre_names(db).select("genre_id", "name_key"), "genre_id", "inner")
        .select("name_key", "game_id", "revenue_est_usd")
        .dropDuplicates(["name_key", "game_id"])
    )
    stats = distinct_games.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("revenue_est_usd", 0.5, QUANTILE_ACCURACY).alias("median_revenue"),
    )
    return (
        genre_spelling(db, rows)
        .join(stats, "name_key", "left")
        .select(
            "genre",
            F.coalesce("games", F.lit(0).cast("bigint")).alias("games"),
            F.col("median_revenue").cast("bigint").alias("median_revenue"),
        )
    )


def approx_distinct_developers_by_genre(db: Catalog) -> DataFrame:
    """Links per genre name and an estimate of the distinct studios behind them.

    Per genre id, links are counted and studios summarised in an HLL sketch;
    the sketches of same-named genres are then unioned, so the per-link
    work is a hash aggregation on a numeric key.
    """
    rows = links(db, primary_only=False).join(db.game.select("game_id", "developer_id"), "game_id", "inner")
    per_genre = rows.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.hll_sketch_agg("developer_id", HLL_LG_K).alias("sketch"),
    )
    named = per_genre.join(genre_names(db), "genre_id", "inner")
    return named.groupBy("name_key").agg(
        F.min("name").alias("genre"),
        F.sum("links").alias("links"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("developers"),
    ).select("genre", "links", "developers")


def approx_revenue_quantiles_by_tier(db: Catalog) -> DataFrame:
    """Approximate 10th, 50th and 90th revenue percentiles per publisher tier."""
    g = db.game.where(F.col("revenue_est_usd").isNotNull()).select("publisher_id", "revenue_est_usd")
    joined = g.join(db.publisher.select("publisher_id", "tier"), "publisher_id", "inner")
    q = F.percentile_approx("revenue_est_usd", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return joined.groupBy("tier").agg(F.count(F.lit(1)).alias("games"), q.alias("_q")).select(
        "tier",
        "games",
        F.col("_q")[0].cast("bigint").alias("p10"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p90"),
    )
