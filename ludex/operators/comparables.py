"""The games closest to each game in budget, found on a sorted line instead of by comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.ids import sequence_ids
from ludex.operators.reports import genre_names, links
from ludex.sources.catalog import Catalog

#: So many places of the line are handled by one task at a time.
BLOCK = 1000


def comparable_games(db: Catalog, count: int = 10) -> DataFrame:
    """For every game with a budget, the ``count`` games of a shared genre with the closest budgets.

    Genres are told apart by name, and every link counts.  Comparables have a
    known budget and revenue; ties go to the smaller id.

    All budgets of a genre stand on one line.  A game's comparables are at the
    ``count`` places before or after its own, so blocks of the line can be
    handled apart, each with ``count`` places of its neighbours.  Of games with
    the same genre and budget, the first few stand for all of them.
    """
    games = db.game.where("dev_budget_usd is not null").select(
        "game_id", F.col("dev_budget_usd").alias("budget"), F.col("revenue_est_usd").alias("revenue")
    )
    genres = genre_names(db).select("genre_id", F.col("name_key").alias("genre"))
    placed = links(db, False).join(genres, "genre_id").drop("genre_id").distinct().join(games, "game_id").checkpoint()

    # One more than asked for, because a game is not its own comparable.
    by_id = Window.partitionBy("genre", "budget").orderBy("game_id")
    first = placed.where("revenue is not null").withColumn("_nth", F.row_number().over(by_id)).where(F.col("_nth") <= count + 1)
    offers = first.groupBy("genre", "budget").agg(F.collect_list(F.struct("game_id", "revenue")).alias("games"))
    line = placed.select("genre", "budget").distinct().join(offers, ["genre", "budget"], "left")
    line = sequence_ids(line, ["genre", "budget"], "place", 0, counted=F.col("games").isNotNull())

    reach = F.sequence(F.floor((F.col("place") - count) / BLOCK), F.floor((F.col("place") + count) / BLOCK))
    posts = line.where("games is not null").withColumn("_block", F.explode(reach))
    around = Window.partitionBy("_block").orderBy("place").rowsBetween(-count, count)
    near = (
        posts.withColumn("near", F.collect_list(F.struct("genre", "budget", "games")).over(around))
        .where(F.col("_block") == F.floor(F.col("place") / BLOCK))
        .select("place", "near")
    )
    # Budgets before the first offer look at what surrounds it.
    asked = line.select("genre", "budget", F.greatest("place", F.lit(1)).alias("place")).join(near, "place")
    options = F.expr(
        "flatten(transform(filter(near, n -> n.genre = genre), n -> transform(n.games, "
        "g -> struct(abs(n.budget - budget) as budget_gap, g.game_id as comparable_id, g.revenue as revenue_est_usd))))"
    )
    closest = asked.select("genre", "budget", F.slice(F.array_sort(options), 1, count + 1).alias("closest"))

    found = placed.join(closest, ["genre", "budget"]).select("game_id", F.inline("closest"))
    ranked = Window.partitionBy("game_id").orderBy("budget_gap", "comparable_id")
    return (
        found.where("game_id <> comparable_id")
        .distinct()
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("game_id", "rank", "comparable_id", "budget_gap", "revenue_est_usd")
    )
