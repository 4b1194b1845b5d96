"""The genre tree: root, depth and path of every genre, and subtree roll-ups.

Parent links are resolved by pointer doubling.  Every genre keeps the
upward path it has walked so far and the frontier node at its end; each
round a genre appends the path already walked from its frontier node,
so path lengths double and a chain of depth D needs about log2(D)
rounds of one self-join each.  A walk that meets a node already on its
own path has entered a cycle.  Lineage is cut with ``checkpoint()`` every
round, so deep trees neither grow the plan nor hold state on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.exact import aggregate, exact_mean
from ludex.session import checkpoint_root
from ludex.sources.catalog import Catalog

HIERARCHY_COLUMNS = ("genre_id", "root_genre_id", "depth", "path_ids", "cyclic")
WALK, ROOT, CYCLE = "walk", "root", "cycle"


def _first_step(db: Catalog) -> DataFrame:
    """One link followed from every genre: state (genre_id, cur, up, status)."""
    known = db.genre.select(F.col("genre_id").alias("parent"), F.lit(True).alias("_known"))
    g = db.genre.select("genre_id", F.col("parent_genre_id").alias("parent")).join(known, "parent", "left")
    at_root = F.col("parent").isNull() | F.col("_known").isNull()
    return g.select(
        "genre_id",
        F.when(at_root, F.col("genre_id")).otherwise(F.col("parent")).alias("cur"),
        F.when(at_root, F.array("genre_id")).otherwise(F.array("genre_id", "parent")).alias("up"),
        F.when(at_root, F.lit(ROOT)).when(F.col("parent") == F.col("genre_id"), F.lit(CYCLE)).otherwise(F.lit(WALK)).alias("status"),
    )


def _double(state: DataFrame) -> DataFrame:
    """One doubling round: walking genres append the path walked from their frontier node."""
    ahead = state.select(
        F.col("genre_id").alias("cur"),
        F.col("up").alias("_up"),
        F.col("cur").alias("_cur"),
        F.col("status").alias("_status"),
    )
    walking = state.where(F.col("status") == WALK).join(ahead, "cur", "inner")
    tail = F.slice(F.col("_up"), 2, F.greatest(F.size("_up") - 1, F.lit(0)))
    loops = F.size(F.array_intersect("up", tail)) > 0
    stepped = walking.select(
        "genre_id",
        F.when(F.col("_status") == WALK, F.col("_cur")).otherwise(F.col("cur")).alias("cur"),
        F.concat("up", tail).alias("up"),
        F.when((F.col("_status") == CYCLE) | loops, F.lit(CYCLE))
        .when(F.col("_status") == ROOT, F.lit(ROOT))
        .otherwise(F.lit(WALK))
        .alias("status"),
    )
    return state.where(F.col("status") != WALK).unionByName(stepped)


def genre_hierarchy(db: Catalog) -> DataFrame:
    """One row per genre: root, depth, path from the root, and whether its walk is cyclic."""
    checkpoint_root(db.genre.sparkSession)
    state = _first_step(db).checkpoint()
    while not state.where(F.col("status") == WALK).isEmpty():
        state = _double(state).checkpoint()
    rooted = F.col("status") == ROOT
    return state.select(
        "genre_id",
        F.when(rooted, F.col("up")[F.size("up") - 1]).alias("root_genre_id"),
        F.when(rooted, F.size("up") - 1).cast("int").alias("depth"),
        F.when(rooted, F.reverse("up")).alias("path_ids"),
        (F.col("status") == CYCLE).alias("cyclic"),
    )


def genre_rollup_performance(db: Catalog, hierarchy: DataFrame | None = None) -> DataFrame:
    """Per genre: distinct games with a primary link anywhere in its subtree, and exact means."""
    h = hierarchy if hierarchy is not None else genre_hierarchy(db)
    # (ancestor, descendant) for every non-cyclic genre and each genre on its path.
    pairs = h.where(~F.col("cyclic")).select(F.explode("path_ids").alias("ancestor"), F.col("genre_id"))
    members = (
        db.game_genre.where(F.col("is_primary"))
        .select("game_id", "genre_id")
        .join(pairs, "genre_id", "inner")
        .select("ancestor", "game_id")
        .distinct()
        .join(db.game.select("game_id", "revenue_est_usd", "metacritic_score"), "game_id", "inner")
    )
    per = aggregate(members.groupBy("ancestor"), ["ancestor"], [
        ("games", F.count(F.lit(1))),
        ("avg_revenue", exact_mean("revenue_est_usd", 0)),
        ("avg_score", exact_mean("metacritic_score", 0)),
    ])
    return per.join(
        db.genre.select(F.col("genre_id").alias("ancestor"), "name"), "ancestor", "inner"
    ).select(F.col("ancestor").alias("genre_id"), "name", "games", "avg_revenue", "avg_score")
