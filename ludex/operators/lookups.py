"""Title search, date-range and top-k lookups, and namesake detection.

Parquet has no secondary indexes; these lookups instead prune columns
and push range predicates into the scan (row-group statistics).  A folded
title comparison cannot be pushed down, so title search scans the title
column only.  Searching a table of titles is an equi-join on the folded
key, so a million queries cost one shuffle, not a million scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.names import fold_key, fold_literal
from ludex.sources.catalog import Catalog


def find_by_title(db: Catalog, title: str | None) -> DataFrame:
    """Games whose title equals ``title`` ignoring case and accents (spaces count)."""
    return db.game.where(fold_key("title") == fold_literal(title)).select(
        "game_id", "title", "release_date", "developer_id", "publisher_id"
    )


def find_by_titles(db: Catalog, queries: DataFrame, column: str = "query_title") -> DataFrame:
    """Every (query, matching game) pair for a table of query titles.

    Repeated query texts count once.  Matching is an equi-join on the folded
    key; a query with no match gives no row.
    """
    q = queries.select(F.col(column).alias("query_title")).where(F.col("query_title").isNotNull()).distinct()
    q = q.withColumn("_k", fold_key("query_title"))
    g = db.game.select("game_id", "title").withColumn("_k", fold_key("title"))
    return q.join(g, "_k", "inner").select("query_title", "game_id", "title")


def released_between(db: Catalog, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Games released within ``[start, end]``; the range is pushed to the Parquet scan."""
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    return db.game.where((F.col("release_date") >= s) & (F.col("release_date") <= e)).select(
        "game_id", "title", "release_date"
    )


def top_rated(db: Catalog, min_score: int, k: int) -> DataFrame:
    """The ``k`` best critic-scored games at or above ``min_score``; ties by game id.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    best ``k`` and only those reach the final merge.
    """
    best = (
        db.game.where(F.col("metacritic_score") >= min_score)
        .select("game_id", "title", "metacritic_score")
        .orderBy(F.desc("metacritic_score"), F.asc("game_id"))
        .limit(k)
    )
    # Numbering k rows needs no shuffle of the table; the window sees only the top k.
    w = Window.orderBy(F.desc("metacritic_score"), F.asc("game_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "game_id", "title", "metacritic_score")


def duplicate_titles(db: Catalog) -> DataFrame:
    """Title groups (ignoring case and accents, not spaces) held by at least two games."""
    return (
        db.game.select("game_id", "title", fold_key("title").alias("_k"))
        .groupBy("_k")
        .agg(
            F.min("title").alias("title"),
            F.count(F.lit(1)).alias("game_count"),
            F.min("game_id").alias("first_game_id"),
            F.count_distinct("title").alias("spellings"),
        )
        .where(F.col("game_count") >= 2)
        .drop("_k")
    )


def namesake_studios(db: Catalog) -> DataFrame:
    """Studio names (ignoring case and accents) shared by several developer ids."""
    games = db.game.groupBy("developer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        db.developer.select("developer_id", "name", fold_key("name").alias("_k"))
        .join(games, "developer_id", "left")
        .groupBy("_k")
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("developers"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("games"),
        )
        .where(F.col("developers") >= 2)
        .drop("_k")
    )
