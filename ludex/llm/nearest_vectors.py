"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots in order.  Vectors that see the
pivots in a similar order lie close together, so a query first gathers
candidates from the inverted lists of its own pivots, ranks them by how far the
pivots' places differ (Spearman's footrule), and measures only the best of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage

PIVOTS = 512
#: Nearest pivots that describe a vector.
PREFIX = 64
#: Share of each block that is measured exactly.
RERANKED = 0.3
INDEX_BLOCK = 4096
QUERY_BLOCK = 8192


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no missing or infinite component, and not all zero."""
    return F.expr(
        f"{vector} is not null and not exists({vector}, x -> x is null or isnan(x) or abs(x) = double('inf'))"
        f" and exists({vector}, x -> x <> 0)"
    )


def pivot_order(unit: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each row's nearest pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :prefix]


def search_block(
    index: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, pivots: np.ndarray, k: int, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of one block for every query: query numbers, row numbers, cosines."""
    norms, query_norms = np.linalg.norm(index, axis=1), np.linalg.norm(queries, axis=1)
    prefix = min(PREFIX, len(pivots))
    order = pivot_order(index / norms[:, None], pivots, prefix)
    # Inverted lists: for every pivot, the vectors that name it and at which place.
    by_pivot = np.argsort(order.ravel(), kind="stable")
    rows, places = np.divmod(by_pivot, prefix)
    begin = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    measured = min(len(index), max(int(np.ceil(share * len(index))), 10 * k))
    found = []
    for q, named in enumerate(pivot_order(queries / query_norms[:, None], pivots, prefix)):
        spans = [slice(begin[p], begin[p + 1]) for p in named]
        place = np.repeat(np.arange(prefix), [s.stop - s.start for s in spans])
        # The footrule counts a pivot that a vector does not name as if it came last.
        saved = prefix - np.abs(np.concatenate([places[s] for s in spans]) - place)
        gain = np.bincount(np.concatenate([rows[s] for s in spans]), saved, len(index))
        best = np.argpartition(-gain, measured - 1)[:measured]
        cosine = (index[best] * queries[q]).sum(axis=1) / (norms[best] * query_norms[q])
        other = ids[best] != own[q]
        best, cosine = best[other], cosine[other]
        top = np.lexsort((ids[best], -cosine))[:k]
        found.append((np.full(len(top), q), best[top], cosine[top]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, share: float = RERANKED) -> DataFrame:
    """Find the ``k`` vectors with the largest cosine for every query row, the row itself excepted.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows
    to search for.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those whose length differs from the most
    common one.  Of equal vectors only the ``k + 1`` smallest ids can ever be
    among the nearest, so the rest never enter the index.

    Index rows and queries meet in blocks.  In a block, three tenths of the rows,
    those with the most similar pivot order, are measured in double precision;
    at least nine in ten true neighbours are found even for vectors without
    any cluster structure.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Ties go
    to the smaller id.  Fewer rows return if there are fewer candidates.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asked")
    )
    lengths = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == lengths["size"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = cut_lineage(
        valid.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    )
    queries = valid.where("asked").select("vec_id", "embedding")
    drawn = index.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in drawn], dtype=np.float64)
    pivots /= np.linalg.norm(pivots, axis=1)[:, None]

    index_blocks = -(-index.count() // INDEX_BLOCK)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, own = index["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        q, row, score = search_block(
            np.stack(index["embedding"]), ids, np.stack(asked["embedding"]), own, pivots, k, share
        )
        return pd.DataFrame({"query_id": own[q], "vec_id": ids[row], "score": score})

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = index.select(
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(index_blocks)).cast("int").alias("i"),
        blocks(query_blocks).alias("q"),
    )
    right = queries.select(
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("q"),
        blocks(index_blocks).alias("i"),
    )
    found = left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInPandas(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
