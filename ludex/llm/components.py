"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import RECOMMENDED_CONF, checkpoint_root

ROWS_IN_TASK = 50_000
#: Whether Spark deletes the shuffle files of a query as soon as it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many bytes of rows a Python worker is handed at once; long texts fill the memory otherwise.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that a lost executor costs no recomputation.

    The shuffles that led to it are of no more use, and their files go at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = {DROP_SHUFFLES: spark.conf.get(DROP_SHUFFLES, "false"), BATCH_BYTES: spark.conf.get(BATCH_BYTES)}
    spark.conf.set(DROP_SHUFFLES, "true")
    spark.conf.set(BATCH_BYTES, RECOMMENDED_CONF[BATCH_BYTES])
    try:
        # A query takes this setting over when it is defined, so it is defined anew.
        return df.select("*").checkpoint()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def settle(df: DataFrame) -> tuple[DataFrame, int]:
    """Cut the lineage of a table, and read it in as few tasks as its size asks for; also gives its row count.

    Steps over a small table then need no shuffle.
    """
    df = cut_lineage(df)
    rows = df.count()
    return df.coalesce(1 + rows // ROWS_IN_TASK), rows


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a``, ``b``) with the smallest node it can reach.

    Alternates the large-star and small-star steps: every node hangs its
    larger, then its smaller neighbours on the smallest node it sees, until
    each component is one star.  Node minima are aggregated before the
    shuffle, so a hub with very many links stays cheap.  Links with a null end
    are ignored; an empty table gives an empty result.

    Returns ``node``, ``component``.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = cut_lineage(edges)
    state = _checksum(edges)
    while True:
        edges = edges.coalesce(1 + state[0] // ROWS_IN_TASK)
        both = edges.selectExpr("inline(array(struct(u, v), struct(v as u, u as v)))")
        low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").selectExpr("inline(array(struct(v as u, m as v), struct(u, m as v)))")
        edges = cut_lineage(small.where("u <> v").distinct())
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges.selectExpr("inline(array(struct(u as node, v as component), struct(v as node, v as component)))").distinct()


def _checksum(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links: equal when nothing has changed."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
