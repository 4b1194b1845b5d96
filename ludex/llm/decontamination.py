"""Finding passages of test sets in training documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words: positions marked ``1``
are hashed, positions marked ``0`` are free.  A passage in which some words
were replaced still agrees with the original under one of the masks, where a
plain n-gram would miss it.  Hits are confirmed by comparing all words around
them.  Only built-in SQL functions run on the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage

#: Masks of six hashed words, chosen to overlap little with their own shifts.
MASKS = ("111010011", "11001010101", "1101100011")
WINDOW = 16
AGREEMENT = 0.75
BROADCAST_SEEDS = 500_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; marks and white space separate them."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def seed(tokens: str, at: str, number: int) -> Column:
    """Hash of the words that mask ``number`` selects from position ``at`` on."""
    picked = [F.expr(f"get({tokens}, {at} + {k})") for k, bit in enumerate(MASKS[number]) if bit == "1"]
    return F.xxhash64(F.lit(number), *picked)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of every item once, with the words around it that a true copy must share."""
    items = benchmark.select("item_id", F.array_remove(words(F.col("text")), "").alias("item"))
    spots = items.where(F.size("item") >= min(map(len, MASKS))).select(
        "item_id", "item", F.explode(F.sequence(F.lit(0), F.size("item") - 1)).alias("at")
    )
    seeds = [
        spots.where(F.col("at") + len(mask) <= F.size("item")).select(
            "item_id", "item", "at", seed("item", "at", number).alias("seed"), F.lit(len(mask)).alias("span")
        )
        for number, mask in enumerate(MASKS)
    ]
    # The window is centred on the seed and shifted to lie inside the item.
    begin = F.greatest(
        F.lit(0), F.least(F.col("at") - F.expr(f"({WINDOW} - span) div 2"), F.size("item") - F.lit(WINDOW))
    )
    return (
        reduce(DataFrame.unionByName, seeds)
        .withColumn("begin", begin)
        .select(
            "seed", "item_id", (F.col("at") - F.col("begin")).alias("lead"), F.slice("item", F.col("begin") + 1, WINDOW).alias("around")
        )
        .distinct()
    )


def shared_seeds(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct seed once, with the ``owner`` that stands for all items it occurs in, and the items of each owner.

    Seeds that occur in the same items have the same owner, so a passage that
    very many items share is still looked up once.
    """
    spot = ["seed", "around", "lead"]
    distinct = seeds.groupBy(spot).agg(F.bit_xor(F.xxhash64("item_id")).alias("owner"))
    return distinct, seeds.join(distinct, spot).select("owner", "item_id").distinct()


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold a passage of ``benchmark``, also with some words replaced.

    A document leaks an item when, around a seed hit, at least three quarters
    of sixteen aligned words agree (of the whole item, if it is shorter).
    Case, punctuation and line breaks are ignored.  Items of fewer than nine
    words are too short to tell a leak from chance and are skipped.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored, null texts leak nothing.  Seeds are
    broadcast in slices of bounded size, so a large benchmark means more
    passes over the documents, not more memory.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``first_word`` (position of the first hit in the document), ``agreement``
    (largest share of equal words).
    """
    seeds, owners = shared_seeds(benchmark_seeds(benchmark.select("item_id", F.col("text").cast("string"))))
    slices = -(-seeds.count() // BROADCAST_SEEDS)
    if slices <= 1:
        found = _hits(docs, seeds)
    else:
        # One pass ends before the next begins, so their seeds are never in memory together.
        passes = [cut_lineage(_hits(docs, seeds.where(F.pmod("seed", F.lit(slices)) == k))) for k in range(slices)]
        found = (
            reduce(DataFrame.union, passes)
            .groupBy("doc_id", "owner")
            .agg(F.min("first_word").alias("first_word"), F.max("agreement").alias("agreement"))
        )
    found = found.where(F.col("agreement") >= AGREEMENT)
    few = owners.count() <= BROADCAST_SEEDS
    return (
        found.join(F.broadcast(owners) if few else owners, "owner")
        .groupBy("doc_id", "item_id")
        .agg(F.min("first_word").alias("first_word"), F.max("agreement").alias("agreement"))
    )


def _hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """First hit and largest share of equal words for each document and owner, over at most ``BROADCAST_SEEDS`` seeds."""
    # `posexplode_outer` adds no filter that would split every text once more.
    tokens = docs.select("doc_id", words(F.col("text").cast("string")).alias("tokens"))
    spots = tokens.select("doc_id", "tokens", F.posexplode_outer("tokens").alias("at", "word")).select(
        "doc_id",
        "tokens",
        "at",
        F.explode(F.array(*[seed("tokens", "at", number) for number in range(len(MASKS))])).alias("seed"),
    )
    hits = spots.join(F.broadcast(seeds), "seed")
    # Words are compared one by one, so the comparison is compiled together with the join and the sums
    # below.  Otherwise every hit would hold a copy of all the words of its document.
    begin = (F.col("at") - F.col("lead")).cast("int")
    equal = reduce(
        Column.__add__,
        [
            F.when(F.get("tokens", begin + F.lit(k)) == F.get("around", F.lit(k)), 1).otherwise(0)
            for k in range(WINDOW)
        ],
    )
    return hits.select("doc_id", "owner", "at", (equal / F.size("around")).alias("agreement")).groupBy("doc_id", "owner").agg(
        F.min(F.when(F.col("agreement") >= AGREEMENT, F.col("at"))).alias("first_word"),
        F.max("agreement").alias("agreement"),
    )
