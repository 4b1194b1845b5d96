"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, what the step
before it kept, and the folder of the tables that it needs besides; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.components import cut_lineage
from ludex.llm.decontamination import leaked_passages
from ludex.llm.near_duplicates import near_duplicates
from ludex.llm.packing import pack_documents
from ludex.llm.quality_classifier import fit_quality_model, score_quality
from ludex.llm.queries import QUALITY_THRESHOLD, held_out, read, tokenizer_json
from ludex.llm.secret_spans import mask_secrets

#: So many ids take about a hundred megabytes in a task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Documents that share so much of their shingles, or more, are near-duplicates.
SIMILAR_PERCENT = 80


def identity() -> Column:
    """What tells documents apart: their id, if any, and their text.

    Identities are ordered by id; documents without one come last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text"),
    )


def match(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    """``docs`` whose identity is (``left_semi``) or is not (``left_anti``) among the distinct ``doc_id`` given."""
    few = identities.count() <= BROADCAST_IDS
    wanted = identities.select(F.col("doc_id").alias("__identity"))
    marked = docs.withColumn("__identity", identity())
    return marked.join(F.broadcast(wanted) if few else wanted, "__identity", how).drop("__identity")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier holds for bad text.

    The classifier learns from the labels of documents that are still there.
    """
    model = fit_quality_model(docs, read(spark, sf_dir, "labels").where(~held_out()))
    score = "__score"
    return score_quality(docs, model, score).where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep one row, that with the smallest id.

    Rows that repeat both id and text are one document, also if it is blank.
    """
    groups = near_duplicates(docs.select(identity().alias("doc_id"), "text"), percent=SIMILAR_PERCENT)
    found = groups.groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
    found = cut_lineage(found.where("not kept or copies > 1"))
    single = match(docs, found, "left_anti")
    repeated = found.where("kept")
    if repeated.isEmpty():
        return single
    copies = match(docs, repeated, "left_semi").withColumn("__identity", identity())
    return single.union(copies.dropDuplicates(["__identity"]).drop("__identity"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test set."""
    leaks = leaked_passages(docs.select(identity().alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return match(docs, cut_lineage(leaks.select("doc_id").distinct()), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite credentials with asterisks; lengths, and so ``n_chars``, stay."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, token ids included."""
    return pack_documents(docs, tokenizer_json(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written once before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
