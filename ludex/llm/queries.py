"""The corpus operators applied to whole tables, with their usual settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.centroid_clustering import cluster_vectors
from ludex.llm.components import cut_lineage
from ludex.llm.decontamination import leaked_passages
from ludex.llm.language_id import identify_languages, sample_languages
from ludex.llm.near_duplicates import near_duplicates
from ludex.llm.nearest_vectors import nearest_vectors
from ludex.llm.packing import pack_documents
from ludex.llm.quality_classifier import fit_quality_model, score_quality
from ludex.llm.repeated_passages import remove_repeats
from ludex.llm.secret_spans import secret_report
from ludex.llm.sharding import deal_into_shards
from ludex.llm.spelling_variants import spelling_variants
from ludex.llm.token_counts import document_token_counts

#: Documents with a lower probability of being good are rejected.
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """One of ``folds`` equal parts of all documents, chosen by id, whose labels are kept for evaluation."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat each other, and which one of each group to keep."""
    return near_duplicates(read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    return pack_documents(read(spark, sf_dir, "documents"), tokenizer_json())


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes, for as many readers to stream side by side."""
    dealt = deal_into_shards(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of every document that hold credentials or parts of them."""
    return secret_report(read(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good text, learnt from the labels that are not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, sf_dir, "labels").where(~held_out()))
    # Scores come from the text alone; the id only travels along.
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the test sets, and which."""
    return leaked_passages(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return nearest_vectors(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact size of every document in bytes and tokens."""
    return document_token_counts(read(spark, sf_dir, "documents"), tokenizer_json())


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return remove_repeats(read(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with each cluster's spread and a checksum of its centre."""
    found = cluster_vectors(read(spark, sf_dir, "embeddings"))
    assigned = cut_lineage(found.assigned)
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    # One row for each of the forty clusters.
    clusters = [
        (k, spread[k], sum(spread.values()), hashlib.sha256(",".join(map(str, found.centroids[k])).encode()).hexdigest())
        for k in sorted(spread)
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from the two thirds that are not held out."""
    docs, held = read(spark, sf_dir, "documents"), held_out(3, 1)
    found = identify_languages(docs, sample_languages(docs.where(~held).select("text", "lang")))
    return found.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "lang_pred", "score")


def misspelt_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants of all documents' words; made-up slips in one word of 31 show how many are found."""
    return spelling_variants(read(spark, sf_dir, "documents"), drop_one_in=31)
