"""Stages of the corpus pipeline, on small rows that the tests make up."""

from tokenizers import Tokenizer

import corpus_pipeline
from ludex.llm.queries import tokenizer_json


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five")], "doc_id long, text string")
    tokenizer = Tokenizer.from_str(tokenizer_json())
    packed = {r["doc_id"]: r["ids"] for r in corpus_pipeline.pack(spark, docs, "").collect()}
    assert packed == {r["doc_id"]: [*tokenizer.encode(r["text"], add_special_tokens=False).ids, 0] for r in docs.collect()}


def test_one_row_stays_of_each_group(spark, tmp_path):
    words = [f"w{k}" for k in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(1, text), (1, text), (None, text), (None, near), (2, "a text of its own"), (2, near)]
    rows += [(None, "no id but its own text"), (None, "twice the same"), (None, "twice the same"), (3, "shown in a test set " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("text not like 'shown%'"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text), (2, "a text of its own"), (None, "no id but its own text"), (None, "twice the same")], key=str
    )
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted(t for _, t in rows if "w1 w2" not in t)


def test_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{k}" for k in range(60)]
    # 51 of 61 shingles are shared, which is 83.6 per cent.
    texts = [(1, " ".join(words)), (2, " ".join([*words[:30], "other", *words[31:]]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [1]
