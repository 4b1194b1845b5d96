"""Text operators against plain-Python versions, on small rows that the tests make up."""

import collections
import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludex.llm.components import BATCH_BYTES, cut_lineage
from ludex.llm.decontamination import leaked_passages
from ludex.llm.near_duplicates import near_duplicates
from ludex.llm.packing import TokenIds, pack_documents, plan_packs
from ludex.llm.quality_classifier import fit_quality_model, score_quality
from ludex.llm.repeated_passages import remove_repeats
from ludex.llm.secret_spans import find_secrets, mask_secrets, secret_report
from ludex.llm.sharding import deal_into_shards
from ludex.llm.token_counts import document_token_counts

SCHEMA = "doc_id long, text string, size string, score string, task string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300).split()
    near = [*base]
    near[7] = "changed"
    texts = [prose(1, 300), " ".join(near), prose(1, 300).upper(), prose(2, 90), None, "", "  \n", "one two", "ONE\ttwo"]
    texts += [prose(3, 40_000), "é 漢字 😀 it's  we'll <|endoftext|> done\n\n", "ab" * 500, prose(2, 90)]
    return [(k, t, "x", None, "y") for k, t in enumerate(texts)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Odd rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def vocabulary():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    for k, own in sets.items():
        # The made-up groups are cliques, so one step reaches the smallest id.
        linked = [j for j, s in sets.items() if own and s and 100 * len(own & s) >= 85 * len(own | s)]
        assert found[k]["n_shingles"] == len(own)
        assert found[k]["component_id"] == min([k, *linked])
        assert found[k]["kept"] == (found[k]["component_id"] == k)
    assert found[1]["component_id"] == 0 and len(found) == len(rows)


def test_short_near_duplicates_are_all_linked(spark):
    texts = [(2 * k + more, " ".join(f"t{k}w{j}" for j in range(10 + more))) for k in range(400) for more in (0, 1)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # Six of seven shingles are shared, which is more than 85 per cent.
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_large_families_are_linked_as_all_pairs_are(spark):
    # One text with other words replaced in every copy; many copies are alike only through others.
    base, rng = prose(11, 150).split(), np.random.default_rng(12)
    texts = []
    for k in range(500):
        words = [*base]
        for at in rng.integers(0, 150, rng.integers(0, 7)):
            words[at] = f"x{rng.integers(0, 4)}"
        texts.append((None if k % 50 == 7 else k, " ".join(words)))
    texts.append((None, prose(13, 60)))
    texts.append((900, prose(13, 60) + " more"))
    sets = [shingles(text) for _, text in texts]
    group = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in {*group}}
    expected = collections.Counter((t[0], smallest[g]) for t, g in zip(texts, group))
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = collections.Counter((r["doc_id"], r["component_id"]) for r in near_duplicates(table).collect())
    assert found == expected and len(smallest) > 2


def test_packing_holds_every_token_once(docs, rows, vocabulary):
    pieces = pack_documents(docs, vocabulary, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text, *_ in rows[:-1]:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [t for part in own["ids"] for t in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, dtype="<u4").tobytes())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024


class CountingTokenizer:
    def __init__(self, tokenizer):
        self.tokenizer, self.texts, self.longest = tokenizer, 0, 0

    def encode(self, text, **options):
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        self.longest = max([self.longest, *map(len, texts)])
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_share_one_call_of_the_tokenizer(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    encode = TokenIds(vocabulary)
    encode.tokenizer = counting = CountingTokenizer(library)
    odd = ["it's 'sound' we'll\n\n \tend  ", "\u3000\u00a0 x\u2028\n", "", "\n", "a<|endoftext|>\nb", "\u00e9\u0301 \u6f22\u5b57"]
    for texts in ([prose(20, 3000), *odd], [*odd, prose(21, 3000)]):
        parts = [text.encode() for text in texts]
        data, offsets = np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])
        for text, ids in zip(texts, encode(data, offsets), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert counting.texts < 20


def test_many_new_words_take_several_calls(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    encode = TokenIds(vocabulary)
    encode.tokenizer = counting = CountingTokenizer(library)
    text = " ".join(map(str, range(30_000)))
    (ids,) = encode(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0, len(text)]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert counting.longest < len(text) / 2


def test_python_workers_get_long_texts_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("long "), 1000).alias("text"))
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "64m")
    try:
        sizes = [r["bytes"] for r in cut_lineage(texts.mapInArrow(measure, "bytes long")).collect()]
        assert spark.conf.get(BATCH_BYTES) == "64m"
    finally:
        spark.conf.set(BATCH_BYTES, before)
    assert sum(sizes) >= 20_000_000 and max(sizes) < 5_000_000


def test_packs_are_nearly_full():
    sizes = collections.Counter(np.random.default_rng(0).integers(1, 1025, 20_000).tolist())
    packs = plan_packs(dict(sizes), 1024)
    placed = collections.Counter()
    for count, pattern in packs:
        placed.update({length: count * n for length, n in collections.Counter(pattern).items()})
    assert placed == sizes
    assert sum(k * n for k, n in sizes.items()) / 1024 / sum(count for count, _ in packs) > 0.98


def test_token_counts_match_the_library(docs, rows, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    found = {r["doc_id"]: r for r in document_token_counts(docs, vocabulary).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc_id]["n_tokens"], found[doc_id]["n_bytes"]) == (n, len((text or "").encode()))


def test_shards_are_even_and_slots_gapless(spark):
    texts = [(k, "same text" if k % 3 == 0 else prose(k, k % 50)) for k in range(3000)] + [(9000, None)]
    dealt = deal_into_shards(spark.createDataFrame(texts, "doc_id long, text string")).toPandas()
    assert len(dealt) == len(texts)
    share = dealt["size"].sum() / 16
    for _, shard in dealt.groupby("shard"):
        assert abs(shard["size"].sum() - share) <= 0.002 * share + dealt["size"].max()
        assert sorted(shard.slot) == list(range(len(shard)))


def test_secrets_and_their_missing_parts(spark):
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Z" * 16, "k9" * 20
    texts = [
        (1, f"é {access} then {key} at https://db.example.net/x"),
        (2, f"only {key} and https://db.example.net/x"),
        (3, 'Password = "abcdefghijkl" token=secret:abcdefghijklmnop ' + "0f" * 9),
        (4, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["access"]) for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert spans == {1: [("access", 2), ("key", 2), ("endpoint", 2)], 2: [], 3: [("assign", None), ("hex", None)], 4: []}
    report = {r["doc_id"]: r for r in secret_report(docs).collect()}
    assert report[1]["base_sha256"] == hashlib.sha256(b"access:2:22").hexdigest()
    assert report[4]["spans"] == "" and report[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(docs).collect()}
    assert masked[1] == f"é {'*' * 20} then {'*' * 40} at {'*' * 24}" and masked[2] == texts[1][1] and masked[4] is None


def test_assigned_keys_belong_to_their_identifier(spark):
    # The credentials are made up for the test.
    text = f"AWS_ACCESS_KEY_ID=AKIA{'Z' * 16}\nAWS_SECRET_ACCESS_KEY={'k9' * 20}\n"
    masked = mask_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"]
    assert masked == f"AWS_ACCESS_KEY_ID={'*' * 20}\nAWS_SECRET_ACCESS_KEY={'*' * 40}\n"


def test_an_assigned_identifier_is_not_its_own_partner(spark):
    # The identifier, the key and the addresses are made up for the test.
    access, address = f"token=AKIA{'Z' * 16}", "https://db.example.net/x"
    texts = [(1, f"{access} see {address}"), (2, f"{access} {'k9' * 20} see {address}")]
    found = find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in found}
    assert kinds == {1: ["assign", "access"], 2: ["assign", "access", "key", "endpoint"]}


def test_leaks_survive_replaced_words(spark, docs):
    item = prose(77, 30).split()
    changed = [w if k % 10 else "other" for k, w in enumerate(item)]
    texts = [(1, prose(5, 50) + " " + " ".join(changed)), (2, prose(6, 80)), (3, None), (4, " ".join(item).upper())]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = leaked_passages(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (4, 1)}
    assert leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_shared_passages_count_for_every_item(spark):
    passage, own = prose(78, 30), prose(79, 30)
    items = [(1, passage), (2, f"{own} {passage}"), (3, passage), (4, own)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(80, 40)} {passage}"), (2, own)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["agreement"]) for r in leaked_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (1, 2), (1, 3), (2, 2), (2, 4)}
    for item in items:
        alone = leaked_passages(docs, benchmark.where(F.col("item_id") == item[0])).collect()
        assert {(r["doc_id"], r["item_id"]): (r["first_word"], r["agreement"]) for r in alone} == {
            k: v for k, v in found.items() if k[1] == item[0]
        }


def test_long_document_full_of_leaks_needs_little_memory(spark):
    item = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, " ".join([item] * 500))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in leaked_passages(docs, benchmark).collect()] == [(1, 7, 0, 1.0)]


def test_seeds_in_several_passes_find_the_same(spark, monkeypatch):
    item = prose(81, 60)
    docs = spark.createDataFrame([(1, f"{prose(82, 30)} {item}"), (2, prose(83, 50))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    at_once = leaked_passages(docs, benchmark).collect()
    monkeypatch.setattr("ludex.llm.decontamination.BROADCAST_SEEDS", 60)
    assert leaked_passages(docs, benchmark).collect() == at_once != []


def test_repeated_strings_match_brute_force(spark, docs, rows):
    shared = prose(8, 120)
    more = [(100, prose(9, 60) + shared + "x"), (101, shared + prose(10, 60)), (102, "z" * 401), (103, "z" * 400 + "y")]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in table.collect()}
    seen = collections.Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in remove_repeats(table).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        assert (r["n_removed"], r["kept_sha256"]) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_many_equal_rows_lose_all_their_text(spark):
    text = prose(11, 200)
    part = prose(12, 30) + text[:500] + prose(13, 30)
    made_up = [(7, text)] * 1500 + [(None, text), (8, part), (9, prose(14, 300))]
    result = remove_repeats(spark.createDataFrame(made_up, "doc_id long, text string"), keep_text=True)
    found = result.groupBy("doc_id", "n_bytes", "n_removed", "n_spans", "kept").count().collect()
    assert {(r["doc_id"], r["n_removed"], r["n_spans"], bytes(r["kept"]).decode(), r["count"]) for r in found} == {
        (7, len(text), 1, "", 1500),
        (None, len(text), 1, "", 1),
        (8, 500, 1, part.replace(text[:500], ""), 1),
        (9, 0, 0, prose(14, 300), 1),
    }


def test_quality_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 0
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held)))
    rows = scored.join(labels, "doc_id").where(held).select("score", "quality").toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.85


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates(none),
        pack_documents(none, vocabulary),
        deal_into_shards(none),
        secret_report(none),
        document_token_counts(none, vocabulary),
        remove_repeats(none),
        score_quality(none, fit_quality_model(none, labels)),
    ):
        assert result.count() == 0
