"""Clusters, languages and spelling variants against plain-Python versions, on small rows that the tests make up."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm.centroid_clustering import cluster_vectors, dot_products, pack_planes, unpack_planes
from ludex.llm.language_id import Automaton, identify_languages, sample_languages
from ludex.llm.queries import document_languages, misspelt_words, vector_clusters
from ludex.llm.spelling_variants import spelling_variants


def test_bit_planes_give_exact_dot_products():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(1 << 27), 1 << 27, (2, 50, 64))
    planes = [pack_planes(x, 28) for x in (left, right)]
    assert (unpack_planes(planes[0]) == left).all()
    assert (dot_products(*planes) == left @ right.T).all()


def clustered(rows, clusters, rounds):
    """Assignments by the definition: {(id, components): (cluster, distance)} and the centroids."""
    kept = [(k, [int(np.floor(256 * float(x))) for x in v]) for k, v in rows]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = collections.defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(own[k]) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centres)]
    return collections.Counter((k, nearest(v)[1], nearest(v)[0]) for k, v in kept), centres


def test_clusters_match_the_definition(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 64)).astype(np.float32).tolist()
    good = [*enumerate(x), (7, x[7]), (8, x[9]), (None, x[3]), (900, [0.0] * 64), (901, [-0.001] * 64)]
    bad = [(902, None), (903, [1.0] * 63), (904, [float("nan")] * 64), (905, [None] * 64), (906, [float("inf")] * 64)]
    rows = [(k, v, "x", 1) for k, v in good + bad]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, planes string, cluster int")
    found = cluster_vectors(table.repartition(3), clusters=12)
    expected, centres = clustered(good, 12, 5)
    assert found.centroids == centres
    assert collections.Counter(map(tuple, found.assigned.collect())) == expected
    few = cluster_vectors(table.where("vec_id in (1, 2)"))
    assert len(few.centroids) == 2 and few.assigned.agg(F.sum("distance")).first()[0] == 0
    assert cluster_vectors(table.limit(0)).assigned.count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))


def test_cluster_report_adds_up(spark, small):
    report = vector_clusters(spark, small).toPandas()
    assert report.inertia.unique().tolist() == [report.distance.sum()]
    assert (report.groupby("cluster").distance.transform("sum") == report.cluster_inertia).all()
    assert report.groupby("cluster").centroid_sha256.nunique().max() == 1


def test_phrases_are_the_longest_that_the_sample_holds():
    rng = np.random.default_rng(5)
    sample, text = ("".join(rng.choice([*"abcd"], n)) for n in (400, 1000))
    text = text[:500] + "zz" + text[500:]
    count, place = 0, 0
    while place < len(text):
        end = place + 1
        while end < len(text) and text[place : end + 1] in sample:
            end += 1
        count, place = count + 1, end
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")[:, None]
    assert abs(Automaton.of(sample).phrases(codes, [1] * len(text))[0] - count) <= 1


def test_languages_of_odd_texts(spark):
    # The two languages are made up of different syllables.
    rng = np.random.default_rng(6)
    kinds = {"aa": ["ba", "lo", "mi", "é"], "bb": ["sch", "ung", "er", "ß"]}
    texts = [(k, " ".join("".join(rng.choice(kinds[lang], 3)) for _ in range(60)), lang) for k in range(60) for lang in kinds]
    labelled = spark.createDataFrame([*texts, (999, None, "aa"), (998, "12", None)], "doc_id long, text string, lang string")
    samples = sample_languages(labelled, texts=8, chars=100)
    assert sorted(samples) == ["aa", "bb"] and max(map(len, samples.values())) <= 8 * 101
    odd = [
        (1, "balo mi", None),
        (2, "SCHUNG!! 5 Er", None),
        (3, None, None),
        (4, " 12 ##", None),
        (5, "", None),
        (6, "schungerß " * 20_000, None),
        (6, "lomilo", None),
        (None, "漢字", None),
    ]
    table = spark.createDataFrame(odd, "doc_id long, text string, score string")
    found = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(table, samples).collect()]
    assert sorted(found[:-1]) == sorted([(1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und"), (6, "bb"), (6, "aa")])
    scores = [r["score"] for r in identify_languages(table, samples).collect()]
    assert scores[2:5] == [0, 0, 0] and all(0 <= s <= 1 for s in scores)
    assert {r["lang_pred"] for r in identify_languages(table, {}).collect()} == {"und"}
    assert identify_languages(table.limit(0), samples).count() == 0


def test_languages_of_held_out_documents(spark, medium):
    found = document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(rows, min_length, min_count, ratio, drop_one_in):
    n = collections.Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if drop_one_in and h % drop_one_in == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            n[run] += len(run) >= min_length
    words = {w for w, count in n.items() if count >= min_count}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in words}


def test_variants_match_all_pairs(spark, small):
    rng = np.random.default_rng(7)
    common = ["".join(rng.choice([*"abcéÿ"], n)) for n in range(7, 19) for _ in range(6)]
    texts = [(k, " ".join(common).title() * 2) for k in range(60)]
    texts += [(100 + k, f"{w[:j]}{c}{w[j + d:]}, " * 2) for k, w in enumerate(common) for j in (0, 3, 6) for d in (0, 1) for c in ("", "z")]
    texts += [(300, "sparrowhawk " * 3000 + "sparowhawk " * 200 + "sparowhauk " * 5 + "sparowhaku " * 5)]
    texts += [(5, None), (6, ""), (7, "short"), (8, "Ab" * 40_000 + " " + "ab" * 40_000), (9, "×÷×÷×÷× ×÷×÷×÷×")]
    table = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(table, drop_one_in=31).collect()}
    assert found == variants(texts, 7, 2, 10, 31)
    assert found["sparowhauk"][:2] == ("sparowhawk", "sparrowhawk") and found["sparowhaku"][0] is None
    assert spelling_variants(table.limit(0)).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").where("doc_id < 15").select("doc_id", "text").collect()]
    part = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["word"]: tuple(r)[1:] for r in spelling_variants(part, drop_one_in=31).collect()} == variants(rows, 7, 2, 10, 31)
    assert misspelt_words(spark, small).where("form is not null").count() > 0
