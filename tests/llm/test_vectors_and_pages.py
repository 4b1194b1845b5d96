"""Vector search against all pairs, and records derived from made-up responses."""

import time

import numpy as np
from pyspark.sql import functions as F

from ludex.llm.nearest_vectors import nearest_vectors
from ludex.llm.web_archive import as_warc, derive_records, digest, title_of, visible_text


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24)).astype(np.float32).astype(float)
    x[2000:2600] = x[0]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24)]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    assert found.query_id.nunique() == 60 and (found.groupby("query_id").size() == 5).all()
    norms, hits = np.linalg.norm(x, axis=1), 0
    for query, own in found.groupby("query_id"):
        cosine = (x * x[query]).sum(axis=1) / norms / norms[query]
        np.testing.assert_allclose(own.sort_values("rank").score, cosine[own.sort_values("rank").vec_id], atol=1e-12)
        cosine[query] = -2
        hits += len({*np.lexsort((np.arange(len(x)), -cosine.round(12)))[:5]} & {*own.vec_id})
    assert hits >= 0.9 * 300
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>Hello <b>big</b></p><script>x()</script>world</body></html>"
    rows = [("<urn:1>", "http://a", "2024", "HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + page, 1), (None, None, None, None, 2)]
    records = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http string, block int"))
    found = {(r["refers_to"], r["record_type"]): r for r in records.collect()}
    text = found["<urn:1>", "conversion"]
    assert text["block"] == "Hello big\nworld" and text["source_headers"] == "HTTP/1.1 200 OK\r\nX: y"
    assert text["source_digest"] == digest(page.encode()) and text["content_length"] == len(text["block"])
    assert "title: A & B" in found["<urn:1>", "metadata"]["block"] and len(found) == 4
    assert f"page-digest: {digest(page.encode())}\r\nhttp-header: X: y\r\n" in found["<urn:1>", "metadata"]["block"]
    assert derive_records(records.limit(0).selectExpr("record_id", "target_uri", "date", "block as http")).count() == 0
    assert as_warc(records).where(F.col("record").startswith("WARC/1.1\r\nWARC-Type: ")).count() == 4


def test_broken_pages_take_linear_time():
    """Made-up pages of a megabyte whose tags are never closed."""
    for part in ("<script ", "<!-- ", "<p ", "<title>", "<b", "</head ", "<style></script>"):
        begin = time.process_time()
        page = part * (1_000_000 // len(part))
        visible_text(page), title_of(page)
        assert time.process_time() - begin < 1, part


def test_hidden_parts_end_where_their_own_tag_closes():
    page = "a<script>if (x</b>) {}</SCRIPT >b<!-- <p> -->c<style>d<p>e<br/>f &lt;g&gt; <i title='x'>h</i> < i"
    assert visible_text(page) == "a b cd\ne\nf <g> h < i"
    assert title_of("<title>never <p>closed") == title_of("") == "" and title_of("<TITLE x>A\n &amp; B</title>") == "A & B"
