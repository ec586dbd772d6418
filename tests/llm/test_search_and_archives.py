"""Vector searches against brute force, and archives read back, on rows made up here."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tunelake.llm import archives
from tunelake.llm.exact_search import ImpactIndex, exact_top_k
from tunelake.llm.near_search import near_neighbours
from tunelake.llm.vectors import usable_vectors


def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(9)]
    odd = [(500, None), (501, []), (502, [None] * 12), (503, [float("nan")] * 12), (504, [float("inf")] * 12)]
    df = spark.createDataFrame([(i, v, 0.5) for i, v in rows + odd], "vec_id long, embedding array<double>, score double")
    return dict(rows), usable_vectors(df, "vec_id", "embedding")


def test_exact_search_equals_brute_force(spark):
    rows, df = vectors(spark)
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows.items()}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_top_k(df, df.filter("id % 50 = 0")).collect()}
    for q in range(0, 401, 50):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]
    assert exact_top_k(df.limit(0), df.limit(0)).count() == 0


def test_near_search_recall(spark):
    rows, df = vectors(spark)
    found = near_neighbours(df, df.filter("id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 401, 20):
        best = sorted((-float(np.dot(v, rows[q])), i) for i, v in rows.items() if i != q)[:20]
        hits += len({i for _, i in best} & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 21 * 20 and hits >= 0.9 * len(found)


def test_archives_give_back_every_page(spark, tmp_path):
    large = "é" * 600
    rows = [(1, "http://www.a.org/x?y#z", large), (2, "https://b.a.org/", large), (3, None, None), (4, "bad url\n", "small"),
            (5, "http://a.org/x?y", "small"), (6, "", large + "1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = archives.write_archives(pages.withColumn("digest", F.lit(1)), f"file://{tmp_path}/warc")
    index = archives.write_index(captures, f"file://{tmp_path}/index")
    found = archives.read_records(archives.find_captures(pages, index), f"file://{tmp_path}/warc", with_payload=True)
    records = {r.page_id: r for r in found.collect()}
    assert set(records) == {1, 2, 3, 4, 5, 6}
    for page_id, _, html in rows:
        payload, record = (html or "").encode(), records[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.payload is None if page_id == 1 else bytes(record.payload) == payload
    assert [(r.record_type, r.refers_to) for r in (records[1], records[2], records[5])] == [
        ("revisit", 2), ("response", None), ("response", None)]
    one = archives.find_captures(spark.createDataFrame([("http://a.org/x?y",), ("http://none.org/",)], "url string"), index)
    assert one.count() == 2  # pages 1 and 5 share a key
    assert archives.url_key("http://www.a.org:80/X?y#z") == "org,a)/x?y"


def test_bounds_prove_out_all_but_the_best():
    rows = np.floor(256 * np.random.default_rng(3).normal(size=(3000, 24)) / 5)
    index = ImpactIndex(np.arange(3000), rows)
    for query in (0, 50, 100):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        left = index.possible(query, rows[query], 5)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(left)
        assert len(left) <= 20
