"""Byte-pair encoding, hard negatives and whitening against libraries and brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tunelake.llm import byte_pairs, hard_negatives, whitening

NAN = float("nan")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def some_texts():
    """Texts made up of signs that meet every branch of the split pattern."""
    rng = random.Random(5)
    signs = ["a", "b", "th", "he", "e", " ", "  ", "'t", "'", "\n", "\t", "é", "漢", "🙂", "7", "९", ".,", "-", "　", "\0"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000)]
    return made + ["", " ", " a b", "a  b ", "<|endoftext|>", "ab" * 4000, "a" * 9999, "word " * 5000]


def test_token_ids_equal_the_library_and_decode_exactly(spark, ranks):
    texts = some_texts()
    library = tiktoken.Encoding("made", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 1, [2]) for i, t in enumerate(texts)], "doc_id long, text string, id int, ids array<int>")
    ids = byte_pairs.encode(docs, ranks)
    rows = ids.select("id", "ids", byte_pairs.decoded(ids["ids"], ranks).alias("raw")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(texts[row["id"]])
        assert bytes(row["raw"]) == texts[row["id"]].encode()


def test_merges_at_many_places_equal_merges_one_by_one(ranks, monkeypatch):
    words = {w for t in some_texts() for w in t.split(" ")}
    replay = byte_pairs.MergeReplay(ranks, byte_pairs.merge_pairs(ranks))
    at_once = replay.encode(words)
    monkeypatch.setattr(byte_pairs, "MANY_PLACES", 1 << 60)
    assert replay.encode(words) == at_once


def test_tokens_of_null_repeated_and_no_texts(spark, ranks):
    docs = spark.createDataFrame([(1, None), (2, "one"), (2, "one"), (None, "two")], "doc_id long, text string")
    found = sorted((r["id"] or 0, len(r["ids"])) for r in byte_pairs.encode(docs, ranks).collect())
    assert found == [(0, 1), (1, 0), (2, 1), (2, 1)]
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_document_tokens_digest_ids_and_text(spark, root, ranks):
    library = tiktoken.Encoding("made", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = byte_pairs.document_tokens(spark, root).collect()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def brute_negatives(rows, anchors, positives=5, negatives=3):
    out = set()
    for a, label, x in anchors:
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a and len(y) == len(x))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(a, positive, rank + 1, i, -score, -s) for rank, (i, s) in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("spread", [3, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(spread)
    rows = [(i, int(rng.integers(3)), rng.integers(-spread, spread, 5).astype(float).tolist()) for i in range(600)]
    rows += [(600 + i, 1, [1.0, 2.0, 3.0, 4.0, 5.0]) for i in range(40)] + [(700, 7, [1.0, 2.0]), (701, 7, [2.0, 2.0]), (702, 8, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "id long, label int, vec array<double>")
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors, vectors.filter("id % 20 = 0")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_negatives(rows, [r for r in rows if r[0] % 20 == 0])


def test_hard_negatives_of_odd_rows(spark):
    odd = [(1, 1, None), (2, None, [1.0]), (None, 1, [1.0]), (3, 1, [NAN]), (4, 1, [None]), (5, 1, []), (6, 1, [1.0]), (7, 1, [1.0]), (8, 2, [0.75])]
    df = spark.createDataFrame([(*row, "x") for row in odd + odd], "vec_id long, label int, e array<double>, vec string")
    vectors = hard_negatives.labelled_vectors(df, "vec_id", "label", "e")
    assert vectors.count() == 6
    found = hard_negatives.hard_negatives(vectors, vectors.filter("id = 6")).collect()
    assert {(r["anchor_id"], r["positive_id"], r["negative_id"], r["negative_score"]) for r in found} == {(6, 7, 8, 256 * 192)}
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors).count() == 0


def test_boxes_prune_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 4)) * 1000
    rows = np.floor(np.repeat(centres, 500, 0) + rng.normal(size=(20000, 4)))
    tree = hard_negatives.PackedTree(np.arange(20000), np.zeros(20000), rows)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.append(at)
            return np.asarray(self)[at]

    tree.rows = tree.rows.view(Counted)
    tree.search(centres[0], np.ones(20000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
    assert len(read) < len(tree.levels[0][0]) / 4


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(4)
    raw = rng.normal(size=(500, 20)) @ rng.normal(size=(20, 20))
    rows = [(i, x.tolist(), i) for i, x in enumerate(raw)] + [(1000 + i, raw[0].tolist(), 1) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>, id int")
    found = whitening.whiten(whitening.whole_vectors(df, "vec_id", "e")).toPandas()
    assert len(found) == 800 * 16 and set(found["n"]) == {500}
    x = np.floor(raw * 64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :16]
    got = found[found["id"] < 500].pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), (values / values.sum())[::-1][:16])
    whole = x.astype(int).tolist()
    apart = [sum((500 * v - s) ** 2 for v, s in zip(row, map(sum, zip(*whole)))) for row in whole]
    assert found[(found["component"] == 1) & (found["id"] < 500)].sort_values("id")["deviation"].tolist() == apart


def test_whitening_of_odd_rows(spark):
    odd = [(1, None), (2, [NAN, 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, [1e300, 1.0]), (6, [1.0]), (7, [])]
    good = [(None, [1.0, 2.0]), (9, [1.0, 3.0]), (9, [1.0, 3.0]), (10, [1.0, 5.0])]
    df = spark.createDataFrame(odd + good, "vec_id long, e array<double>")
    vectors = whitening.whole_vectors(df, "vec_id", "e")
    found = whitening.whiten(vectors).toPandas()
    assert len(found) == 4 and set(found["component"]) == {1} and set(found["n"]) == {3}
    assert whitening.whiten(vectors.filter("id = 9")).count() == 0
    assert whitening.whiten(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("matrix", [np.eye(9), np.ones((7, 7)), np.diag([3.0, 3, 2, 1, 1, 1, 0, 0]), np.array([[2.0]])])
def test_components_of_repeated_eigenvalues(matrix):
    k = min(5, len(matrix))
    values, axes = whitening.leading_components(matrix, k)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k])
    assert np.allclose(axes.T @ axes, np.eye(k)) and np.allclose(matrix @ axes, axes * values)
