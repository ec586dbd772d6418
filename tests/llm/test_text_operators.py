"""Text operators against brute force, held-out labels and round trips, on rows made up here."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tunelake.llm import language, lines, mixing, pieces, shards, shingle_join, toxicity

DOCS = "doc_id long, text string, lang string, source string, n long, id string"
ODD = [(900, None), (901, ""), (902, " \n\n "), (903, "12 - 34"), (904, "one"), (904, "one")]


def frame(spark, rows):
    """Documents with extra columns whose names clash with names that operators use."""
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in rows], DOCS)


def near_lines(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) >= lines.MIN_WORDS:
        return one_edit_apart(a, b)
    a, b = " ".join(a), " ".join(b)
    return min(len(a), len(b)) >= lines.MIN_CHARACTERS and re.findall(r"\d+", a) == re.findall(r"\d+", b) and one_edit_apart(a, b)


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") for _ in range(rng.choice([3, 8, 9, 12, 600]))] for _ in range(20)]
    docs = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(1, 4)):
            words, at = list(rng.choice(base)), 1
            change = rng.random()
            if change < 0.3:
                words[at] = rng.choice("xyz")
            elif change < 0.5:
                del words[at]
            elif change < 0.7:
                words.insert(at, rng.choice("xyz"))
            text.append(" ".join(words))
        docs.append((i, "\n".join(text)))
    docs += ODD[:4]
    known = [((i, p), l.split()) for i, t in docs if t for p, l in enumerate(t.split("\n")) if l.split()]
    expected = {at for n, (at, words) in enumerate(known) if any(near_lines(words, w) for _, w in known[:n])}
    df = frame(spark, docs)
    assert {tuple(r) for r in lines.repeated_lines(df).collect()} == expected
    cleaned = {r.doc_id: r for r in lines.without_repeated_lines(df).collect()}
    assert len(cleaned) == len(docs)
    assert cleaned[900].text is None and cleaned[901].text == "" and cleaned[902].text == " \n\n "
    for i, text in docs[:60]:
        kept = [l for p, l in enumerate(text.split("\n")) if (i, p) not in expected]
        assert cleaned[i].text == "\n".join(kept)
    assert lines.without_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_repeat_if_one_character_differs(spark):
    again = [
        ("The thertion.", "The, thertion."),
        ("one two three four five six seven", "one two three four five six sev en"),
        ("今天的天气非常好我们去公园散步吧", "今天的天气非常好我们去公园散步"),
        ("𝒜𝒷𝒸 is a script", "𝒜𝒷𝒹 is a script"),
        ("Page 12 of it", "Page 12 of it."),
    ]
    other = [
        ("The red house", "The old house"),
        ("Signed 2021-01-03", "Signed 2021-01-04"),
        ("It cost 12.5", "It cost 125"),
        ("Yes.", "Yet."),
        ("{", "}"),
        ("a b c d e f g h", "abcdefgh"),
    ]
    df = frame(spark, [(i, "\n".join(pair)) for i, pair in enumerate(again + other)])
    assert {tuple(r) for r in lines.repeated_lines(df).collect()} == {(i, 1) for i in range(len(again))}


def test_sketches_never_differ_more_than_their_sets():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(2000)]
    for size in (5, 60, 400, 2000):
        for changes in (0, 1, 5, 40):
            other = list(words[:size])
            for _ in range(changes):
                other[rng.randrange(size)] = f"new{rng.random()}"
            a, b = (shingle_join.shingles(" ".join(w)) for w in (words[:size], other))
            bits = sum(int(x).bit_count() for x in (shingle_join._sketch(a) ^ shingle_join._sketch(b)).view("uint64"))
            assert bits <= len(set(a.tolist()) ^ set(b.tolist()))
            assert bits > 0 or changes == 0


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 40, 80]))] for _ in range(8)]
    docs = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["new", "other"])
        docs.append((i, " ".join(words)))
    long = [f"v{rng.randrange(5000)}" for _ in range(6000)]
    docs += [(200, " ".join(long)), (201, " ".join(long[:3000] + ["new"] + long[3000:])), (202, " ".join(long[:3000]))]
    docs += ODD[:5]
    sets = {}
    for i, text in docs:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.n_shingles, r.component) for r in shingle_join.near_duplicate_classes(frame(spark, docs)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert shingle_join.near_duplicate_classes(frame(spark, docs).limit(0)).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(7)
    df = frame(spark, [(i, "w " * rng.choice([1, 5, 50, 900])) for i in range(700)] + ODD).cache()
    rows = mixing.mixture_copies(df).collect()
    assert sorted(rows) == sorted(mixing.mixture_copies(df.repartition(5)).collect())
    by_source = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        words, target, longest = by_source.get(r.source, (0, r.target, 0))
        by_source[r.source] = (words + r.copies * r.size, target, max(longest, r.size))
    for words, target, longest in by_source.values():
        assert abs(words - target) <= longest
    total = sum(r.size for r in rows)
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert mixing.mix_documents(df).columns == df.columns
    assert mixing.mix_documents(df.limit(0)).count() == 0


def test_shards_are_even_and_stable():
    owners = shards.slot_owners(tuple("abcdefg"), 10_007)
    counts = [owners.count(s) for s in "abcdefg"]
    assert max(counts) - min(counts) <= 1
    without = shards.slot_owners(tuple("abcdef"), 10_007)
    moved = sum(a != b for a, b in zip(owners, without) if a != "g")
    assert moved < 0.1 * len(owners)


def test_every_row_gets_one_shard(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (None, "x")], "doc_id long, shard string")
    placed = shards.place_on_shards(df, "doc_id", ("a", "b"), 101).collect()
    assert len(placed) == 4 and {r.shard for r in placed} <= {"a", "b"}
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1


def test_language_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, root).filter("held_out").join(truth, "doc_id").filter("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_profiles_stay_on_the_executors(spark, monkeypatch):
    rows = [(i, f"{word} {i}", lang) for i in range(20) for word, lang in (("the house", "en"), ("das haus", "de"), ("la casa", "es"))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(type(labelled), "toPandas", lambda _: pytest.fail("profiles are collected"))
    model = language.fit_language_model(labelled)
    assert [model.predict(text)[0] for text in ("the house", "das haus", "la casa")] == ["en", "de", "es"]


def test_language_of_texts_without_letters():
    model = language.LanguageModel({"x": ["aa"]})
    assert model.predict(None) == model.predict("") == model.predict("12 .") == ("und", 0.0)
    assert model.predict("word") == ("aa", 1.0)


def test_toxicity_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_severity_model(docs, labels.filter("doc_id % 2 = 0"))
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = docs.join(labels.filter("doc_id % 2 = 1").select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    graded = graded.select("truth", toxicity.severity(model, F.col("text")).alias("s"))
    rates = {r.truth: r.found for r in graded.groupBy("truth").agg(F.avg(F.col("s.toxic").cast("int")).alias("found")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01, rates
    assert not model.probabilities(None)[0] > 0.5


def test_pieces_decode_to_the_text_and_agree_with_the_library(spark):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = pieces.PieceTable.load(path)
    texts = ["The quick brown fox, again.", "  a  b\n\n\tc", "x" * 1000 + " 日本語🙂 é", "Où est la bibliothèque"]
    rng = random.Random(2)
    texts += ["".join(rng.choices("etaoinshrdlu", k=1000)), " " * 40 + "the end" + " " * 300, "=" * 700 + "the" * 300]
    df = frame(spark, [*enumerate(texts), *ODD])
    rows = pieces.encode(df, table).withColumn("back", pieces.decoded(F.col("ids"), table)).collect()
    assert sorted((r.id, r.back or "") for r in rows) == sorted((i, t or "") for i, t in [*enumerate(texts), *ODD])
    assert pieces.encode(df.limit(0), table).count() == 0
    # the same pieces and scores as a unigram model, whose encoding is a Viterbi search too
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    by_id = {r.id: list(r.ids) for r in rows if r.ids is not None}
    assert [by_id[i] for i in (0, 3, 4)] == [library.encode(texts[i]) for i in (0, 3, 4)]


def test_texts_are_encoded_without_a_shuffle(spark):
    table = pieces.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(frame(spark, [(1, "the end"), (2, None), (2, ""), (3, "the end")]), table)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    found = [(r.id, r.ids) for r in encoded.collect()]
    assert found[1:3] == [(2, None), (2, [])] and found[0][1] == found[3][1] != []
    texts = pieces.encode(frame(spark, [(1, "the end"), (2, None), (2, "")]), table, decode=True)
    assert [r.decoded for r in texts.collect()] == ["the end", None, ""]


def test_long_words_take_the_same_path(spark, monkeypatch):
    table = pieces.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(4)
    df = frame(spark, [(i, "".join(rng.choices("aeinst é=", k=200))) for i in range(60)])
    joined = sorted(tuple(r) for r in pieces.encode(df, table).collect())
    monkeypatch.setattr(pieces, "LATTICE_CHARS", 3)
    assert sorted(tuple(r) for r in pieces.encode(df, table).collect()) == joined
