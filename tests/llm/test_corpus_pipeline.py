"""Stages of the corpus pipeline on documents with missing labels and ids, made up here."""

from pyspark.sql import functions as F

import corpus_pipeline
from tunelake.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], DOCS)


def test_unlabelled_documents_go_on(spark):
    docs = documents(spark, [(1, "A quiet morning", None), (2, None, None), (3, "12 - 34", None), (4, "今天", None)])
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_missing_languages_are_predicted(spark, root):
    docs = read_table(spark, root, "documents").filter(F.col("text").rlike("[a-z]"))
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    found = corpus_pipeline.identify_language(spark, hidden, root).select("doc_id", F.col("lang").alias("found"))
    right = docs.join(found, "doc_id").select("doc_id", (F.col("lang") == F.col("found")).alias("right")).collect()
    assert len(right) == docs.count()
    assert all(r.right for r in right if r.doc_id % 5 > 0)
    guessed = [r.right for r in right if r.doc_id % 5 == 0]
    assert sum(guessed) >= 0.95 * len(guessed) > 0


def test_missing_and_repeated_ids_lose_no_document(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(20))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (3, text("d")), (None, text("d"))]
    docs = documents(spark, [(i, t, "en") for i, t in rows])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, text("a")), (None, text("b")), (7, text("c")), (3, text("d"))]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_mixing_keeps_rows_without_an_id(spark):
    rows = [(i if i % 2 else None, f"some words of text {i}", None, "s", 20) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len({r.text for r in mixed if r.doc_id is None}) > 90 and len({r.text for r in mixed if r.doc_id}) > 90
    assert abs(len(mixed) - 300) <= 2 and mixed[0].asDict().keys() == set(docs.columns)


def test_wrong_labels_are_corrected(spark, root):
    docs = read_table(spark, root, "documents").filter(F.col("text").rlike("[a-z]"))
    # every fiftieth label is made wrong for this test
    wrong = F.when(F.col("lang") == "en", "fr").otherwise("en")
    mislabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 50 == 0, wrong).otherwise(F.col("lang")))
    found = corpus_pipeline.identify_language(spark, mislabelled, root).select("doc_id", F.col("lang").alias("found"))
    right = [r.right for r in docs.join(found, "doc_id").filter("doc_id % 50 = 0").select((F.col("lang") == F.col("found")).alias("right")).collect()]
    assert sum(right) >= 0.8 * len(right) > 0


def test_languages_of_a_source_are_mixed_to_their_own_targets(spark):
    docs = documents(spark, [(i, f"five words of text {i}", "de" if i % 2 else "en") for i in range(200)])
    taken = dict(corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect())
    assert abs(taken["de"] - 200) <= 2 and abs(taken["en"] - 100) <= 2
