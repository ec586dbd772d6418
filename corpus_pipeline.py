"""Preparation of a training corpus, from raw documents to piece ids.

Each stage takes (spark, docs, root) and returns what goes on. All but the last return the columns of
``documents``. Between stages the documents are written as Parquet to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.language import UNKNOWN, fit_language_model, predicted_language
from tunelake.llm.lines import without_repeated_lines
from tunelake.llm.mixing import mix_documents
from tunelake.llm.pieces import PieceTable, encode
from tunelake.llm.shingle_join import near_duplicate_classes
from tunelake.session import materialized
from tunelake.sources.tables import read_table


#: Score from which a text is more likely in its predicted language than in any other, whatever its label.
CERTAIN = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the language of each text, and leave out documents in no language.

    In no language are null texts and texts without letters. The classifier learns from the labels
    that are there. A label stays unless the text is clearly in another language; missing ones are
    predicted. If no document has a label to learn from, ``lang`` stays null.
    """
    model = fit_language_model(docs)
    found = docs.filter(F.col("text").rlike(r"\p{L}")).withColumn("_found", predicted_language(model, F.col("text")))
    guess = F.nullif("_found.lang", F.lit(UNKNOWN))
    return found.withColumn("lang", F.coalesce(F.when(F.col("_found.score") >= CERTAIN, guess), "lang", guess)).drop("_found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out that repeat an earlier one, and documents of which nothing else is left."""
    lines = without_repeated_lines(docs)
    kept = lines.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates.

    Every row is a document of its own: of rows that repeat an id, those with other texts stay. Rows
    without an id stay too, unless they are near duplicates of another document.
    """
    rows = materialized(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus/rows")
    classes = near_duplicate_classes(rows, "_row").join(rows.select("_row", "doc_id"), F.col("id") == F.col("_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = classes.groupBy("component").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the target weight of its language and source asks for.

    Each language of a source has a target of its own, so the main language doesn't crowd out others.
    Rows that repeat an id are taken together; each row without an id is a document of its own.
    """
    part = F.concat_ws("/", F.coalesce("lang", F.lit(UNKNOWN)), "source")
    parts = docs.withColumn("_part", part)
    if docs.filter("doc_id is null").isEmpty():
        return mix_documents(parts, source_col="_part").drop("_part")
    number = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    rows = materialized(parts.withColumn("_row", F.coalesce(F.col("doc_id").cast("string"), number)), "corpus/rows")
    return mix_documents(rows, id_col="_row", source_col="_part").drop("_row", "_part")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn the texts into piece ids: doc_id, ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs, PieceTable.load(model)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identify_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents under ``root``: doc_id and piece ids of the corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, root), f"corpus/{name}")
    return STAGES[-1][1](spark, docs, root)
