"""Mixing of sources to target weights by pivotal rounding of copy counts.

Every source gets a target in words. A document's expected number of copies is its source's
target over its source's size. The whole part of it is certain; the fractional part is rounded in
pairs: words move at random from one document of a pair to the other until one of them stands at
a whole number of copies, and the other goes on to the next pair. Moves keep the words of a source
and, on average, every document's expected copies. So a source's taken words differ from its
target by less than one document. Groups of documents are folded side by side, and what each group
leaves open is folded again, as in a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.session import materialized
from tunelake.sources.tables import read_table

#: Documents folded in one group, on average.
GROUP_SIZE = 256

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    max_copies: float = 2.0,
) -> DataFrame:
    """Size and target of each source of ``sizes`` (source, size).

    Sources in code point order, null last, take the ``weights`` in turn, again and again. They
    share ``total_share`` of all sizes by weight, but none gets more than ``max_copies`` times its
    own size: what is above goes to the others by weight. The table worked on has one row per
    source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))))
    limit = F.col("source_size") * max_copies
    full_first = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) * total_share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(Window.partitionBy()) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    # words per unit of weight if all sources before this one are at their limit; it falls short of
    # a source's own limit from the first source on that stays below it
    levels = totals.withColumn("_weight", weight).withColumn("_limit", limit).withColumn("_level", level)
    below = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))
    shared = F.first(below, ignorenulls=True).over(
        full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("_shared", shared).select(
        "source",
        "source_size",
        F.least(F.col("_limit"), F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_limit"))).alias("target"),
    )


def _draw(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2**53))


def _open(doc: Column, part: Column) -> Column:
    return F.struct(doc["id"].alias("id"), doc["size"].alias("size"), part.alias("part"))


def _settled(doc: Column, extra: int) -> Column:
    return F.struct(doc["id"].alias("id"), F.lit(extra).alias("extra"))


def _pair(first: Column, second: Column, seed: int) -> Column:
    """Move words between two open documents until one is settled: (open, settled)."""
    gain, loss = (1 - first["part"]) * first["size"], first["part"] * first["size"]
    room, held = (1 - second["part"]) * second["size"], second["part"] * second["size"]
    up, down = F.least(gain, held), F.least(loss, room)
    result = lambda left, done: F.struct(left.alias("open"), done.alias("settled"))
    to_first = F.when(
        gain <= held, result(_open(second, second["part"] - up / second["size"]), _settled(first, 1))
    ).otherwise(result(_open(first, first["part"] + up / first["size"]), _settled(second, 0)))
    to_second = F.when(
        loss <= room, result(_open(second, second["part"] + down / second["size"]), _settled(first, 0))
    ).otherwise(result(_open(first, first["part"] - down / first["size"]), _settled(second, 1)))
    return F.when(_draw(first["id"], second["id"], F.lit(seed)) * (up + down) < down, to_first).otherwise(to_second)


def _fold(docs: Column, seed: int) -> Column:
    """Fold open documents pair by pair: the one left open, and those settled."""
    start = F.struct(
        F.get(docs, F.lit(0)).alias("open"),
        F.slice(F.transform(docs, lambda d: _settled(d, 0)), 1, 0).alias("settled"),
    )

    def step(state: Column, doc: Column) -> Column:
        pair = F.transform(F.array(doc), lambda d: _pair(state["open"], d, seed))[0]
        return F.transform(
            F.array(pair),
            lambda p: F.struct(p["open"].alias("open"), F.array_append(state["settled"], p["settled"]).alias("settled")),
        )[0]

    return F.aggregate(F.slice(docs, F.lit(2), F.greatest(F.size(docs) - 1, F.lit(0))), start, step)


def round_copies(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Round the expected copies of ``docs`` (id, source, size, expected): id, copies.

    ``id`` is unique, ``size`` above 0. Draws depend on ids and ``seed`` only, so reruns agree.
    A source with any share of all documents is spread over groups of about ``GROUP_SIZE``.
    """
    whole = F.floor("expected")
    part = F.col("expected") - whole
    certain = docs.filter(part == 0).select("id", whole.cast("int").alias("copies"))
    drawn = docs.filter(part > 0)
    groups = drawn.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / GROUP_SIZE).alias("_groups"))
    left = drawn.join(groups, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source",
        F.pmod(F.xxhash64("id", F.lit(seed)), F.col("_groups")).alias("group"),
        F.struct("id", F.col("size").cast("double").alias("size"), part.alias("part")).alias("doc"),
    )
    most = groups.agg(F.max("_groups")).first()[0] or 0
    settled = []
    while most:
        docs_in_order = F.sort_array(F.collect_list(F.struct(F.xxhash64("doc.id", F.lit(seed)).alias("h"), "doc")))
        folded = materialized(
            left.groupBy("source", "group")
            .agg(F.transform(docs_in_order, lambda x: x["doc"]).alias("docs"))
            .select("source", "group", _fold(F.col("docs"), seed).alias("fold")),
            "mixing",
        )
        settled.append(folded.select(F.explode("fold.settled").alias("s")).select("s.id", "s.extra"))
        left = folded.select("source", F.floor(F.col("group") / GROUP_SIZE).alias("group"), F.col("fold.open").alias("doc"))
        most = 0 if most == 1 else -(-most // GROUP_SIZE)
    last = left.select("doc.id", (_draw(F.col("doc.id"), F.lit(seed)) < F.col("doc.part")).cast("int").alias("extra"))
    extras = last
    for part_settled in settled:
        extras = extras.unionByName(part_settled)
    rounded = drawn.select("id", whole.cast("int").alias("_whole")).join(extras, "id")
    return certain.unionByName(rounded.select("id", (F.col("_whole") + F.col("extra")).alias("copies")))


def mixture_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: id, size, source, source_size, target, copies.

    Rows that share an id, null among them, count as one document: the longest of them. Documents
    without words have size 0 and are not taken. A null source is a source of its own. Other
    columns of ``docs`` are not read. An empty ``docs`` gives an empty result.
    """
    sizes = materialized(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            F.struct(word_count(F.col(f"`{text_col}`")).alias("size"), F.col(f"`{source_col}`").alias("source")).alias("doc"),
        )
        .groupBy("id")
        .agg(F.max("doc").alias("doc"))
        .select("id", "doc.source", "doc.size"),
        "mixing",
    )
    targets = materialized(source_targets(sizes, weights, total_share, max_copies), "mixing")
    with_targets = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["*"], "source_size", "target"
    )
    expected = with_targets.filter("size > 0").select(
        "id", "source", "size", (F.col("target") / F.col("source_size")).alias("expected")
    )
    copies = round_copies(expected, seed).withColumnRenamed("id", "_id")
    return with_targets.join(copies, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "id", "size", "source", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`mixture_copies` says.

    ``options`` are those of :func:`mixture_copies`. Columns stay as they are.
    """
    id_col = options.get("id_col", "doc_id")
    copies = mixture_copies(docs, **options).filter("copies > 0").select(F.col("id").alias("_mix_id"), F.col("copies").alias("_copies"))
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["_mix_id"]))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return joined.select(*(docs[c] for c in docs.columns), times.alias("_copy")).drop("_copy")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mix = mixture_copies(read_table(spark, root, "documents"))
    return mix.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("source_size"),
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
