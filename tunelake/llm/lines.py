"""Removal of repeated lines, also of those that differ by one edited word or character.

Equal lines are combined first. For the rest, every line gives one key per word: the hash of the line
without that word. Lines that are one edit apart (a word replaced, added or dropped) have such a key
in common, or one line equals the other without a word. So equal keys are joined, never lines with
lines, and each match is checked on the words themselves. The earliest line stays.

Two lines one edit apart agree in their first or in their second half. Only lines that share a half
with another line give keys, which spares nearly all of them without losing a match.

In a line of few words, one word is much of what it says. Such lines, and those in scripts without
blanks, are compared in the same way by their characters. Their numbers must agree, since one digit
makes another date or amount.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.key_filter import maybe_among
from tunelake.session import materialized
from tunelake.sources.tables import read_table

#: Lines with fewer words are compared by characters: one word is much of a short line.
MIN_WORDS = 8

#: Lines of few words and fewer characters are removed only if they are equal: "Yes." is not "Yet.".
MIN_CHARACTERS = 8

_BLOCK = 256


def _words(line: Column) -> Column:
    """Words between ASCII white space. Most lines have single blanks only, which split much faster."""
    other = line.startswith(" ") | line.endswith(" ") | line.contains("  ")
    for space in "\t\v\f\r":
        other |= line.contains(space)
    return F.when(other, F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")).otherwise(F.split(line, " "))


def _sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it, in blocks to stay linear."""
    zero = F.array(F.lit(0).cast("long"))
    grow = lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x)
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int"))
    within = F.transform(starts, lambda b: F.aggregate(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)), zero, grow))
    before = lambda blocks: F.aggregate(blocks, zero, lambda sums, b: grow(sums, F.element_at(b, -1)))
    shifted = lambda blocks: F.zip_with(
        blocks,
        F.slice(before(blocks), F.lit(1), F.size(blocks)),
        lambda sums, start: F.transform(F.slice(sums, F.lit(1), F.size(sums) - 1), lambda x: x + start),
    )
    return F.flatten(F.transform(F.array(within), shifted)[0])


def _halves(line: Column, n: Column, part: Callable[..., Column]) -> Column:
    """Hashes of the first and second half, for this length ``n`` and for one less."""
    keys = []
    for shorter in (0, 1):
        m = n - shorter
        half = F.floor(m / 2).cast("int")
        keys += [F.xxhash64(F.lit(0), m, part(line, F.lit(1), half)), F.xxhash64(F.lit(1), m, part(line, n - half + 1, half))]
    return F.array(*keys)


def _variants(lines: DataFrame) -> DataFrame:
    """(at, gap, key) of each line of (at, kind, units): gap 0 is the line itself, gap i lacks unit i.

    Only lines of the same kind have keys in common.
    """
    at_place = lambda shift: F.transform("units", lambda w, i: F.shiftrightunsigned(F.xxhash64(w, i - shift), 24))
    hashed = lines.select("at", "kind", at_place(0).alias("own"), at_place(1).alias("moved"))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda s, x: s + x)
    summed = hashed.select(
        "at",
        "kind",
        "moved",
        F.size("own").alias("n"),
        total("own").alias("whole"),
        total("moved").alias("rest"),
        _sums_before(F.zip_with("own", "moved", lambda a, b: a - b)).alias("before"),
    )
    gaps = F.zip_with("before", "moved", lambda b, m: F.xxhash64("kind", F.col("n") - 1, F.col("rest") + b - m))
    keys = F.concat(F.array(F.xxhash64("kind", "n", "whole")), gaps)
    return summed.select("at", F.posexplode(keys).alias("gap", "key"))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether arrays differ by at most one element replaced, added or dropped."""
    longer = F.when(F.size(a) >= F.size(b), a).otherwise(b)
    shorter = F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.array_position(F.transform(shorter, lambda w, i: w != F.get(longer, i)), F.lit(True)).cast("int")
    first = F.when(differs == 0, F.size(shorter) + 1).otherwise(differs)
    rest = F.slice(longer, first + 1, F.size(longer))
    gap = F.size(longer) - F.size(shorter)
    return (
        F.when(gap == 1, rest == F.slice(shorter, first, F.size(shorter) + 1))
        .when(gap == 0, rest == F.slice(shorter, first + 1, F.size(shorter) + 1))
        .otherwise(False)
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, place) of every line that repeats an earlier one; places count from 0.

    Lines are in order of id, then place. Blank lines never repeat. Lines are compared by their
    words, so white space does not matter. A line also repeats another if one word differs and both
    have ``MIN_WORDS``; or, if one of them has fewer, if one character differs that is no part of a
    number and both have ``MIN_CHARACTERS``.
    """
    raw = docs.select(F.col(f"`{id_col}`").alias("id"), F.posexplode(F.split(F.col(f"`{text_col}`"), "\n")).alias("place", "line"))
    # lines of just MIN_WORDS are compared both ways: a blank more or less makes them of a shorter line
    short = F.when(F.size("words") <= MIN_WORDS, F.array_join("words", " "))
    split = lambda some: some.select("id", "place", _words(F.col("line")).alias("words")).withColumn("short", short)
    by_word, by_character = F.size("words") >= MIN_WORDS, F.length("short") >= MIN_CHARACTERS
    either = lambda words, characters: F.array_compact(F.array(F.when(by_word, words), F.when(by_character, characters)))
    halves = either(_halves(F.col("words"), F.size("words"), F.slice), _halves(F.col("short"), F.length("short"), F.substring))
    keyed = materialized(
        split(raw.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))).select(
            F.struct("id", "place").alias("at"),
            F.xxhash64("words").alias("line"),
            F.hash("words").alias("check"),
            F.flatten(halves).alias("halves"),
        ),
        "lines",
    )
    distinct = materialized(
        keyed.groupBy("line", "check").agg(F.min("at").alias("first"), F.count("*").alias("copies"), F.max("halves").alias("halves")),
        "lines",
    )

    halves = distinct.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    near_lines = halves.join(shared, "half").select("first.id", "first.place").distinct()
    numbers = F.trim(F.regexp_replace("short", r"\P{Nd}+", " "))
    form = lambda kind, units: F.struct(kind.alias("kind"), units.alias("units"))
    forms = either(form(F.lit(0).cast("long"), F.col("words")), form(F.xxhash64(numbers), F.split("short", "")))
    candidates = materialized(
        split(maybe_among(raw, ["id", "place"], near_lines))
        .select("id", "place", F.explode(forms).alias("form"))
        .select(F.struct("id", "place", "form.kind").alias("at"), "form.kind", "form.units"),
        "lines",
    )

    same_key, same_gap = Window.partitionBy("key"), Window.partitionBy("key", "gap")
    met = _variants(candidates).select(
        "at",
        F.when(F.col("gap") > 0, F.min("at").over(same_gap)).alias("replaced"),
        F.when(F.col("gap") > 0, F.min(F.when(F.col("gap") == 0, F.col("at"))).over(same_key)).alias("dropped"),
        F.when(F.col("gap") == 0, F.min(F.when(F.col("gap") > 0, F.col("at"))).over(same_key)).alias("added"),
    )
    pairs = met.select("at", F.explode(F.array("replaced", "dropped", "added")).alias("earlier")).filter("earlier < at").distinct()
    units = lambda name: candidates.select(F.col("at").alias(name), F.col("units").alias(f"{name}_units"))
    near = (
        pairs.join(units("at"), "at")
        .join(units("earlier"), "earlier")
        .filter(_one_edit_apart(F.col("at_units"), F.col("earlier_units")))
        .select(F.struct("at.id", "at.place").alias("first"), F.lit(True).alias("near"))
        .distinct()
    )
    gone = distinct.select("line", "check", "first", "copies").join(near, "first", "left").filter("copies > 1 or near")
    return (
        keyed.select("at", "line", "check")
        .join(gone, ["line", "check"])
        .filter("near or at <> first")
        .select("at.id", "at.place")
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and the number taken: lines_removed.

    All rows stay, with an empty text if every line repeats an earlier one. Null and empty texts
    stay as they are. Rows that share an id are treated alike. Other columns are kept as they are.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy(F.col("id").alias("_id")).agg(F.collect_set("place").alias("_gone"))
    lines = F.split(F.col(f"`{text_col}`"), "\n")
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.array_join(F.transform(F.array_except(places, F.col("_gone")), lambda i: F.get(F.col("_lines"), i)), "\n")
    joined = docs.drop("lines_removed").join(gone, F.col(f"`{id_col}`") == F.col("_id"), "left")
    return (
        joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), lines))
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(f"`{text_col}`")).otherwise(kept))
        .withColumn("lines_removed", F.coalesce(F.array_size("_gone"), F.lit(0)))
        .drop("_id", "_gone", "_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: doc_id, lines_removed, text."""
    return without_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "lines_removed", "text")
