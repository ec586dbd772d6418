"""Near-duplicate documents: an exact Jaccard join on word n-grams with prefix filtering.

Each document is the set of its 5-word shingles. The shingles are put in one global order, rare ones
first. Two similar sets must share a shingle within their first few (the prefix), so only
documents that meet in a prefix shingle are compared. Their sizes (length filter) and the places of
the shared shingle (positional filter) rule out most pairs before any text is fetched; a cheap split
of the sets (suffix filter) rules out more before they are intersected exactly.

Groups of copies do not explode into pairs. Documents with equal sets are one node. Within a prefix
shingle every document is first compared with two others only: the one before it and the one with
the most widespread shingles, which is the likely original of a group of edited copies. Documents so
linked form classes, and then only pairs from different classes are compared, each once. A parity
sketch of each set bounds the difference of two sets from below, so that most pairs that are not linked
are never made. The classes are exactly those of the full join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.window import Window

from tunelake.llm.components import connected_components
from tunelake.llm.key_filter import maybe_among
from tunelake.session import materialized
from tunelake.sources.tables import read_table

#: Words of a shingle, and the similarity from which documents are linked, in percent.
SHINGLE_WORDS = 5
SIMILARITY = 75

#: Rounds in which random neighbours are compared before all remaining pairs are.
MIXED_ROUNDS = 1

#: Counters of the shingle frequencies. Shingles that share a counter are ordered by hash.
COUNTERS = 1 << 20
_COUNTER_BLOCKS = 16

#: 64-bit words of a set's parity sketch. It tells sets of up to about 1,000 shingles apart.
SKETCH_WORDS = 8

#: Documents of one shingle that are compared with the others in one task.
COMPARED_TOGETHER = 8192


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's shingles.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle; null and texts without words have none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(grams)]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _sketch(shingle_set: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of a set's shingles fall on each place.

    Shared shingles cancel out where two sketches differ, so two sets differ in at least as many
    shingles as their sketches do in bits.
    """
    places = (shingle_set >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, digest and sketch of each set; at the end of the partition its shingle counts, in blocks."""
    counts = np.zeros(COUNTERS, np.int32)
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        for s in sets:
            np.add.at(counts, (s % np.uint64(COUNTERS)).astype(np.int64), 1)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        sketches = [_sketch(s) for s in sets]
        yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "block": -1, "bytes": digests, "sketch": sketches})
    if counts.any():
        blocks = [c.tobytes() for c in np.split(counts, _COUNTER_BLOCKS)]
        yield pd.DataFrame({"id": -1, "n": 0, "block": range(_COUNTER_BLOCKS), "bytes": blocks, "sketch": None})


def _summed(block: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(b, np.int32).astype(np.int64) for b in block["bytes"])
    return pd.DataFrame({"block": block["block"][:1], "bytes": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})


def _overlap(n: Column, m: Column) -> Column:
    """Shared shingles that two sets of these sizes need to be linked."""
    return F.ceil((n + m) * SIMILARITY / (100 + SIMILARITY))


def _may_link(a: str, b: str) -> Column:
    """Length and positional filter for a shared shingle, where ``a`` is the smaller set.

    Places count from 0. A linked pair passes at its first shared shingle, so no pair is lost.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    return (n * 100 >= m * SIMILARITY) & (F.least(n - i, m - j) >= _overlap(n, m))


def _linked(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity, after a suffix filter."""
    need = -(-(len(x) + len(y)) * SIMILARITY // (100 + SIMILARITY))
    middle = y[len(y) // 2] if len(y) else 0
    cut = np.searchsorted(x, middle)
    if min(cut, len(y) // 2) + min(len(x) - cut, len(y) - len(y) // 2) < need:
        return False
    return len(np.intersect1d(x, y, assume_unique=True)) >= need


@F.pandas_udf(BooleanType())
def _similar(first: pd.Series, second: pd.Series) -> pd.Series:
    known: dict[str, np.ndarray] = {}

    def of(text: str) -> np.ndarray:
        if text not in known:
            if len(known) > 256:
                known.clear()
            known[text] = shingles(text)
        return known[text]

    return pd.Series([_linked(of(a), of(b)) for a, b in zip(first, second)], dtype=bool)


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are linked. Only texts of documents in pairs move."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = materialized(maybe_among(docs, ["id"], used), "shingle_join")
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("_first"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("_second"))
    return pairs.join(first, "a").join(second, "b").filter(_similar("_first", "_second")).select("a", "b")


def _between_classes(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Postings of the shingles that documents of different classes share."""
    known = shared.select("shingle", "id", "n", "place").join(classes, "id", "left")
    known = known.withColumn("component", F.coalesce("component", "id"))
    mixed = known.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts")
    )
    return materialized(known.join(mixed.filter("low <> high").select("shingle", "parts"), "shingle"), "shingle_join")


def _neighbours(rows: DataFrame, seed: int) -> DataFrame:
    """Pairs (a, b) of different classes that follow each other in a random order of a shingle."""
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("id", "shingle", F.lit(seed)), "id")
    own = F.struct("n", "id", "place", "component")
    met = rows.select(own.alias("own"), F.lag(own).over(order).alias("previous")).filter("own.component <> previous.component")
    met = met.select(F.least("own", "previous").alias("x"), F.greatest("own", "previous").alias("y")).filter(_may_link("x", "y"))
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _all_pairs(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes that share a shingle and may be linked.

    The documents of a frequent shingle are dealt into parts, each compared in a task of its own.
    """
    rows = rows.join(sketches, "id")
    own_part = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    every_part = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    smaller = (F.col("x.n") < F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.id") < F.col("y.id")))
    together = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part"))
    apart = F.col("x.component") != F.col("y.component")
    differing = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS))
    total = F.col("x.n") + F.col("y.n")
    close = differing <= total - 2 * _overlap(F.col("x.n"), F.col("y.n"))
    met = own_part.alias("x").join(every_part.alias("y"), together & apart & smaller & _may_link("x", "y") & close)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of every document: id, n_shingles, component (the smallest id of the class).

    Documents are linked from a Jaccard similarity of 0.75 on; classes are the documents
    reachable by links. Documents without words stand alone. Ids are integers; rows that
    repeat an id stand for one node each time. Other columns are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    profiles = materialized(docs.mapInPandas(_profiles, "id long, n long, block int, bytes binary, sketch array<long>"), "shingle_join")
    sets = profiles.filter("block = -1").select("id", "n", F.col("bytes").alias("digest"))
    sums = profiles.filter("block >= 0").select("block", "bytes").groupBy("block").applyInPandas(_summed, "block int, bytes binary")
    counts = np.concatenate([np.frombuffer(b, np.int32) for b in sums.toPandas().sort_values("block")["bytes"]] or [np.zeros(COUNTERS, np.int32)])

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, sizes, spread = [], [], []
            for text in batch["text"]:
                s = shingles(text)
                seen = counts[(s % np.uint64(COUNTERS)).astype(np.int64)]
                rare_first = s[np.lexsort((s, seen))]
                length = len(s) + (-len(s) * SIMILARITY // 100) + (len(s) > 0)
                found.append((rare_first[:length] >> np.uint64(20)).astype(np.int64))
                sizes.append(len(s))
                spread.append(np.log2(np.maximum(seen, 1)).mean() if len(s) else 0.0)
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "spread": spread, "prefix": found})

    nodes = sets.filter("n > 0").groupBy("digest").agg(F.min("id").alias("node"), F.first("n").alias("n"))
    nodes = materialized(nodes, "shingle_join")
    # a copy that slips through this filter is linked to its node like any similar document
    postings = (
        maybe_among(docs, ["id"], nodes.select(F.col("node").alias("id")))
        .mapInPandas(prefixes, "id long, n int, spread float, prefix array<long>")
        .select("id", "n", "spread", F.posexplode("prefix").alias("place", "shingle"))
    )
    # within a shingle, each meets the one with the most widespread shingles and the previous one
    by_spread = Window.partitionBy("shingle").orderBy(F.col("spread").desc(), "id")
    posting = F.struct("n", "id", "place")
    shared = materialized(
        postings.select(
            "shingle",
            "id",
            "n",
            "place",
            F.first(posting).over(by_spread).alias("hub"),
            F.lag(posting).over(by_spread).alias("previous"),
            F.lead("id").over(by_spread).alias("next"),
        ).filter("previous is not null or next is not null"),
        "shingle_join",
    )
    met = shared.select(F.struct("n", "id", "place").alias("own"), F.explode(F.array("hub", "previous")).alias("other"))
    met = met.filter("other.id <> own.id").select("own", "other", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    met = met.filter(_may_link("x", "y"))
    first_pairs = materialized(
        met.select(F.least("own.id", "other.id").alias("a"), F.greatest("own.id", "other.id").alias("b")).distinct(), "shingle_join"
    )
    links = materialized(_verified(docs, first_pairs), "shingle_join")
    classes = connected_components(links)

    sketches = profiles.filter("n > 0").select("id", "sketch")
    tried = first_pairs
    for attempt in range(MIXED_ROUNDS + 1):
        # what is left are pairs of different classes. Neighbours in a random order, another one for
        # each shingle, join what is left of large groups; then all remaining pairs are compared
        rows = _between_classes(shared, classes)
        pairs = _all_pairs(rows, sketches) if attempt == MIXED_ROUNDS else _neighbours(rows, attempt)
        pairs = materialized(pairs.join(tried, ["a", "b"], "left_anti"), "shingle_join")
        found = materialized(_verified(docs, pairs), "shingle_join")
        tried = tried.unionByName(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = connected_components(links)

    by_node = nodes.join(classes, F.col("node") == F.col("id"), "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "node").alias("component")
    )
    return sets.join(by_node, (F.col("digest") == F.col("_digest")) & (F.col("n") > 0), "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, n_shingles, component_id."""
    return near_duplicate_classes(read_table(spark, root, "documents")).toDF("doc_id", "n_shingles", "component_id")
