"""Language identification in two steps: language family first, then the language within it.

A text is profiled by its hashed letter pairs and triples. Linear classifiers tell the families
apart; within the chosen family, one linear support vector machine per pair of languages votes.
Closely related languages are so separated by machines that saw nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.session import materialized
from tunelake.sources.tables import read_table

#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "pa", "ur", "ne"),
}

#: Hashed letter pairs and triples of a profile.
FEATURES = 4096

#: Label of texts without any letter.
UNKNOWN = "und"

_BLOCK = 1 << 20  # characters profiled at once


_NOT_LETTERS = re.compile(r"[\W\d_]+")


def profile(text: str | None) -> np.ndarray | None:
    """Unit vector of the letter pairs and triples of a whole text; None if it has no letter."""
    if not text:
        return None
    if not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(FEATURES)
    for start in range(0, len(text), _BLOCK):
        part = _NOT_LETTERS.sub(" ", text[max(0, start - 2) : start + _BLOCK].lower())
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs, triples):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes weighted alike): weights, bias."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead, momentum, rate = w.copy(), 1.0, 0.25  # rows have unit length, so the gradient is 4-Lipschitz
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = -2 * share * y * slack
        grad = np.append(x.T @ pull, pull.sum()) + penalty * np.append(ahead[:-1], 0)
        new = ahead - rate * grad.astype(np.float32)
        faster = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        w, momentum = new, faster
    return w


def _sure(margin: float) -> float:
    return 1 / (1 + np.exp(-4 * float(np.clip(margin, -20, 20))))


@dataclass
class LanguageModel:
    """Fitted classifiers: families of languages, and the machines between and within them."""

    families: dict[str, list[str]]
    of_family: dict[str, np.ndarray] = field(default_factory=dict)
    of_pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence in [0, 1]; ``und`` with 0 for null or a text without letters."""
        x = profile(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        sure = {f: _sure(x @ w[:-1] + w[-1]) for f, w in self.of_family.items()} or {next(iter(self.families)): 1.0}
        family = max(sorted(sure), key=sure.get)
        languages = self.families[family]
        votes = dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            w = self.of_pair[a, b]
            p = _sure(x @ w[:-1] + w[-1])
            votes[a] += p
            votes[b] += 1 - p
        best = max(languages, key=votes.get)
        within = votes[best] / (len(languages) - 1) if len(languages) > 1 else 1.0
        return best, sure[family] * within


def fit_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", sample_rows: int = 6000
) -> LanguageModel:
    """Learn from at most ``sample_rows`` labelled texts, shared evenly by the languages.

    The sample is drawn by a hash of the key, so it is the same on every run. Rows without a
    label or without letters teach nothing. Without any usable row every text is ``und``.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}  # one row per language
    if not counts:
        return LanguageModel({})
    each = max(1, sample_rows // len(counts))
    draw = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 1.5 * each / n))))
    drawn = rows.filter(draw < share[F.col(lang_col)])

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["text"].map(profile)
            batch = batch.assign(x=found.map(lambda x: None if x is None else x.astype(np.float16).tobytes()))
            yield batch.loc[batch["x"].notna(), ["lang", "x"]]

    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        drawn.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw"))
        .withColumn("n", first)
        .filter(F.col("n") <= each)
        .select("lang", "text")
        .mapInPandas(profiles, "lang string, x binary")
    )
    sample = materialized(sample, "language/profiles")
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for (code,) in sorted(sample.select("lang").distinct().collect()):  # one row per language
        families.setdefault(family_of.get(code, code), []).append(code)
    model = LanguageModel(families)
    if len(families) > 1:
        model.of_family = fit_machines(sample, {family: (codes, sum(families.values(), [])) for family, codes in families.items()})
    pairs = {(a, b): ([a], [a, b]) for codes in families.values() for a, b in combinations(codes, 2)}
    model.of_pair = fit_machines(sample, pairs)
    return model


def fit_machines(sample: DataFrame, machines: dict) -> dict:
    """Weights of the machines, by their keys. Each has the languages to find, and all that it learns from.

    A machine is fitted in a task of its own, and only weights come back; profiles take far more room.
    """
    if not machines:
        return {}
    keys = list(machines)
    of_lang = F.array_compact(F.array(*(F.when(F.col("lang").isin(machines[key][1]), F.lit(i)) for i, key in enumerate(keys))))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lang", "x"])
        x = np.empty((len(rows), FEATURES), np.float32)
        for i, one in enumerate(rows["x"]):
            x[i] = np.frombuffer(one, np.float16)
        machine = rows["machine"].iloc[0]
        weights = fit_svm(x, rows["lang"].isin(machines[keys[machine]][0]).to_numpy())
        return pd.DataFrame({"machine": [machine], "weights": [weights.tobytes()]})

    fitted = sample.withColumn("machine", F.explode(of_lang)).groupBy("machine").applyInPandas(fit, "machine int, weights binary")
    weights = {row["machine"]: np.frombuffer(row["weights"], np.float32) for row in fitted.collect()}
    return {key: weights[i] for i, key in enumerate(keys)}


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of each text, from the whole text and nothing else."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score.

    The model learns from documents that are not held out, so accuracy can be measured on the
    others.
    """
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(model, F.col("text")).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
