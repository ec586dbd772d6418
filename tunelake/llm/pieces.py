"""SentencePiece encoding and decoding with a relational lattice.

The distinct words of a block of texts are joined with the table of pieces; the matches are the edges
of the words' lattices, and a fold over them finds the path with the highest sum of piece scores
(Viterbi). Blocks are encoded where their texts lie, so nothing is shuffled. Characters without a
piece become byte pieces, so decoding gives back every text; only the mark for blanks itself, U+2581,
comes back as a blank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import read_table

#: The mark that stands for a blank.
BLANK = "▁"

#: Characters up to U+00BF that are no ASCII letters, and dashes, quotes and dots. Others count as letters.
_SIGNS = "\\x00-\\x09\\x0b-@\\[-`{-\u00bf\u2010-\u2027"

#: A run of letters or of signs, with the blanks before it. No piece reaches over such a border.
WORD = f"{BLANK}*(?:[^{BLANK}\\n{_SIGNS}]+|[{_SIGNS}]+)|{BLANK}+|\\n"

WORD_PATTERN = re.compile(WORD)

#: What stands between blanks, with the blanks before it.
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

#: Stands before each word in a row of characters. It is none itself.
BORDER = (1 << 21) - 1

#: Characters of the words whose lattices are built together, and of the texts that are encoded together.
LATTICE_CHARS = 1 << 17
BLOCK_CHARS = 1 << 20

#: Words and parts of texts that a task remembers from one block to the next.
REMEMBERED = 200_000


@dataclass
class PieceTable:
    """Pieces of a SentencePiece model: texts by id, scores of ordinary pieces, ids of bytes."""

    texts: list[str]
    scores: dict[int, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a model file that has byte pieces and leaves texts as they are (``identity``)."""
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        processor = SentencePieceProcessor(model_file=path)
        model.ParseFromString(processor.serialized_model_proto())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError(f"{path} rewrites texts before encoding; that is not supported")
        texts = [p.piece for p in model.pieces]
        scores = {i: p.score for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        if any("\n" in texts[i] or not re.fullmatch(WORD, texts[i]) for i in scores):
            raise ValueError(f"{path} has pieces that reach over words")
        return cls(texts, scores, [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def as_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text; control pieces stand for nothing."""
        meaning = [b""] * len(self.texts)
        for i in self.scores:
            meaning[i] = self.texts[i].replace(BLANK, " ").encode()
        for value, i in enumerate(self.byte_ids):
            meaning[i] = bytes([value])
        return meaning


class Lattice:
    """Finds the best pieces of many words at once.

    The words lie side by side as one row of characters, each after a border. The table of prefixes has
    every beginning of a piece, as a shorter one and a character more. Joining the row with it once for
    each length gives all pieces in all words, which are the edges of their lattices.
    """

    def __init__(self, pieces: PieceTable):
        number = {"": 0}
        for i in pieces.scores:
            for end in range(1, len(pieces.texts[i]) + 1):
                number.setdefault(pieces.texts[i][:end], len(number))
        known = {pieces.texts[i]: (i, score) for i, score in pieces.scores.items()}
        rows = sorted((number[text[:-1]] << 21 | ord(text[-1]), n, *known.get(text, (-1, 0.0))) for text, n in number.items() if text)
        keys, prefixes, ids, scores = zip(*rows)
        self.keys, self.prefixes, self.ids, self.scores = np.array(keys), np.array(prefixes), np.array(ids), np.array(scores)
        self.unknown = min(pieces.scores.values()) - 10
        self.byte_ids = pieces.byte_ids

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of the pieces of every word, as 32-bit numbers. No word may be empty."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        lasts = np.cumsum(sizes) - 1
        row = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        row[lasts - sizes + 1] = BORDER
        offsets = np.arange(len(row)) - np.repeat(lasts - sizes + 1, sizes)
        starts, ends, ids, scores = self._edges(row, offsets)
        best = self._best_edges(starts, ends, scores, offsets)
        on_path, at = np.zeros(len(row), bool), lasts
        while len(at):
            on_path[at] = True
            at = starts[best[at]]
            at = at[offsets[at] > 0]
        found = ids[best[on_path]]
        upto = np.cumsum(on_path)[lasts].tolist()
        packed = found.astype(np.int32).tobytes()
        encoded = [packed[4 * a : 4 * b] for a, b in zip([0, *upto[:-1]], upto)]
        for word in np.unique(np.searchsorted(upto, np.flatnonzero(found < 0), "right")).tolist():
            encoded[word] = self._spelled(encoded[word])
        return encoded

    def _edges(self, row: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(starts, ends, ids, scores) of every piece found in a word, by offset of the end, end and start.

        A character without a piece has an edge of its own, whose id is -1 less its code point.
        """
        starts, prefixes, length, edges = np.arange(len(row)), np.zeros(len(row), np.int64), 0, []
        while len(starts):
            length += 1
            inside = starts + length < len(row)
            starts, keys = starts[inside], prefixes[inside] << 21 | row[starts[inside] + length]
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[found] == keys
            starts, found = starts[hit], found[hit]
            piece = self.ids[found] >= 0
            edges.append((starts[piece], starts[piece] + length, self.ids[found[piece]], self.scores[found[piece]]))
            prefixes = self.prefixes[found]
        alone = offsets > 0
        alone[edges[0][1]] = False
        alone = np.flatnonzero(alone)
        edges.append((alone - 1, alone, -1 - row[alone], np.full(len(alone), self.unknown)))
        starts, ends, ids, scores = map(np.concatenate, zip(*edges[::-1]))  # the longest, which start first, go first
        order = np.argsort(offsets[ends] * len(row) + ends, kind="stable")
        return starts[order], ends[order], ids[order], scores[order]

    def _best_edges(self, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each place the last edge of the path to it with the highest score; of equal ones, the longest.

        Goes through all words together, one character after the other (Viterbi).
        """
        total, best = np.zeros(len(offsets)), np.zeros(len(offsets), np.int64)
        firsts = np.flatnonzero(np.diff(ends, prepend=-1))  # the first edge into each place
        counts = np.diff(firsts, append=len(ends))
        steps = np.flatnonzero(np.diff(offsets[ends[firsts]], prepend=0, append=0)).tolist()
        for a, b in zip(steps, steps[1:]):
            first, count = firsts[a:b], counts[a:b]
            edges = slice(first[0], first[-1] + count[-1])
            reached = total[starts[edges]] + scores[edges]
            highest = np.maximum.reduceat(reached, first - first[0])
            total[ends[first]] = highest
            top = np.flatnonzero(reached == np.repeat(highest, count))[::-1] + first[0]
            best[ends[top]] = top  # of several, the last one in this order stays
        return best

    def _spelled(self, packed: bytes) -> bytes:
        """The ids of a word, with characters without a piece as byte pieces."""
        spelled = ([i] if i >= 0 else [self.byte_ids[b] for b in chr(-1 - i).encode()] for i in np.frombuffer(packed, np.int32).tolist())
        return np.array([i for some in spelled for i in some], np.int32).tobytes()


class TextEncoder:
    """Encodes texts, and remembers the words it has met."""

    def __init__(self, lattice: Lattice, lattice_chars: int):
        self.lattice, self.lattice_chars = lattice, lattice_chars
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}  # what stands between blanks, with those before it

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text. Blanks always start a word, so only new parts between blanks are split into words."""
        if len(self.words) + len(self.parts) > REMEMBERED:
            self.words, self.parts = {}, {}
        texts = [PART.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        new = {part: WORD_PATTERN.findall(part) for part in set().union(*texts) - self.parts.keys()}
        self._learn(list(set().union(*new.values()) - self.words.keys()))
        self.parts.update((part, b"".join(map(self.words.__getitem__, words))) for part, words in new.items())
        return [np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), np.int32) for parts in texts]

    def _learn(self, words: list[str]) -> None:
        block = np.cumsum([len(word) for word in words]) // self.lattice_chars
        bounds = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(words)]
        for a, b in zip(bounds, bounds[1:]):
            self.words.update(zip(words[a:b], self.lattice.encode(words[a:b])))


def encode(docs: DataFrame, pieces: PieceTable, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Piece ids of every text: id, ids. Null gives null, an empty text no ids. With ``decode`` the text
    that the ids stand for follows, as :func:`decoded` gives it, made in the same pass.

    The segmentation is that of a unigram model with the scores of the piece table. Rows that
    repeat are encoded each for itself. Other columns are not read. A text is held whole in memory,
    so a task needs room for the longest.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    lattice_chars, text_of = LATTICE_CHARS, _decoder(pieces)

    def encode_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(Lattice(pieces), lattice_chars)
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARS):
                ids = pd.Series(encoder.encode(part.tolist()), part.index, object)
                found = pd.DataFrame({"id": batch["id"].loc[part.index], "ids": ids.where(batch["text"].notna(), None)})
                yield found.assign(decoded=found["ids"].map(text_of)) if decode else found

    columns = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInPandas(encode_blocks, f"{columns}, decoded string" if decode else columns)


def _decoder(pieces: PieceTable) -> Callable[[np.ndarray | None], str | None]:
    """The function from ids to their text."""
    meaning = pieces.as_bytes()
    join = lambda ids: b"".join(map(meaning.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")
    return lambda ids: None if ids is None else join(ids)


def decoded(ids: Column, pieces: PieceTable) -> Column:
    """The text that piece ids stand for; null for null."""
    text_of = _decoder(pieces)

    @F.pandas_udf("string")
    def text(all_ids: pd.Series) -> pd.Series:
        return all_ids.map(text_of)

    return text(ids)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids and decoded again: doc_id, n_pieces, ids, decoded.

    ``model`` is a SentencePiece model file; by default the one in the folder TOKENIZER_DIR names.
    """
    pieces = PieceTable.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode(read_table(spark, root, "documents"), pieces, decode=True)
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "decoded")
