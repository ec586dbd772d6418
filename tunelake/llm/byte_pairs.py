"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

The distinct words of a block of texts lie side by side as one row of tokens, bytes at first. An
inverted index keeps, for every merge, the places where its pair of tokens stands. The merges are
applied in rank order, each at all of its places, and only the pairs next to a merged one are looked
up anew. Blocks are encoded where their texts lie, so nothing is shuffled. Decoding joins the bytes
of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.tables import read_table

#: Splits a text into the words that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of the texts whose new words are merged together.
BLOCK_CHARS = 4 << 20

#: Characters of words in one replay, and words that a task remembers from one block to the next.
REPLAY_CHARS = 1 << 20
REMEMBERED = 200_000

#: From so many places on, a merge is applied to all of them at once.
MANY_PLACES = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """Id of the merged token by pair of ids; a pair's key is ``left << 32 | right``."""
    pairs = {}
    for token, merged in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = merged
    return pairs


class MergeReplay:
    """Encodes lists of words under one table of merges."""

    def __init__(self, ranks: dict[bytes, int], pairs: dict[int, int]):
        self.ranks, self.pairs = ranks, pairs
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        first = [[pairs.get(int(a) << 32 | int(b), -1) for b in self.byte_ids] for a in self.byte_ids]
        self.byte_pairs = np.array(first, np.int32).ravel()
        keys, merged = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        left, right = keys >> 32, keys & 0xFFFFFFFF
        self.splits = _grouped(merged, left, right)
        self.with_right, self.with_left = _grouped(left, right, merged), _grouped(right, left, merged)
        self.partner = np.full(max(ranks.values()) + 2, -1)  # the last one stands for borders

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of every word as little-endian 32-bit numbers."""
        found, rest, size = {}, [], 0
        for word in words:
            whole = self.ranks.get(word.encode())
            if whole is not None:
                found[word] = whole.to_bytes(4, "little")
                continue
            rest.append(word)
            size += len(word)
            if size >= REPLAY_CHARS:
                found.update(zip(rest, self._replay(rest)))
                rest, size = [], 0
        found.update(zip(rest, self._replay(rest)))
        return found

    def _replay(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        raw = [word.encode() for word in words]
        ends = np.cumsum([len(word) + 1 for word in raw]) - 1  # each word is followed by a border
        text = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8).astype(np.int32)
        tokens = self.byte_ids[text]
        tokens[ends] = -1
        pairs = self.byte_pairs[text * 256 + np.roll(text, -1)]
        pairs[(tokens < 0) | (np.roll(tokens, -1) < 0)] = -1
        row = TokenRow(tokens, ends)
        row.note(pairs, np.arange(len(pairs)))
        while row.queue:
            merge = heapq.heappop(row.queue)
            places = row.index.pop(merge)
            if len(places) >= MANY_PLACES:
                places = self._merge_apart(row, merge, np.sort(np.frombuffer(places, np.int32)))
            self._merge_in_turn(row, merge, places)
        merged = np.frombuffer(row.tokens, np.int32)
        kept = merged >= 0
        upto = (np.cumsum(kept)[ends] * 4).tolist()
        ids = merged[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *upto[:-1]], upto)]

    def _merge_apart(self, row: TokenRow, merge: int, places: np.ndarray) -> np.ndarray:
        """Apply a merge at all places that are the only one in their word; gives the other places."""
        tokens, after, before = row.arrays
        word = np.searchsorted(row.ends, places)
        same = word[1:] == word[:-1]
        several = np.append(same, False) | np.insert(same, 0, False)
        at = places[~several]
        first, second = tokens[at], tokens[after[at]]
        at = at[np.any([(first == a) & (second == b) for a, b in zip(*self.splits[merge])], axis=0)]
        gone, left = after[at], before[at]
        right = after[gone]
        tokens[at], tokens[gone], after[at], before[right] = merge, -1, right, at
        for pairs, neighbour, place in ((self.with_right, right, at), (self.with_left, left, left)):
            if merge in pairs:
                others, merged = pairs[merge]
                self.partner[others] = merged
                row.note(self.partner[tokens[neighbour]], place)
                self.partner[others] = -1
        return places[several]

    def _merge_in_turn(self, row: TokenRow, merge: int, places: Iterable[int]) -> None:
        """Apply a merge at one place after the other, from left to right."""
        pair, none = self.pairs.get, 1 << 62
        tokens, after, before = row.tokens, row.after, row.before
        for at in sorted(places):
            if pair(tokens[at] << 32 | tokens[after[at]]) != merge:
                continue  # one of the two has been merged with its other neighbour
            new = merge
            while True:
                gone = after[at]
                right = after[at] = after[gone]
                before[right] = at
                tokens[at], tokens[gone] = new, -1
                left = before[at]
                with_right = pair(new << 32 | tokens[right], none)
                with_left = pair(tokens[left] << 32 | new, none)
                # A pair that ranks before this merge goes first in its word; it holds the new token.
                if with_left < merge and with_left <= with_right:
                    at, new = left, with_left
                elif with_right < merge:
                    new = with_right
                else:
                    break
            if with_left != none:
                row.places(with_left).append(left)
            if with_right != none:
                row.places(with_right).append(at)


class TokenRow:
    """Tokens of many words in a row, with the index from merges to the places of their pairs.

    -1 stands for the border after a word and for a token merged into the one before it.
    """

    def __init__(self, tokens: np.ndarray, ends: np.ndarray):
        n = len(tokens)
        parts = tokens, np.arange(1, n + 1), np.arange(-1, n - 1)
        self.tokens, self.after, self.before = (array("i", part.astype(np.int32).tobytes()) for part in parts)
        self.arrays = [np.frombuffer(part, np.int32) for part in (self.tokens, self.after, self.before)]
        self.ends = ends.astype(np.int32)
        self.index: dict[int, array] = {}
        self.queue: list[int] = []

    def places(self, merge: int) -> array:
        """The noted places of a merge; a new one is queued."""
        if merge not in self.index:
            self.index[merge] = array("i")
            heapq.heappush(self.queue, merge)
        return self.index[merge]

    def note(self, merges: np.ndarray, places: np.ndarray) -> None:
        """Note the merge that is possible at each place; -1 is none."""
        possible = merges >= 0
        for merge, (some,) in _grouped(merges[possible], places[possible]).items():
            self.places(merge).frombytes(some.astype(np.int32).tobytes())


def _grouped(keys: np.ndarray, *values: np.ndarray) -> dict[int, list[np.ndarray]]:
    """The parts of each array by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    bounds = [*starts.tolist(), len(keys)]
    values = [part[order] for part in values]
    return {k: [part[a:b] for part in values] for k, a, b in zip(keys[starts].tolist(), bounds, bounds[1:])}


class TextEncoder:
    """Encodes texts, and remembers the words it has met."""

    def __init__(self, replay: MergeReplay):
        self.replay, self.split = replay, regex.compile(SPLIT)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes | None] = {}  # what may follow a blank, encoded with the blank

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit numbers.

        A blank between two characters that are none always starts a word. So the parts between blanks
        are looked up, and only new parts are split into words. Texts with other white space beside a
        blank are split as a whole.
        """
        if len(self.words) + len(self.parts) > REMEMBERED:
            self.words, self.parts = {}, {}
        self._learn_parts({part for text in texts for part in text.split(" ")[1:]} - self.parts.keys())
        heads, tails = [], []
        for text in texts:
            head, *parts = text.split(" ")
            tail = list(map(self.parts.__getitem__, parts))
            whole = None in tail or head != head.rstrip()
            heads.append(self.split.findall(text if whole else head))
            tails.append(b"" if whole else b"".join(tail))
        self._learn(heads)
        return [self._joined(head) + tail for head, tail in zip(heads, tails)]

    def _learn_parts(self, new: set[str]) -> None:
        several = {}
        for part in new:
            if not part or part != part.strip():
                self.parts[part] = None
            elif not part.isalpha():
                first, *rest = self.split.findall(" " + part)
                several[part] = first[1:], rest
        words = {part for part in new if part.isalpha()} | {first for first, _ in several.values()}
        encoded = self.replay.encode(" " + word for word in words - self.parts.keys())
        self.parts.update((word[1:], ids) for word, ids in encoded.items())
        self._learn(rest for _, rest in several.values())
        self.parts.update((part, self.parts[first] + self._joined(rest)) for part, (first, rest) in several.items())

    def _learn(self, lists: Iterable[list[str]]) -> None:
        self.words.update(self.replay.encode({word for words in lists for word in words} - self.words.keys()))

    def _joined(self, words: list[str]) -> bytes:
        return b"".join(map(self.words.__getitem__, words))


def _encoded(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str, columns: dict[str, str], made: Callable[[list[bytes]], list]
) -> DataFrame:
    """The id of every row, with the columns that ``made`` makes of the packed ids of a block of texts."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast((ranks, merge_pairs(ranks)))  # as large as the vocabulary

    def encode_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(MergeReplay(*table.value))
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // BLOCK_CHARS):
                values = dict(zip(columns, made(encoder.encode(part.tolist()))))
                yield pd.DataFrame({"id": batch["id"].loc[part.index].to_numpy(), **values})

    kinds = {"id": rows.schema["id"].dataType.simpleString(), **columns}
    return rows.mapInPandas(encode_blocks, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: id, ids.

    The ids are those of the usual greedy rule: in each word, join the neighbouring tokens whose joint
    bytes rank first until no neighbours make a token. ``ranks`` must hold all single bytes. Null and
    empty texts have no ids. Rows that repeat are encoded each for itself, in as many rows as came.
    Other columns are not read. A text is held whole in memory, so a task needs room for the longest.
    """
    arrays = lambda packed: [[np.frombuffer(ids, "<i4") for ids in packed]]
    return _encoded(docs, ranks, id_col, text_col, {"ids": "array<int>"}, arrays)


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null for null."""
    tokens = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def join(all_ids: pd.Series) -> pd.Series:
        return all_ids.map(lambda ids: None if ids is None else b"".join(map(tokens.__getitem__, ids.tolist())))

    return join(ids)


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`encode` gives for every text, in short: id, n_tokens, ids_sha256, decoded_sha256.

    The digests are of the ids as little-endian unsigned 32-bit numbers, and of the bytes that they
    stand for. Two corpora encoded alike have equal digests, and a text whose own digest equals the
    second one came back whole.
    """
    tokens = {rank: token for token, rank in ranks.items()}
    decode = lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    short = lambda packed: [[len(ids) // 4 for ids in packed], [digest(ids) for ids in packed], [digest(decode(ids)) for ids in packed]]
    columns = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return _encoded(docs, ranks, id_col, text_col, columns, short)


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, and digests of the ids and of the text.

    ``ranks_path`` is a file of tokens and ranks; by default the multilingual one in the folder that
    TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, root, "documents"), ranks).withColumnRenamed("id", "doc_id")
