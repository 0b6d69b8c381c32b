"""Byte-level byte-pair encoding of a corpus, by replaying its merges.

A vocabulary gives every token, a string of bytes, a rank, which is its id too. A
text is split by a pattern, and in each part the two neighbours that form the
token of lowest rank are merged, again and again.

Instead of doing so part by part, the distinct parts of many texts are laid side
by side, and an index from pair to positions tells where each merge applies. The
merges are taken in rank order, each at all its positions at once, and only the
neighbours of merged tokens are looked up again and entered into the index.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from heapq import heappop, heappush
from itertools import chain, compress

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstats.llm.common import Known, map_texts

# Splits a text before merging: contractions, letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ids are stored one after the other as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes of text whose parts are merged together, and ids that a task remembers.
BLOCK_BYTES = 1 << 23
REMEMBERED_IDS = 1 << 21

NONE = np.int64(1 << 40)  # rank of neighbours that form no token


def load_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by rank; its lines hold a token in base64 and its rank."""
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return [ranks[i] for i in range(len(ranks))]


class Merges:
    """Which two tokens form which, from all tokens by rank."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        missing = [i for i in range(256) if bytes([i]) not in self.ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.tokens = tokens
        self.letters = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                       for token, rank in self.ranks.items() for i in range(1, len(token))
                       if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.formed = np.array([rank for _, rank in pairs] + [NONE], np.int64)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms; negative ids stand for the end of a part."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.formed[at], NONE)

    def of_part(self, part: bytes) -> list[int]:
        """The ids of one part, merge by merge."""
        ids = self.letters[np.frombuffer(part, np.uint8)].tolist()
        while len(ids) > 1:
            ranks = self.of_pairs(np.array(ids[:-1]), np.array(ids[1:]))
            at = int(ranks.argmin())
            if ranks[at] == NONE:
                break
            ids[at:at + 2] = [int(ranks[at])]
        return ids

    def of_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts one after the other, and how many each part has."""
        if not parts:
            return np.zeros(0, ID_TYPE), np.zeros(0, np.int64)
        # a place with id -1 stands before, between and after the parts
        text = np.frombuffer(b"\0" + b"\0".join(parts) + b"\0", np.uint8)
        sizes = np.array([len(part) for part in parts])
        ends = np.cumsum(sizes + 1)
        ids = self.letters[text]
        ids[0] = -1
        ids[ends] = -1
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[-1] = len(ids) - 1
        before[0] = 0
        rank_at = np.append(self.of_pairs(ids[:-1], ids[1:]), NONE)  # of the token formed with the next
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []
        early = []  # positions where a merge allows one of lower rank

        def enter(places: np.ndarray) -> None:
            places = places[rank_at[places] != NONE]
            if len(places) == 0:
                return
            places = places[np.argsort(rank_at[places], kind="stable")]
            ranks = rank_at[places]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.r_[0, cuts]].tolist(), np.split(places, cuts)):
                if rank not in index:
                    index[rank] = []
                    heappush(waiting, rank)
                index[rank].append(group)

        enter(np.arange(len(ids)))
        while waiting:
            rank = heappop(waiting)
            found = index.pop(rank)
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            places = places[rank_at[places] == rank]
            if len(places) > 1:
                places = without_overlaps(places, after)
            if len(places) == 0:
                continue
            merged = after[places]
            ids[places], rank_at[merged] = rank, NONE
            after[places] = after[merged]
            before[after[places]] = places
            ids[merged] = -2
            touched = np.concatenate([places, before[places]])
            rank_at[touched] = self.of_pairs(ids[touched], ids[after[touched]])
            early.append(touched[rank_at[touched] < rank])
            enter(touched)

        kept = ids >= 0
        part_of = np.searchsorted(ends, np.flatnonzero(kept))
        counts = np.bincount(part_of, minlength=len(parts))
        found = ids[kept].astype(ID_TYPE)
        again = np.unique(np.searchsorted(ends, np.concatenate(early))) if early else []
        if len(again):  # the order within these parts matters, so they are merged alone
            split = np.split(found, np.cumsum(counts)[:-1])
            for i in again:
                split[i] = np.array(self.of_part(parts[i]), ID_TYPE)
            found, counts = np.concatenate(split), np.array([len(x) for x in split])
        return found, counts


def without_overlaps(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places where a token and the next merge, in order, those that a merge
    further left leaves: every other one of a row of neighbours."""
    follows = np.r_[False, after[places[:-1]] == places[1:]]
    if not follows.any():
        return places
    number = np.arange(len(places))
    start = np.maximum.accumulate(np.where(follows, 0, number))
    return places[(number - start) % 2 == 0]


class Encoder:
    """Encodes texts, remembering the ids of what it has seen."""

    def __init__(self, merges: Merges) -> None:
        self.merges, self.split, self.known = merges, regex.compile(SPLIT_PATTERN).findall, Known(ID_TYPE)
        self.within_blanks = re.compile(r"\s (?:\s|\Z)").search

    def chunks(self, text: bytes | None) -> list[str]:
        """The text cut at places where a part begins in any case: before a blank,
        unless white space surrounds it. A text with such blanks stays whole."""
        text = (text or b"").decode()
        if self.within_blanks(text):
            return [text]
        first, *others = text.split(" ")
        return [first, *[" " + chunk for chunk in others]]

    def learn(self) -> None:
        """Merge the parts of all new chunks, each distinct part once."""
        new = self.known.new()
        # most chunks begin with a blank and a letter, so their parts are the same when they are joined
        joined = [c[:1] == " " and not c[1:2].isspace() and len(c) > 1 for c in new]
        regular = self.split("".join(compress(new, joined)))
        alone = [self.split(c) for c, is_joined in zip(new, joined) if not is_joined]
        parts, joined = Known(ID_TYPE), np.array(joined, bool)
        numbers = parts.number(regular + list(chain.from_iterable(alone)))
        parts.add(*self.merges.of_parts([part.encode() for part in parts.new()]))

        ends = np.cumsum(np.fromiter(map(len, compress(new, joined)), np.int64))
        owners = np.r_[np.flatnonzero(joined)[np.searchsorted(ends, np.cumsum([len(x) for x in regular], dtype=np.int64))],
                       np.repeat(np.flatnonzero(~joined), [len(x) for x in alone])]
        order = np.argsort(owners, kind="stable")
        sizes = np.diff(parts.starts)[numbers]
        self.known.add(parts.of(numbers[order]), np.bincount(owners, sizes, len(new)).astype(np.int64))

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if len(self.known.ids) > REMEMBERED_IDS:
            self.known = Known(ID_TYPE)
        numbers = [self.known.number(self.chunks(text)) for text in texts]
        self.learn()
        return [self.known.of(x) for x in numbers]


def decoded(tokens: list[bytes], ids: bytes) -> bytes:
    """The text that stored ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))


def with_ids(documents: DataFrame, tokens: list[bytes], text: str = "text",
             keep_text: bool = True, decode: bool = False) -> DataFrame:
    """Add the ids of each text as the binary column ``ids``; see ``ID_TYPE``.

    The input row becomes the struct column ``row``, without the text unless
    ``keep_text``, so other columns can have any names. Null and empty texts get
    no ids. With ``decode`` the column ``decoded`` has the bytes that the ids
    stand for. A repeated row is encoded again, and an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokens)

    def make() -> Callable[[list], list]:
        encoder = Encoder(Merges(shared.value))

        def run(texts: list) -> list:
            ids = [found.tobytes() for found in encoder.encode(texts)]
            return [ids, [decoded(shared.value, x) for x in ids]] if decode else [ids]

        return run

    fields = [T.StructField("ids", T.BinaryType(), False)]
    if decode:
        fields.append(T.StructField("decoded", T.BinaryType(), False))
    return map_texts(documents, text, fields, make, keep_text, slice_bytes=BLOCK_BYTES)


def with_decoded(encoded: DataFrame, tokens: list[bytes], ids: str = "ids") -> DataFrame:
    """Add the bytes that the column ``ids`` stands for as ``decoded``; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def make() -> Callable[[list], list]:
        return lambda rows: [[decoded(shared.value, x or b"") for x in rows]]

    return map_texts(encoded, ids, [T.StructField("decoded", T.BinaryType(), False)], make,
                     slice_bytes=BLOCK_BYTES)
