"""Subword encoding with a SentencePiece vocabulary, and decoding.

A text is cut into the vocabulary's pieces so that the sum of their scores is
as high as possible. That is a shortest-path problem in max-plus algebra, so a
giant text can be solved in parallel: each chunk yields a matrix of best sums
from every way in which a piece may reach over its beginning to every way over
its end. The matrices are combined associatively, which settles how the best
path crosses each boundary, and every chunk then finds its own pieces alone.

Characters that no piece covers are written as bytes. Decoding gives back the
text exactly.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import Known, map_texts, stored
from reelstats.session import ship_package

BLANK = "▁"  # stands for a blank inside pieces
# Texts with more characters are cut into chunks of this many.
CHUNK_CHARS = 65_536
# Bytes of text whose words are solved together, ids of words that a task
# remembers, and the longest words that are solved side by side.
BLOCK_BYTES = 1 << 20
REMEMBERED_IDS = 524_288
TOGETHER_CHARS = 64
# Different words that are encoded together while scores are counted.
COUNTED_WORDS = 65_536
# Odd multipliers that hash pieces and spread the hashes.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX = 0xD6E8FEB86659FD93
# What a character outside the vocabulary costs beyond the worst piece. A score
# below UNRANKED says that a piece has no rank, as runs of blanks have none; it
# then counts as the worst.
UNKNOWN_COST = 10.0
UNRANKED = -1e8
RARE = 0.1  # uses that every piece has at least when scores are counted
NONE = -np.inf


class Vocabulary(NamedTuple):
    """Scored pieces, the ids of the 256 byte pieces, and the bytes of each id."""

    scored: dict[str, tuple[float, int]]
    byte_ids: list[int]
    decoded: list[bytes]
    longest: int
    unknown: float


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scored, decoded, byte_ids = {}, [], [0] * 256
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            decoded.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            decoded.append(b"")
        else:
            scored[piece] = (model.get_score(i), i)
            decoded.append(piece.replace(BLANK, " ").encode())
    worst = min((s for s, _ in scored.values() if s > UNRANKED), default=0.0)
    scored = {piece: (max(score, worst), i) for piece, (score, i) in scored.items()}
    return Vocabulary(scored, byte_ids, decoded, max(map(len, scored), default=1), worst - UNKNOWN_COST)


def _separable(vocabulary: Vocabulary) -> bool:
    """Whether no piece reaches from a letter into a following blank; then words
    can be encoded one by one."""
    return not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in vocabulary.scored)


def count_scores(documents: DataFrame, model_file: str, text: str = "text") -> Vocabulary:
    """The vocabulary of a model, scored by how often its own encoder uses each piece.

    A byte-pair model ranks its pieces but doesn't score them, and sums of ranks
    favour odd pieces. The logarithm of a piece's share is a score that adds up.
    It is counted on all texts, so the same texts give the same scores. Keep the
    result where other texts should be encoded alike; decoding doesn't depend on
    it. Without texts all pieces score the same.
    """
    vocabulary = load_vocabulary(model_file)
    with open(model_file, "rb") as file:
        model = file.read()
    separable, size = _separable(vocabulary), len(vocabulary.decoded)

    def used(batches):
        encoder, uses = sentencepiece.SentencePieceProcessor(model_proto=model), np.zeros(size)
        for batch in batches:
            words = batch.column(0)
            if separable:
                # cut at the first blank after each word, which the encoder puts
                # back before the next; no UTF-8 text has the byte FF
                cut = pc.replace_substring_regex(words, pattern="([^ ]) ( *)", replacement=b"\\1\xff\\2")
                words = pc.split_pattern(cut, pattern=b"\xff").flatten()
            words, times = words.value_counts().flatten()
            for start in range(0, len(words), COUNTED_WORDS):
                found = encoder.encode(words.slice(start, COUNTED_WORDS).cast(pa.string()).to_pylist(), num_threads=1)
                # nothing is found in a text's last blank, which is a piece too
                found = [ids or [encoder.piece_to_id(BLANK)] for ids in found]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                ids = np.fromiter(chain.from_iterable(found), np.int64, lengths.sum())
                uses += np.bincount(ids, np.repeat(times.slice(start, COUNTED_WORDS).to_numpy(), lengths), size)
        ids = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(uses[ids].astype(np.int64))], names=["id", "uses"])

    ship_package(documents.sparkSession)
    uses = (documents.where(F.col(text) != "").select(F.col(text).cast("binary")).mapInArrow(used, "id long, uses long")
            .groupBy("id").agg(F.sum("uses")).collect())  # one row a piece
    counts = np.full(len(vocabulary.decoded), RARE)
    for piece, n in uses:
        counts[piece] += n
    scores = np.log(counts / counts.sum())
    return vocabulary._replace(scored={piece: (float(scores[i]), i) for piece, (_, i) in vocabulary.scored.items()},
                               unknown=float(scores.min()) - UNKNOWN_COST)


class Encoder:
    """Finds the best pieces of marked text (blanks written as ``BLANK``)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if _separable(vocabulary) else r"[\s\S]+")
        self.known = Known(np.int32)
        self.byte_ids = np.array(vocabulary.byte_ids)
        # what each id adds to a sum; a character written as bytes counts once,
        # at its first byte
        self.added = np.zeros(len(vocabulary.decoded))
        self.added[[i for value, i in enumerate(vocabulary.byte_ids) if value >> 6 != 2]] = vocabulary.unknown
        # hashed pieces in order, to look up many substrings at once
        keys = np.array([self._key(piece) for piece in vocabulary.scored], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores = np.array([score for score, _ in vocabulary.scored.values()])[order]
        self.ids = np.array([i for _, i in vocabulary.scored.values()], np.int32)[order]
        self.added[self.ids] = self.scores
        # for most substrings a small table tells that they are no piece (1)
        # and begin none (2)
        self.table = np.zeros(1 << 20, np.uint8)
        self.table[self._slot(self.keys)] = 1
        begun = {self._key(piece[:n]) for piece in vocabulary.scored for n in range(1, len(piece))}
        self.table[self._slot(np.array(list(begun), np.uint64))] |= 2

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for character in piece:
            key = (key * HASH_BASE + ord(character) + 1) % (1 << 64)
        return key

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(HASH_MIX) >> np.uint64(44)

    def forward(self, text: str, start: int = 0) -> tuple[list[float], list[int], list[int]]:
        """Best sum up to each position from ``start``, and the beginning and
        id of the last piece there (-1: a character written as bytes)."""
        known, longest, unknown = self.vocabulary.scored.get, self.vocabulary.longest, self.vocabulary.unknown
        best = [NONE] * (len(text) + 1)
        begins, pieces = [0] * len(best), [-1] * len(best)
        best[start] = 0.0
        for begin in range(start, len(text)):
            base = best[begin]
            for end in range(begin + 1, min(begin + longest, len(text)) + 1):
                found = known(text[begin:end])
                if found and base + found[0] > best[end]:
                    best[end], begins[end], pieces[end] = base + found[0], begin, found[1]
            if base + unknown > best[begin + 1]:
                best[begin + 1], begins[begin + 1], pieces[begin + 1] = base + unknown, begin, -1
        return best, begins, pieces

    def _as_bytes(self, character: str) -> list[int]:
        return [self.vocabulary.byte_ids[b] for b in character.translate(_UNMARK).encode()]

    def _solve_alone(self, word: str) -> list[int]:
        """Ids of the best pieces of one word."""
        _, begins, pieces = self.forward(word)
        at, ids = len(word), []
        while at:
            ids += [pieces[at]] if pieces[at] >= 0 else self._as_bytes(word[begins[at]])[::-1]
            at = begins[at]
        return ids[::-1]

    def _solve_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Solve equally long words as ``forward`` does, all at once: one row of ids
        for each word, filled up with -2, and the words with characters of several bytes."""
        size, count = len(words[0]), len(words)
        codes = np.array(words, f"U{size}").view(np.uint32).reshape(count, size).T.astype(np.uint64) + np.uint64(1)
        best = [np.zeros(count), *np.full((size, count), NONE)]
        begins, pieces = np.zeros((size + 1, count), np.int32), np.full((size + 1, count), -1, np.int32)
        for begin in range(size):
            row, key = np.arange(count), np.zeros(count, np.uint64)
            for end in range(begin + 1, min(begin + self.vocabulary.longest, size) + 1):
                key = key * np.uint64(HASH_BASE) + codes[end - 1][row]
                marks = self.table[self._slot(key)]
                maybe = np.flatnonzero(marks & 1)
                place = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
                found = self.keys[place] == key[maybe]
                at, place = row[maybe[found]], place[found]
                total = best[begin][at] + self.scores[place]
                better = np.flatnonzero(total > best[end][at])
                at = at[better]
                best[end][at], begins[end][at], pieces[end][at] = total[better], begin, self.ids[place[better]]
                more = np.flatnonzero(marks & 2)
                if not len(more):
                    break
                row, key = row[more], key[more]
            total = best[begin] + self.vocabulary.unknown
            at = np.flatnonzero(total > best[begin + 1])
            best[begin + 1][at], begins[begin + 1][at], pieces[begin + 1][at] = total[at], begin, -1
        at, row, steps = np.full(count, size), np.arange(count), []
        while at.any():
            begin = begins[at, row]
            # a character of one byte is that byte's piece; others are spelled later
            code = codes[begin, row].astype(np.int64) - 1
            piece = np.where((pieces[at, row] == -1) & (code < 128), self.byte_ids[code % 256], pieces[at, row])
            steps.append(np.where(at > 0, piece, -2))
            at = np.where(at > 0, begin, 0)
        ids = np.stack(steps[::-1], axis=1)
        return ids, np.flatnonzero((ids == -1).any(axis=1))

    def _learn(self) -> None:
        """Find the pieces of all new words."""
        new = self.known.new()
        if not new:
            return
        groups: dict[int, list[int]] = {}
        for i, word in enumerate(new):
            groups.setdefault(len(word), []).append(i)
        owners, found = [], []
        for size, group in groups.items():
            alone = group
            if size <= TOGETHER_CHARS:
                ids, spelled = self._solve_together([new[i] for i in group])
                alone = [group[i] for i in spelled]
                ids[spelled] = -2
                owners.append(np.repeat(group, (ids >= 0).sum(axis=1)))
                found.append(ids[ids >= 0])
            for i in alone:
                ids = self._solve_alone(new[i])
                owners.append(np.full(len(ids), i))
                found.append(np.array(ids, np.int32))
        owners = np.concatenate(owners)
        self.known.add(np.concatenate(found)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(new)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the best pieces of each text."""
        if len(self.known.ids) > REMEMBERED_IDS:
            self.known = Known(np.int32)
        numbers = [self.known.number(self.words.findall(text)) for text in texts]
        self._learn()
        return [self.known.of(x) for x in numbers]

    def best_sum(self, text: str) -> float:
        """Sum of the scores of a text's best pieces."""
        return float(self.added[self.encode([text])[0]].sum())

    def transfer(self, text: str, ahead: str) -> np.ndarray:
        """Best sums from each state at the chunk's beginning to each at its end.

        State ``i`` says that a piece reaches ``i`` characters over a boundary.
        ``ahead`` holds the characters after the chunk, fewer than a piece.
        """
        whole, size, states = text + ahead, len(text), self.vocabulary.longest
        starts = [m.start() for m in self.words.finditer(whole)]
        inner = [s for s in starts if states <= s <= size]
        matrix = np.full((states, states), NONE)
        if not inner:
            for i in range(min(states, size + 1)):
                matrix[i, :len(ahead) + 1] = self.forward(whole, i)[0][size:]
            return matrix
        # all paths meet where words begin, so the parts before, between and
        # after two such places add up
        first, last = inner[0], inner[-1]
        head = np.array([self.best_sum(whole[i:first]) for i in range(states)])
        tail = self.forward(whole[last:])[0][size - last:]
        matrix[:, :len(tail)] = head[:, None] + self.best_sum(whole[first:last]) + np.array(tail)
        return matrix


# Stands for the blank mark where a text itself contains it, so that it isn't
# taken for a blank; no UTF-8 text has this character.
MARK_ITSELF = "\ud800"
_UNMARK = str.maketrans({BLANK: " ", MARK_ITSELF: BLANK})


def marked(text: str) -> str:
    """A text as the encoder takes it: begun by a blank, blanks marked."""
    return BLANK + text.replace(BLANK, MARK_ITSELF).replace(" ", BLANK)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: best sums over two neighbouring chunks."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """State of the best path at each boundary, the outer ones included."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, NONE)[None, :]]
    for matrix in matrices:
        reached.append(combine(reached[-1], matrix))
    states = [0]
    for before, matrix in zip(reached[-2::-1], reversed(matrices)):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def with_pieces(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", keep_text: bool = True,
                chunk_chars: int = CHUNK_CHARS, decoded: bool = False) -> DataFrame:
    """Each document as the struct ``row`` with ``pieces``, the ids of its text.

    An empty text has no pieces and a null text has null. Texts of more than
    ``chunk_chars`` characters are encoded by many tasks, cut where words begin
    unless a word is longer than that, so the pieces are the same. With
    ``decoded`` that column has the text that the pieces give back.
    """
    if chunk_chars <= vocabulary.longest:
        raise ValueError(f"chunks must be longer than the longest piece, {vocabulary.longest} characters")
    fields = [T.StructField("pieces", T.ArrayType(T.IntegerType()))]
    if decoded:
        fields.append(T.StructField("decoded", T.StringType()))

    def make():
        encoder = Encoder(vocabulary)

        def apply(texts: list) -> list:
            encoded = encoder.encode([marked(t.decode()) if t else "" for t in texts])
            found = [None if t is None else ids for t, ids in zip(texts, encoded)]
            return [found, [None if ids is None else decode(ids, vocabulary.decoded) for ids in found]] if decoded else [found]
        return apply

    giant = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    small = map_texts(documents.where(~giant), text, fields, make, keep_text, slice_bytes=BLOCK_BYTES)
    large = _giant_pieces(documents.where(giant), vocabulary, text, keep_text, chunk_chars)
    return small.unionByName(with_decoded(large, vocabulary) if decoded else large)


def word_cuts(text: str, most: int) -> list[int]:
    """Where to cut a text into chunks of up to ``most`` characters: before the
    blanks that begin a word, or after ``most`` characters of one word."""
    cuts = [0]
    while len(text) - cuts[-1] > most:
        at = text.rfind(" ", cuts[-1] + 1, cuts[-1] + most + 1)
        while at > cuts[-1] and text[at - 1] == " ":
            at -= 1
        cuts.append(at if at > cuts[-1] else cuts[-1] + most)
    return [*cuts, len(text)]


def _giant_pieces(documents: DataFrame, vocabulary: Vocabulary, text: str, keep_text: bool,
                  chunk_chars: int) -> DataFrame:
    kept = [F.col(f"`{c}`") for c in documents.columns if keep_text or c != text]
    # written once, so that the numbers given to the rows stay the same
    giants = stored(documents.select(F.monotonically_increasing_id().alias("giant"), F.struct(*kept).alias("row"),
                                     F.col(text).alias("text")), "giant-texts")
    ahead = vocabulary.longest - 1
    ship_package(documents.sparkSession)

    def cut(frames):
        # a chunk brings the characters that a piece may reach over its end
        for frame in frames:
            for giant, whole in zip(frame["giant"], frame["text"]):
                cuts = word_cuts(whole, chunk_chars)
                yield pd.DataFrame({"giant": giant, "chunk": range(len(cuts) - 1), "size": np.diff(cuts),
                                    "part": [whole[a:b + ahead] for a, b in zip(cuts, cuts[1:])]})

    chunks = stored(giants.select("giant", "text").mapInPandas(cut, "giant long, chunk int, size int, part string")
                    .repartition("giant", "chunk"), "giant-chunks")

    def parts(frame: pd.DataFrame):
        for chunk, size, part in zip(frame["chunk"], frame["size"], frame["part"]):
            # the blank before a text belongs to its first chunk
            yield marked(part)[chunk > 0:], size + (chunk == 0)

    def transfers(frames):
        encoder = Encoder(vocabulary)
        for frame in frames:
            found = [encoder.transfer(p[:size], p[size:]).ravel() for p, size in parts(frame)]
            yield frame[["giant", "chunk"]].assign(matrix=found)

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        states = crossings([np.array(m).reshape(vocabulary.longest, -1) for m in frame["matrix"]])
        return frame[["giant", "chunk"]].assign(begin=states[:-1], end=states[1:])

    def backtrace(frames):
        encoder = Encoder(vocabulary)
        for frame in frames:
            found = encoder.encode([p[begin:size + end] for (p, size), begin, end
                                    in zip(parts(frame), frame["begin"], frame["end"])])
            yield frame[["giant", "chunk"]].assign(pieces=found)

    matrices = chunks.mapInPandas(transfers, "giant long, chunk int, matrix array<double>")
    # one text has at most 2 GB, so its matrices fit in a task
    states = matrices.groupBy("giant").applyInPandas(settle, "giant long, chunk int, begin int, end int")
    pieces = (chunks.join(states, ["giant", "chunk"])
              .mapInPandas(backtrace, "giant long, chunk int, pieces array<int>")
              .groupBy("giant").agg(F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "pieces")))["pieces"]).alias("pieces")))
    return giants.join(pieces, "giant").select("row", "pieces")


def decode(pieces: np.ndarray, decoded: list[bytes]) -> str:
    """The text of piece ids, without the blank that encoding put before it."""
    return b"".join(map(decoded.__getitem__, pieces.tolist())).decode("utf-8", "replace")[1:]


def with_decoded(rows: DataFrame, vocabulary: Vocabulary, pieces: Column | str = "pieces") -> DataFrame:
    """``rows`` with the text of their pieces as the new column ``decoded``."""
    ship_package(rows.sparkSession)
    decoded = vocabulary.decoded

    @F.pandas_udf("string")
    def text_of(found: pd.Series) -> pd.Series:
        return found.map(lambda ids: None if ids is None else decode(ids, decoded))

    return rows.withColumn("decoded", text_of(pieces))
