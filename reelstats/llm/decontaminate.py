"""Benchmark passages in training text, found through an FM-index per shard.

A shard is a slice of the documents of one task. Its words become numbers, and
a suffix array, a wavelet tree over the Burrows-Wheeler transform and a sample
of suffix positions index them. The phrases of the benchmark (windows of
consecutive words) are searched backwards, all at once. Occurrences are located
by walking to the nearest sampled position and merged into spans of words.
Texts stay where they are; only the phrases move.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import map_texts, stored

WINDOW = 10
# Text that one index covers. A single longer text has an index of its own.
SHARD_BYTES = 4 << 20
# Every so manieth suffix position is kept.
SAMPLE_EVERY = 16
# Benchmark text searched for in one pass over the documents.
PASS_BYTES = 16 << 20

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and blanks whatever is not part of a word.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: digits, letters and characters beyond ASCII."""
    return (text or b"").translate(_TO_WORDS).split()


class WaveletTree:
    """Rank queries on an array of numbers below ``2**bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits = bits
        self.ones, self.zeros = [], []
        for level in reversed(range(bits)):
            bit = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value occurs before the position ``end``."""
        begin = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            right = (value >> (self.bits - 1 - level) & 1).astype(bool)
            of_begin, of_end = ones[begin], ones[end]
            begin = np.where(right, zeros + of_begin, begin - of_begin)
            end = np.where(right, zeros + of_end, end - of_end)
        return end - begin


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``values``; zeros are separators.

    Each separator counts as a letter of its own, smaller than all others and
    in order of position, so comparisons end there. Ranks double the length
    that they cover until they all differ.
    """
    size = len(values)
    rank = values.astype(np.int64) + size
    apart = np.flatnonzero(values == 0)
    rank[apart] = np.arange(len(apart))
    covered = 0
    while True:
        key = rank
        if covered:
            after = np.zeros(size, np.int64)
            after[:-covered] = rank[covered:] + 1
            key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(size, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = new
        covered = max(1, covered * 2)
        if rank[order[-1]] == size - 1 or covered >= size:
            return order


class FMIndex:
    """Full-text index of an array of word numbers; zeros are separators.

    The array must begin and end with a separator.
    """

    def __init__(self, values: np.ndarray, letters: int):
        order = suffix_array(values)
        self.before = values[order - 1]
        self.tree = WaveletTree(self.before, max(1, int(letters).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=letters + 1))])
        # positions after a separator are sampled too, so no walk crosses one
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sampled = sampled
        self.position = np.where(sampled, order, -1)

    def _step(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[letter] + self.tree.rank(letter, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases, one per row.

        Returns the phrase and the position of each occurrence.
        """
        alive = np.arange(len(phrases))
        low = self.first[phrases[:, -1]]
        high = self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
            letter = phrases[alive, column]
            low, high = self._step(letter, low), self._step(letter, high)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(alive, counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return phrase, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the index."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        while True:
            moving = np.flatnonzero(~self.sampled[rows])
            if not len(moving):
                return self.position[rows] + steps
            at = rows[moving]
            rows[moving] = self._step(self.before[at], at)
            steps[moving] += 1


class Phrases(NamedTuple):
    """Numbered words, and for each phrase length the phrases and their items."""

    numbers: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list]]


def phrases_of(items: list[tuple], window: int) -> Phrases:
    """Windows of ``window`` words of each ``(id, text)``; a shorter text is
    one phrase. Equal phrases are kept once, with the ids of all their items."""
    numbers: dict[bytes, int] = {}
    found: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            found.setdefault(size, {}).setdefault(tuple(words[start:start + size]), set()).add(item)
    return Phrases(numbers, {n: np.array(list(p), np.int64) for n, p in found.items()},
                   {n: [[i for i in ids if i is not None] for ids in p.values()] for n, p in found.items()})


def find_phrases(texts: list, phrases: Phrases) -> tuple[list[int], list[list[dict]], list[list]]:
    """Index one shard and search it for all phrases.

    Returns for each text its number of words, the merged spans of hit words
    (``start`` and ``end`` count words) and the items found.
    """
    sizes, numbers = [], []
    known = phrases.numbers.get
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        numbers.append(np.array([0, *[known(w, 0) for w in words]], np.int64))
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    if not phrases.by_length or not texts:
        return sizes, spans, [[] for _ in texts]
    whole = np.concatenate([*numbers, [0]])
    begins = np.concatenate([[0], np.cumsum([len(n) for n in numbers])])

    # A run of known words that is shorter than every phrase can't hold one;
    # only the longer runs are indexed, each after its separator.
    gaps = np.flatnonzero(whole == 0)
    long = np.diff(gaps) > min(phrases.by_length)
    kept = np.repeat(long, np.diff(gaps))
    places = np.append(np.flatnonzero(kept), len(whole) - 1)
    if len(places) == 1:
        return sizes, spans, [[] for _ in texts]
    index = FMIndex(whole[places], len(phrases.numbers))

    cover = np.zeros(len(whole) + 1, np.int64)
    for length, wanted in phrases.by_length.items():
        phrase, position = index.search(wanted)
        start = places[position]
        np.add.at(cover, start, 1)
        np.add.at(cover, start + length, -1)
        text = np.searchsorted(begins, start, side="right") - 1
        for t, p in set(zip(text.tolist(), phrase.tolist())):
            items[t].update(phrases.items[length][p])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(cover) > 0).astype(np.int8)])))
    for start, end in edges.reshape(-1, 2).tolist():
        text = int(np.searchsorted(begins, start, side="right")) - 1
        first = int(begins[text]) + 1
        spans[text].append({"start": start - first, "end": end - first})
    return sizes, spans, [list(i) for i in items]


def with_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                       keep_text: bool = True) -> DataFrame:
    """Each document as the struct ``row`` with the benchmark passages in it.

    ``benchmark`` has ``item_id`` and ``text``. New columns: ``n_words``,
    ``spans`` (merged runs of words that lie in an occurrence of a phrase;
    ``start`` and ``end`` count words) and ``items`` (ids of the items found).
    Texts without words have no hits. A large benchmark is searched for in
    several passes of about ``PASS_BYTES``, each stored before the next, so that
    no task holds all of it.
    """
    known = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)
    passes = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_BYTES))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)),
              T.StructField("items", T.ArrayType(benchmark.schema["item_id"].dataType))]

    def one_pass(rows: DataFrame, column: str, number: int, keep: bool) -> DataFrame:
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        phrases = phrases_of([(r.item_id, bytes(r.text)) for r in part.collect()], window)
        return map_texts(rows, column, fields, lambda: lambda texts: list(find_phrases(texts, phrases)), keep,
                         slice_bytes=SHARD_BYTES)

    found = one_pass(documents, text, 0, keep_text or passes > 1)
    for number in range(1, passes):
        found = stored(found, "benchmark-pass")
        more = one_pass(found.select(F.struct("*").alias("before"), F.col(f"row.{text}").alias("text")), "text", number, False)
        row = F.col("row.before.row")
        last = number == passes - 1 and not keep_text
        found = more.select((row.dropFields(text) if last else row).alias("row"), "n_words",
                            merge_spans(F.concat("row.before.spans", "spans")).alias("spans"),
                            F.array_union("row.before.items", "items").alias("items"))
    return found


def merge_spans(spans: Column) -> Column:
    """Sorted spans without overlaps; spans that touch become one."""
    def add(merged, span):
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(merged) > 0) & (F.try_element_at(merged, F.lit(-1))["end"] >= span["start"]),
                       F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined)))
                .otherwise(F.concat(merged, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def hit_words(spans: Column | str) -> Column:
    """Number of words in spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def cut_spans(text: bytes, spans: list[dict]) -> bytes:
    """A text without the given spans of words; one blank takes their place."""
    words = [m.span() for m in WORD.finditer(text.translate(_TO_WORDS))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b" ".join([*kept, text[at:]])


def remove_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents with benchmark passages cut from their texts.

    Columns are those of ``documents``. Texts without a passage stay as they
    are; a document of which no word is left is dropped.
    """
    @F.udf(returnType="string", useArrow=True)
    def cut(value, spans):
        return value and cut_spans(value.encode(), spans).decode()

    found = with_contamination(documents, benchmark, text, window)
    whole, hit = F.col(f"row.{text}"), F.size("spans") > 0
    # only texts with a passage go through Python again
    clean = F.when(hit, cut(F.when(hit, whole), F.when(hit, F.col("spans")))).otherwise(whole)
    return (found.where((F.size("spans") == 0) | (hit_words("spans") < F.col("n_words")))
            .select(F.col("row").withField(text, clean).alias("row")).select("row.*"))
