"""Phrases whose words stand together more often than chance would have it.

Every run of words in a text gets a fingerprint: the difference of two prefix
sums of a Rabin-Karp polynomial, so that NumPy hashes all runs of one length in
a few array operations. Counting goes by length. A phrase can only be frequent
if its parts are, so single words are counted first, then pairs of frequent
words, then longer runs of frequent pairs. Spark sums the fingerprints of each
step, and the frequent ones go into a bitmap of fixed size for the next.

The last step reads the texts once more. Wherever a frequent fingerprint
occurs, its words are compared with the text at an earlier occurrence, so two
phrases with one fingerprint stay apart, and only frequent phrases are ever
written out as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.common import stored
from reelstats.session import ship_package

# Characters that end a piece, and blanks between words; phrases lie within a piece.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
TO_BLANKS = bytes.maketrans(BREAKS, b" " * len(BREAKS))

# Language of texts without one.
UNKNOWN = "und"

# Bytes of text that are hashed at once, and those whose phrases are read at once.
SLICE_BYTES = 1 << 19
READ_BYTES = 1 << 21
# Fingerprints held before they are summed and passed on.
HELD_FINGERPRINTS = 1 << 20

U = np.uint64
BASE = 0x9E3779B97F4A7C1D  # odd, so it has an inverse modulo 2^64


class Fingerprints:
    """Hashes runs of words; ``bits`` is the length of a fingerprint."""

    def __init__(self, bits: int = 64) -> None:
        self.dropped = U(64 - bits)
        self.rising = self.falling = np.ones(1, U)
        letters = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
        letters[ord("A"):ord("Z") + 1] = letters[ord("a"):ord("z") + 1]
        self.letters = letters
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[list(BLANKS)] = 1
        self.kinds[list(BREAKS)] = 2

    def of_ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hash of ``values[start:end]`` for every start and end."""
        if len(self.rising) < len(values) + 1:
            size = max(SLICE_BYTES, len(values)) + 1
            self.rising, self.falling = (np.cumprod(np.r_[U(1), np.full(size - 1, base, U)])
                                         for base in (BASE, pow(BASE, -1, 1 << 64)))
        sums = np.zeros(len(values) + 1, U)
        np.cumsum(values * self.rising[:len(values)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.falling[starts]

    def mixed(self, hashes: np.ndarray) -> np.ndarray:
        """The hashes with every bit depending on all others."""
        hashes = (hashes ^ (hashes >> U(32))) * U(0xD6E8FEB86659FD93)
        return (hashes ^ (hashes >> U(32))) >> self.dropped << self.dropped

    def words(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, number of the piece and hash of each word in UTF-8 bytes."""
        kinds = self.kinds[text]
        edges = np.diff(np.concatenate([[0], kinds == 0, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        return starts, ends, pieces, self.mixed(self.of_ranges(self.letters[text], starts, ends))

    def runs(self, pieces: np.ndarray, words: np.ndarray, salts: np.ndarray, longest: int,
             counted: int, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: first words and fingerprints of the
        runs that can be frequent.

        Lengths up to ``counted`` are looked up in the bitmap ``frequent``. A
        longer run counts if both runs that are one word shorter do.
        """
        for n in range(1, longest + 1):
            last = len(words) - n + 1
            if last <= 0:
                return
            live = np.ones(last, bool) if n == 1 else live[:-1] & live[1:] & (pieces[:last] == pieces[n - 1:])
            at = np.flatnonzero(live)
            found = self.mixed(self.of_ranges(words, at, at + n) + salts[at] + U(n))
            if n <= counted:
                known = holds(frequent, found)
                at, found = at[known], found[known]
                live = np.zeros(last, bool)
                live[at] = True
            yield n, at, found


def holds(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints may be in a bitmap; those that were put there always are."""
    place = fingerprints >> U(64 - int(np.log2(len(bitmap) * 8)))
    return (bitmap[place >> U(3)] >> (place & U(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(fingerprints: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2 ** bits`` places with those of the ``fingerprint`` column set.

    Spark combines the bits, so the driver gets the bitmap alone, whatever the
    number of fingerprints.
    """
    place = F.shiftrightunsigned("fingerprint", 64 - bits)
    rows = (fingerprints.groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - bits}) & 63 AS INT))"))
                 .alias("set")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[rows["at"].to_numpy()] = rows["set"].to_numpy()
    return bitmap.view(np.uint8)


def text_slices(batches: Iterator[pa.RecordBatch],
                most: int) -> Iterator[tuple[bytes, list[int], list, list[str]]]:
    """Texts in slices of about ``most`` bytes: the joined UTF-8 bytes, where each
    text begins, its id and its language. A longer text is cut where a piece ends."""
    parts, begins, ids, languages, size = [], [], [], [], 0
    for batch in batches:
        for key, language, text in zip(*(column.to_pylist() for column in batch.columns)):
            start = 0
            while start < len(text):
                end = len(text)
                if end - start > most:
                    end = max(text.rfind(c, start, start + most) for c in BREAKS) + 1
                    if end <= start:  # one piece longer than a slice
                        end = min((i for c in BREAKS if (i := text.find(c, start)) >= 0), default=len(text) - 1) + 1
                parts.append(text[start:end])
                begins.append(size)
                ids.append(key)
                languages.append(language)
                size += end - start + 1
                start = end
                if size >= most:
                    yield b"\n".join(parts), begins, ids, languages
                    parts, begins, ids, languages, size = [], [], [], [], 0
    if parts:
        yield b"\n".join(parts), begins, ids, languages


def language_salts(languages: list[str]) -> np.ndarray:
    """A number for each language, which keeps the fingerprints of languages apart."""
    salts = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(languages)}
    return np.array([salts[x] for x in languages], U)


def count_runs(texts: DataFrame, first: int, last: int, frequent, bits: int) -> DataFrame:
    """How often each run of ``first`` to ``last`` words occurs, by ``fingerprint``.

    ``frequent`` is the broadcast bitmap of all shorter runs, None for words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = Fingerprints(bits), [], 0

        def summed() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)],
                                              names=["fingerprint", "occurrences"])

        for text, begins, _, languages in text_slices(batches, SLICE_BYTES):
            starts, _, pieces, words = hasher.words(np.frombuffer(text, np.uint8))
            salts = language_salts(languages)[np.searchsorted(begins, starts, "right") - 1]
            for n, _, found in hasher.runs(pieces, words, salts, last, first - 1, frequent and frequent.value):
                if n >= first:
                    held.append(found)
                    size += len(found)
            if size >= HELD_FINGERPRINTS:
                yield summed()
                held, size = [], 0
        if held:
            yield summed()

    return (texts.mapInArrow(run, "fingerprint long, occurrences long")
            .groupBy("fingerprint").agg(F.sum("occurrences").alias("occurrences")))


def first_alike(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each word the number of the first word with the same hash, or its own
    number if the letters of the two differ."""
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    alike, size = first[group], ends - starts
    same = size == size[alike]
    check = np.flatnonzero(same & (alike != np.arange(len(alike))))
    lengths = size[check]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    differ = text[np.repeat(starts[check], lengths) + step] != text[np.repeat(starts[alike[check]], lengths) + step]
    same[np.repeat(check, lengths)[differ]] = False
    return np.where(same, alike, np.arange(len(alike)))


def split_words(text: bytes) -> pa.Array:
    """The words of a text in their order."""
    words = pc.ascii_split_whitespace(pa.array([text.translate(TO_BLANKS)], pa.string())).flatten()
    return words.filter(pc.not_equal(words, ""))


def joined_words(words: pa.Array, first: np.ndarray, n: int) -> pa.Array:
    """The runs of ``n`` words that begin at ``first``, each joined by blanks."""
    runs = words.take(pa.array((first[:, None] + np.arange(n)).ravel()))
    return pc.binary_join(pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * n, runs), " ")


def read_phrases(texts: DataFrame, longest: int, frequent, bits: int) -> DataFrame:
    """Text, exact count and an occurrence of the runs whose fingerprints are in ``frequent``.

    Columns: ``lang``, ``size`` (words), ``phrase`` (words joined by blanks),
    ``occurrences`` and ``doc_id``, the id of a text that has it. A row
    of size 0 counts all words of a language.
    """
    schema = f"lang string, size int, phrase string, occurrences long, doc_id {texts.schema[0].dataType.simpleString()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, id_type = Fingerprints(bits), None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield batch

        for text, begins, ids, languages in text_slices(typed(), READ_BYTES):
            text = text.lower()  # bytes: A-Z alone
            letters = np.frombuffer(text, np.uint8)
            starts, ends, pieces, words = hasher.words(letters)
            owners = np.searchsorted(begins, starts, "right") - 1
            alike = first_alike(letters, starts, ends, words)
            spelled = split_words(text)
            salts = language_salts(languages)[owners]
            texts_with_words, n_words = np.unique(owners, return_counts=True)
            owned, counts = [texts_with_words], [n_words]
            sizes, phrases = [np.zeros(len(n_words), np.int32)], [pa.array([""] * len(n_words), pa.string())]
            for n, at, found in hasher.runs(pieces, words, salts, longest, longest, frequent.value):
                _, first, group = np.unique(found, return_index=True, return_inverse=True)
                pointer = at[first][group]
                same = salts[at] == salts[pointer]
                for j in range(n):
                    same &= alike[at + j] == alike[pointer + j]
                # occurrences unlike the text at the pointer are passed on one by one
                shown = np.r_[at[first], at[~same]]
                owned.append(owners[shown])
                counts += [np.bincount(group[same], minlength=len(first)), np.ones(len(at) - same.sum(), np.int64)]
                sizes.append(np.full(len(shown), n, np.int32))
                phrases.append(joined_words(spelled, shown, n))
            owned = np.concatenate(owned)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages).take(pa.array(owned)), pa.array(np.concatenate(sizes)), pa.concat_arrays(phrases),
                 pa.array(np.concatenate(counts)), pa.array(ids, id_type).take(pa.array(owned))],
                names=["lang", "size", "phrase", "occurrences", "doc_id"])

    return (texts.mapInArrow(run, schema).groupBy("lang", "size", "phrase")
            .agg(F.sum("occurrences").alias("occurrences"), F.min("doc_id").alias("doc_id")))


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, bitmap_bits: int = 26,
                     fingerprint_bits: int = 48) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are left
    out. A-Z count as a-z. Null texts have no words; texts without a language
    count as ``und``; repeated rows count again. Columns as in
    :func:`read_phrases`; without words the result is empty. The bitmap of
    frequent fingerprints has ``2 ** bitmap_bits`` places, 8 MB by default;
    where it gets crowded, or fingerprints of ``fingerprint_bits`` often meet, more
    of them are counted, and the result stays the same.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    bitmap, frequent = np.zeros(1 << (bitmap_bits - 3), np.uint8), None
    for first, last in ((1, 1), (2, 2), (3, longest)):
        if first > longest:
            break
        counts = count_runs(texts, first, last, frequent, fingerprint_bits)
        bitmap = bitmap | bitmap_of(counts.where(F.col("occurrences") >= least), bitmap_bits)
        frequent = spark.sparkContext.broadcast(bitmap)
    found = read_phrases(texts, longest, frequent, fingerprint_bits)
    return found.where((F.col("occurrences") >= least) | (F.col("size") == 0))


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """Candidates of two words or more with the score of their weakest cut.

    ``phrases`` is the stored result of :func:`frequent_phrases`. Cut into two
    parts that occur ``l`` and ``r`` times, a phrase that occurs ``a`` times
    among ``n`` words scores ``floor(1000 * a * n / (l * r))``. The lowest score
    counts, on ties the earliest cut. Columns: ``lang``, ``phrase``, ``size``,
    ``a``, ``l``, ``r``, ``n``, ``score`` and ``doc_id``.
    """
    def part(name: str) -> DataFrame:
        return phrases.where("size > 0").select("lang", F.col("phrase").alias(f"{name}_part"),
                                                F.col("occurrences").alias(name))

    totals = phrases.where("size = 0").select("lang", F.col("occurrences").alias("n"))
    words = F.split("phrase", " ")
    cuts = (phrases.where("size > 1")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("l_part", F.array_join(F.slice(words, 1, F.col("cut")), " "))
            .withColumn("r_part", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    rated = (cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
             .withColumn("up", exact("occurrences") * 1000 * exact("n"))
             .withColumn("down", exact("l") * exact("r"))
             .withColumn("score", F.expr("up div down")))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (rated.groupBy("lang", "phrase", "size", F.col("occurrences").alias("a"), "n", "doc_id").agg(weakest)
            .select("lang", "phrase", "size", "a", "weakest.l", "weakest.r", "n", "weakest.score", "doc_id"))


def without_contained(candidates: DataFrame, share: int = 100) -> DataFrame:
    """``candidates`` but for those inside a longer one that occurs at least
    ``share`` percent as often."""
    words = F.split("phrase", " ")
    inner = (candidates.where("size > 2")
             .select("lang", "size", words.alias("words"), F.col("a").alias("longer"),
                     F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
             .select("lang", "longer", F.explode(F.transform(
                 F.sequence(F.lit(1), F.col("size") - F.col("part") + 1),
                 lambda i: F.array_join(F.slice("words", i, F.col("part")), " "))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (candidates.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer"))


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, **settings) -> DataFrame:
    """The ``best`` collocations of each language, ranked from 1 by ``score``, then
    count, then phrase. Parameters as in :func:`frequent_phrases`, columns as in
    :func:`scored_phrases`."""
    phrases = stored(frequent_phrases(documents, least, longest, **settings), "phrases")
    kept = without_contained(scored_phrases(phrases))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
