"""Text quality by compression against good and bad text.

Two zstandard dictionaries are built from all labelled text, one from good and
one from bad documents. Text of bounded size gives one dictionary, and many
dictionaries are combined by training on their contents. A text that is written like the good ones compresses
better with the good dictionary. The difference of the two compressed sizes,
divided by their sum, becomes a probability by logistic calibration on labelled
documents that the dictionaries have not seen. Text that repeats itself hides
that difference, so the calibration also takes how far the text shrinks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import fit_logistic, map_texts, sigmoid
from reelstats.session import ship_package

# Texts are compressed in blocks of this many bytes, so that the dictionary
# counts as much at the end of a long text as at its beginning.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 65_536
LEVEL = 3
# Blocks that are trained on together, and the shortest that say anything.
BLOCKS = 6_000
LEAST_BYTES = 16
# A block of a few bytes grows when compressed; more than this says nothing.
MOST_RATIO = 2.0


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text, and the calibration of scores."""

    bad: bytes
    good: bytes
    weights: tuple


def blocks_of(text: bytes) -> list[bytes]:
    """A text in blocks; an empty text is one empty block."""
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text) or 1, BLOCK_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=ready, **options)


def _measure(text: bytes, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Normalised size difference, and mean compressed size per byte."""
    blocks = blocks_of(text)
    with_bad = sum(len(bad.compress(b)) for b in blocks)
    with_good = sum(len(good.compress(b)) for b in blocks)
    both = with_bad + with_good
    return (with_bad - with_good) / both, min(both / 2 / (len(text) or 1), MOST_RATIO)


def _terms(difference: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Calibration inputs, brought to similar scales."""
    d, r = np.asarray(difference) * 10, np.asarray(ratio) * 2
    return np.column_stack([d, r, d * d, r * r, d * r])


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary; with too little text for training, the text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _learned(documents: DataFrame, text: str, together: int) -> bytes:
    """A dictionary of all ``documents``, trained on about ``together`` blocks in each task.

    The dictionaries of the tasks are cut into blocks and trained on in turn, until one is left.
    """
    pieces = DICTIONARY_BYTES // BLOCK_BYTES
    if together < 2 * pieces:
        raise ValueError(f"at least {2 * pieces} blocks must be trained on together, the contents of two dictionaries")
    size = F.ceil(F.octet_length(text) / BLOCK_BYTES).cast("int")
    count = documents.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    cut = F.transform(F.sequence(F.lit(0), size - 1),
                      lambda i: F.substring(F.col(text).cast("binary"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = (documents.where(F.octet_length(text) > 0).select(F.xxhash64("doc_id").alias("origin"), F.explode(cut).alias("block"))
              .where(F.octet_length("block") >= LEAST_BYTES))

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        found = blocks_of(_dictionary(frame.sort_values("place")["block"].tolist()))
        return pd.DataFrame({"origin": frame["part"].iloc[0], "number": range(len(found)), "block": found})

    ship_package(documents.sparkSession)
    while True:
        parts = max(1, -(-count // together))
        # equal blocks of many documents are dealt over all parts
        part = F.pmod(F.xxhash64("origin", "block"), F.lit(parts))
        blocks = (blocks.select(part.alias("part"), F.xxhash64("block").alias("place"), "block")
                  .groupBy("part").applyInPandas(train, "origin long, number int, block binary"))
        if parts == 1:
            return b"".join(bytes(r.block) for r in sorted(blocks.collect(), key=lambda r: r.number))
        count = parts * pieces


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", together: int = BLOCKS) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad); null labels are left
    out. Two thirds of the documents give the dictionaries, the rest the
    calibration. A task trains on about ``together`` blocks of text. Without
    documents of both labels every text scores the share of good ones, or a half.
    """
    known = labels.select("doc_id", "label").dropna().distinct()
    for_blocks = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(3)) > 0
    texts = documents.select("doc_id", F.col(text).alias("text"))
    bad, good = (_learned(texts.where(for_blocks).join(known.where(F.col("label") == label), "doc_id"), "text", together)
                 for label in (0, 1))

    # rounded, so that there are few different measures however many documents there are
    measured = (_with_measures(texts.where(~for_blocks).join(known, "doc_id"), "text", bad, good, keep_text=False)
                .groupBy("row.label", F.round("difference", 4).alias("difference"), F.round("ratio", 2).alias("ratio"))
                .agg(F.count(F.lit(1)).alias("times")).orderBy("label", "difference", "ratio").toPandas())
    label, times = measured["label"].to_numpy(dtype=float), measured["times"].to_numpy(dtype=float)
    if len(set(label)) < 2:
        share = np.average(label, weights=times) if len(label) else 0.5
        odds = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return QualityModel(bad, good, (0.0,) * 5 + (odds,))
    weights = fit_logistic(_terms(measured["difference"], measured["ratio"]), label, penalty=1e-5, steps=5_000, times=times)
    return QualityModel(bad, good, tuple(weights))


def _with_measures(rows: DataFrame, text: str, bad: bytes, good: bytes, keep_text: bool) -> DataFrame:
    def make():
        with_bad, with_good = _compressor(bad), _compressor(good)
        return lambda texts: list(zip(*(_measure(t or b"", with_bad, with_good) for t in texts)))

    return map_texts(rows, text, [T.StructField("difference", T.DoubleType()),
                                  T.StructField("ratio", T.DoubleType())], make, keep_text)


def with_scores(documents: DataFrame, model: QualityModel, text: str = "text",
                keep_text: bool = True) -> DataFrame:
    """Each document as the struct ``row`` with its ``score`` from 0 to 1.

    Whole texts are scored; null counts as empty, and an empty text scores as
    the calibration has it for texts that don't shrink.
    """
    weights = np.array(model.weights)

    def make():
        bad, good = _compressor(model.bad), _compressor(model.good)

        def apply(texts: list) -> list:
            found = np.array([_measure(t or b"", bad, good) for t in texts])
            return [sigmoid(_terms(found[:, 0], found[:, 1]) @ weights[:-1] + weights[-1])]
        return apply

    return map_texts(documents, text, [T.StructField("score", T.DoubleType())], make, keep_text)


def keep_good(documents: DataFrame, model: QualityModel, text: str = "text",
              least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns."""
    return with_scores(documents, model, text).where(F.col("score") >= least).select("row.*")
