"""Language of a text by a string kernel and ridge regression.

Two texts are as similar as the share of byte n-grams (one to ``ORDERS`` bytes
long, present or absent) that they have in common. A few hundred labelled texts
serve as landmarks; the Nyström method turns the similarities with them into
features, on which one ridge regression per language is fitted. To score, a
batch of presence rows is multiplied with the n-grams of the landmarks and the
regression weights.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import labelled_sample, map_texts, stored

ORDERS = 3
# N-grams are counted as present in so many hashed places.
PLACES = 1 << 15
# Labelled texts of each language that a fit draws, and landmarks among them.
PER_LANGUAGE = 500
LANDMARKS = 256
RIDGE = 1e-3
# Language of texts without any letter.
UNKNOWN = "und"
# Bytes of a text that are hashed at once, and rows multiplied at once.
PIECE_BYTES = 1 << 20
ROWS = 64

_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class LanguageModel(NamedTuple):
    """Languages, and for each the weight of every n-gram place."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray


def has_letter(text: bytes | None) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    if not text:
        return False
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def mark(text: bytes, row: np.ndarray) -> None:
    """Set the places of a text's n-grams in ``row``, letters in lower case."""
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode(), np.uint8)
    for start in range(0, len(codes), PIECE_BYTES):
        piece = codes[start:start + PIECE_BYTES + ORDERS - 1].astype(np.uint32)
        grams = piece
        for order in range(1, ORDERS + 1):
            if order > 1:
                grams = grams[:-1] * np.uint32(257) + piece[order - 1:]
            row[(grams + np.uint32(order)) * np.uint32(2_654_435_761) >> np.uint32(17)] = 1


def presence(texts: list) -> np.ndarray:
    """One 0/1 row of n-gram places for each text."""
    rows = np.zeros((len(texts), PLACES), np.uint8)
    for text, row in zip(texts, rows):
        mark(text or b"", row)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    """Presence rows scaled to length one; products are then kernel values."""
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, dtype=np.float32), 1))[:, None]


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", per_language: int = PER_LANGUAGE,
        landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language.

    ``labels`` has ``doc_id`` and ``label`` (the language). Only hashed
    presence rows of the sample reach the driver. Without labelled texts the
    model knows no language and every text is ``UNKNOWN``.
    """
    def make():
        return lambda texts: [[p.tobytes() for p in np.packbits(presence(texts), axis=1)]]

    sample = stored(labelled_sample(documents, labels, per_language, text), "language-sample")
    found = (map_texts(sample, "text", [T.StructField("presence", T.BinaryType())], make, keep_text=False)
             .select("row.doc_id", "row.label", "presence").toPandas().sort_values(["doc_id", "label"]))
    languages = sorted(set(found["label"]))
    if not languages:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32), np.zeros(0))
    packed = np.array([np.frombuffer(p, np.uint8) for p in found["presence"]])
    chosen = np.random.default_rng(0).permutation(len(packed))[:landmarks]
    marks = _unit(np.unpackbits(packed[chosen], axis=1)).astype(np.float32)
    kernel = np.concatenate([_unit(np.unpackbits(packed[i:i + ROWS], axis=1)).astype(np.float32) @ marks.T
                             for i in range(0, len(packed), ROWS)]).astype(np.float64)

    # Nyström features: similarities times the inverse root of those among landmarks
    values, vectors = np.linalg.eigh(kernel[chosen])
    kept = values > values.max() * 1e-6
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    middle = features.mean(axis=0)
    features -= middle
    targets = (found["label"].to_numpy()[:, None] == np.array(languages)).astype(float)
    solved = np.linalg.solve(features.T @ features + RIDGE * len(features) * np.eye(features.shape[1]),
                             features.T @ (targets - targets.mean(axis=0)))
    offsets = targets.mean(axis=0) - middle @ solved
    # presence @ marks.T @ root @ solved, with the products of constants done once
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32), offsets)


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                  keep_text: bool = True) -> DataFrame:
    """Each document as the struct ``row`` with ``language`` and ``score``.

    Whole texts are read. The score is the output of the language's regression,
    held between 0 and 1. Null texts and texts without a letter are
    ``UNKNOWN`` with score 0.
    """
    def make():
        def apply(texts: list) -> list:
            names, scores = [], []
            for start in range(0, len(texts), ROWS):
                part = texts[start:start + ROWS]
                outputs = _unit(presence(part)).astype(np.float32) @ model.weights + model.offsets
                for value, output in zip(part, outputs):
                    known = has_letter(value) and len(output) > 0
                    names.append(model.languages[output.argmax()] if known else UNKNOWN)
                    scores.append(float(min(max(output.max(), 0), 1)) if known else 0.0)
            return [names, scores]
        return apply

    return map_texts(documents, text, [T.StructField("language", T.StringType()),
                                       T.StructField("score", T.DoubleType())], make, keep_text)
