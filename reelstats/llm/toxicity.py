"""Toxicity categories by a chain of linear classifiers.

The categories have an order. Each has a logistic regression on the words and
word beginnings that a text contains (inflected forms share a beginning) and on the probabilities of
the categories before it. For training, those probabilities come from models
that did not see the document (out-of-fold), so that a later classifier learns
how far to trust them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import ascii_lower, fit_logistic, labelled_sample, map_texts, sigmoid, stored

# ASCII letters and anything beyond ASCII make up words.
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"
WORDS = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
# Characters of a word's beginning.
STEM = 4
# Documents with and without the last category that a fit draws, words that
# serve as features, and folds.
PER_CLASS = 3_000
VOCABULARY = 1_024
FOLDS = 3
PENALTY = 1e-4


class Chain(NamedTuple):
    """Categories in order, the words that count, and one row of weights per
    category: words, earlier categories, intercept."""

    categories: list[str]
    words: list[bytes]
    weights: list[np.ndarray]


def informative_words(sample: DataFrame, categories: list[str], limit: int = VOCABULARY) -> list[bytes]:
    """Words and beginnings (marked by a closing ``*``) whose presence tells
    most about any of the categories.

    Counted by Spark over whole texts; words are ranked by their largest
    chi-square statistic and only ``limit`` of them leave the cluster.
    """
    words = F.filter(F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS), lambda w: w != "")
    stems = F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    present = sample.select(*categories, F.explode(F.array_union(words, stems)).alias("word"))
    sums = [F.sum(c).alias(f"sum_{i}") for i, c in enumerate(categories)]
    totals = sample.agg(F.count(F.lit(1)).alias("rows"), *sums).first()
    counted = present.groupBy("word").agg(F.count(F.lit(1)).alias("rows"), *sums).where("rows >= 3")
    scores = []
    for i in range(len(categories)):
        share = (totals[f"sum_{i}"] or 0) / max(totals["rows"], 1)
        spread = F.col("rows") * share * (1 - share) + 1
        scores.append(F.pow(F.col(f"sum_{i}") - F.col("rows") * share, F.lit(2)) / spread)
    best = F.greatest(*scores, F.lit(0))
    return [bytes(r.word) for r in counted.orderBy(best.desc(), "word").limit(limit)
            .select(F.col("word").cast("binary").alias("word")).collect()]


def _present(texts: list, places: dict[bytes, int]) -> list[list[int]]:
    """Places of the known words and beginnings in each text."""
    found = []
    for text in texts:
        words = set(WORDS.findall((text or b"").lower()))
        words |= {w.decode("utf-8", "replace")[:STEM].encode() + b"*" for w in words}
        found.append(sorted(places[w] for w in words if w in places))
    return found


def _matrix(found: list[list[int]], width: int) -> np.ndarray:
    rows = np.zeros((len(found), width))
    for row, places in zip(rows, found):
        row[places] = 1
    return rows


def train_chain(words: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One row of weights per column of ``labels``, in order."""
    part = np.arange(len(words)) % folds
    weights, inputs = [], words
    for column in labels.T.astype(float):
        unseen = np.zeros(len(words))
        for fold in range(folds):
            held = part == fold
            model = fit_logistic(inputs[~held], column[~held], PENALTY)
            unseen[held] = sigmoid(inputs[held] @ model[:-1] + model[-1])
        weights.append(fit_logistic(inputs, column, PENALTY))
        inputs = np.column_stack([inputs, unseen])
    return weights


def fit(documents: DataFrame, labels: DataFrame, categories: list[str], text: str = "text",
        per_class: int = PER_CLASS, vocabulary: int = VOCABULARY) -> Chain:
    """Fit a chain on about ``per_class`` documents with and as many without
    the last category, which all others feed.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Rows with a null
    category are left out. With fewer documents than folds every category
    scores a half.
    """
    drawn = labelled_sample(documents, labels.withColumn("label", F.col(categories[-1])), per_class, text)
    sample = stored(drawn.drop("label").join(labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"]),
                                             "doc_id"), "toxicity-sample")
    words = informative_words(sample, categories, vocabulary)
    places = {w: i for i, w in enumerate(words)}

    def make():
        return lambda texts: [_present(texts, places)]

    found = (map_texts(sample, "text", [T.StructField("places", T.ArrayType(T.IntegerType()))], make, keep_text=False)
             .select("row.doc_id", *[F.col(f"row.{c}") for c in categories], "places")
             .toPandas().sort_values("doc_id"))
    if len(found) < FOLDS:
        return Chain(categories, [], [np.zeros(i + 1) for i in range(len(categories))])
    rows = _matrix([list(p) for p in found["places"]], len(words))
    return Chain(categories, words, train_chain(rows, found[categories].to_numpy()))


def with_categories(documents: DataFrame, chain: Chain, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Each document as the struct ``row`` with one probability per category.

    Whole texts are read; null counts as empty. Repeated rows stay, each with
    the same probabilities. Categories are predicted in
    the order of the chain, each from the words and the probabilities before.
    """
    places = {w: i for i, w in enumerate(chain.words)}

    def make():
        def apply(texts: list) -> list:
            inputs, scores = _matrix(_present(texts, places), len(places)), []
            for weights in chain.weights:
                scores.append(sigmoid(inputs @ weights[:-1] + weights[-1]))
                inputs = np.column_stack([inputs, scores[-1]])
            return scores
        return apply

    return map_texts(documents, text, [T.StructField(c, T.DoubleType()) for c in chain.categories], make, keep_text)
