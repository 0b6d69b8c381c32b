"""Accuracy of the fitted models on documents that they have not seen."""

from __future__ import annotations

import re

from conftest import data_dir

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import jobs, language, quality, toxicity
from reelstats.llm.common import fit_logistic

ODD = "doc_id long, text string, label string, row string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: null, empty, no letters, one character, very long."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate([None, "", " 12 !", "a", "lorem ipsum " * 20_000])], ODD)


def test_quality_on_held_out_documents(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    found = jobs.quality_scores(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.97


def test_quality_learns_from_every_document(spark):
    """Each made-up text has words of its own, and far more than two parts of text are trained on."""
    rows = [(i, " ".join(f"{'good' if i % 2 else 'poor'}{i}x{j * i % 97}" for j in range(300)), i % 2) for i in range(240)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(documents, documents.select("doc_id", "label"), together=150)
    assert b"poor" in model.bad and b"good" in model.good
    assert max(len(model.bad), len(model.good)) <= quality.DICTIONARY_BYTES
    assert len(set(re.findall(rb"poor(\d+)x", model.bad))) > 40


def test_calibration_counts_repeated_rows():
    rng = np.random.default_rng(3)
    x, times = rng.normal(size=(50, 2)), rng.integers(1, 5, 50)
    y = (x[:, 0] + rng.normal(size=50) > 0).astype(float)
    repeated = fit_logistic(np.repeat(x, times, axis=0), np.repeat(y, times))
    assert fit_logistic(x, y, times=times) == pytest.approx(repeated)


def test_language_on_held_out_documents(spark):
    documents = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, data_dir("sf0.1")).where("held_out").join(documents, "doc_id").where("lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.98


def test_models_without_labels_score_odd_texts(spark, odd):
    none = spark.createDataFrame([], "doc_id long, label int, toxic int")
    scores = [r.score for r in quality.with_scores(odd, quality.fit(odd, none)).collect()]
    assert scores == pytest.approx([0.5] * 5)
    names = language.with_language(odd, language.fit(odd, none.select("doc_id", F.col("label").cast("string")))).collect()
    assert {(r.language, r.score) for r in names} == {("und", 0.0)}
    chain = toxicity.fit(odd, none, ["toxic"])
    assert [r.toxic for r in toxicity.with_categories(odd, chain).collect()] == [0.5] * 5


def test_texts_without_letters_have_no_language(spark, odd):
    labels = spark.createDataFrame([(3, "xx"), (4, "la")], "doc_id long, label string")
    found = language.with_language(odd, language.fit(odd, labels)).collect()
    assert {r.row.doc_id: r.language for r in found} == {0: "und", 1: "und", 2: "und", 3: "xx", 4: "la"}


def test_chain_uses_earlier_categories():
    rng = np.random.default_rng(2)
    words = (rng.random((600, 8)) < 0.3).astype(float)
    first = words[:, 0].astype(int)
    weights = toxicity.train_chain(words, np.column_stack([first, first]))
    assert len(weights[1]) == len(weights[0]) + 1 and weights[1][-2] > 0


def test_last_category_needs_those_before_it(spark):
    """The last category holds for texts with one of two words but not both,
    which no linear model of words can tell."""
    texts = [(i, f"w{i % 5} {'alpha' if i % 2 else 'none'} {'bravo' if i // 2 % 2 else 'nil'}") for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    alpha, bravo = F.col("text").contains("alpha"), F.col("text").contains("bravo")
    labels = documents.select("doc_id", (alpha & bravo).cast("int").alias("both"), (alpha != bravo).cast("int").alias("one"))

    def right(categories):
        found = toxicity.with_categories(documents, toxicity.fit(documents, labels, categories)).select("row.doc_id", "one")
        return found.join(labels.withColumnRenamed("one", "is_one"), "doc_id").where("(one >= 0.5) = (is_one = 1)").count()

    assert right(["both", "one"]) == 400
    assert right(["one"]) < 350


def test_toxic_texts_are_told_apart(spark):
    texts = [(i, f"word{'abcdefg'[i % 7]} plain talk {'you fool' if i % 3 == 0 else 'you there'}") for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    chain = toxicity.fit(documents, labels.where("doc_id < 200"), ["toxic"])
    found = toxicity.with_categories(documents, chain).where("row.doc_id >= 200").collect()
    assert all((r.toxic > 0.5) == (r.row.doc_id % 3 == 0) for r in found)
