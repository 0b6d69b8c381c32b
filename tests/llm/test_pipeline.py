"""The stages of the corpus pipeline on odd rows; all texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.session import work_dir

# Columns beside those of documents, with names that the operators use themselves.
EXTRA = ["row", "score", "digest", "fingerprint", "spans", "items", "n_words", "giant", "label", "component_id", "pieces"]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          + ", ".join(f"{name} string" for name in EXTRA))
PASSAGE = "which of these seven rivers flows north past the old capital city"


@pytest.fixture(scope="module")
def tables(spark):
    """Good and bad documents, copies, a benchmark passage, nulls and a very long text."""
    rng = random.Random(3)
    good = ["".join(rng.choices("abcdefghijklm", k=6)) for _ in range(300)]
    bad = ["".join(rng.choices("NOPQRSTUVWXYZ0123456789", k=9)) for _ in range(300)]
    texts = [" ".join(rng.choices(good if i % 3 else bad, k=150)) for i in range(240)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(240)] + [(5, None, None), (None, 1, 1)]
    texts += [texts[1].upper().lower(), texts[2] + " " + good[0], f"{texts[4]} {PASSAGE} {texts[5]}", PASSAGE]
    texts += [" ".join(rng.choices(good, k=20_000)), None, "", " ", None]
    rows = [(i, t, None, None, len(t or ""), *EXTRA) for i, t in enumerate(texts)]
    rows += [rows[7], (None, texts[8], *rows[8][2:]), (None, None, *[None] * (3 + len(EXTRA)))]
    folder = work_dir(spark, "test_pipeline")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, "")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_decisions_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.run(spark, tables)
    assert left.schema["pieces"].dataType.simpleString() == "array<int>"
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    bad = set(range(0, 240, 3))
    assert not ids & bad
    # of equal texts the largest id stays; a document that is all passage goes
    assert 240 in ids and 1 not in ids and 243 not in ids
    assert left.where(F.contains("text", F.lit(PASSAGE))).count() == 0
    # 1, 2 and 8 have copies; nearly all others are clean and stay
    clean = set(range(240)) - bad - {1, 2, 8}
    assert len(clean - ids) <= len(clean) // 50
    assert left.where("doc_id = 7").count() == 1
