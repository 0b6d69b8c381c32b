"""From raw documents to encoded training text, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on, with the columns of ``documents``; the last adds the encoded text.
``run`` stores the result of every stage in the shared folder, so that a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import decontaminate, exact_dedup, pieces, quality, simhash
from reelstats.llm.common import read, stored
from reelstats.llm.jobs import vocabulary_file


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are written more like those labelled bad."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.fit(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in the case of A-Z at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with linked fingerprints."""
    return simhash.keep_one_of_each_group(docs, words=3, radius=3)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark from the texts."""
    clean = decontaminate.remove_passages(docs, read(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the pieces of each text as ``pieces``, in place of a column of that name."""
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "pieces"]
    return pieces.with_pieces(docs, pieces.count_scores(docs, vocabulary_file())).select(*others, "pieces")


STAGES = [
    ("quality", drop_poor_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
