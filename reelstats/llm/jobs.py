"""Jobs that apply the text operators to a folder of tables.

Each takes ``(spark, tables_dir)`` and returns one row per row of the table it
works on. ``documents`` has ``doc_id``, ``text``, ``lang``; ``labels`` has
``doc_id`` and 0/1 judgements; ``pages`` has ``page_id``, ``url``, ``html``;
``benchmark`` has ``item_id`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import byte_pairs, collocations, decontaminate, exact_dedup, language, pieces, quality, simhash, warc
from reelstats.llm.common import read
from reelstats.session import work_dir


def id_remainder(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays.

    Texts are equal when identical after lower-casing A-Z. Columns: ``doc_id``,
    ``keep_id`` (largest id of the group), ``group_size``, ``kept``, ``text_sha256``.
    """
    return exact_dedup.duplicate_groups(read(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its SimHash and the group of its near copies.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over fingerprints that differ by 3 bits or fewer.
    """
    found = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document.

    One third of the documents, ``held_out``, is kept from the fit, so that
    the scores can be judged on it. Columns: ``doc_id``, ``held_out``,
    ``score``, ``predicted``.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(documents, labels.where(id_remainder(3) != 1))
    return (quality.with_scores(documents, model, keep_text=False)
            .select("row.doc_id", "score")
            .select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text alone.

    One fifth of the documents, ``held_out``, is kept from the fit. Columns:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    documents = read(spark, tables_dir, "documents")
    labels = documents.select("doc_id", F.col("lang").alias("label")).where(id_remainder(5) != 0)
    model = language.fit(documents, labels)
    return (language.with_language(documents.select("doc_id", "text"), model, keep_text=False)
            .select("row.doc_id", "language", "score")
            .select("doc_id", (id_remainder(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the records.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the whole
    payload, ``record_type``, and ``refers_to``: for a ``revisit`` the page that
    holds the same payload.
    """
    archives = work_dir(spark, "archives")
    pages = read(spark, tables_dir, "pages")
    warc.write_archives(pages, archives)
    records = warc.read_archives(spark, archives, with_payload=False).where("last")
    of_revisit = F.col("record_type") == "revisit"
    kind = pages.schema["page_id"].dataType
    return records.select(
        warc.page_of(F.col("record_id")).cast(kind).alias("page_id"),
        F.when(of_revisit, F.col("declared_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(of_revisit, F.col("declared_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", warc.page_of(F.col("refers_to")).cast(kind).alias("refers_to"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it lies in passages of the benchmark.

    A passage is ten consecutive words of an item, or a whole shorter item.
    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted item ids, joined by commas) and ``contaminated``.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_contamination(documents, read(spark, tables_dir, "benchmark"), keep_text=False)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("row.doc_id", "n_words", decontaminate.hit_words("spans").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language.

    Columns: ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of the
    two parts of its weakest cut ``l`` and ``r``, all words of the language
    ``n``, and ``score``.
    """
    found = collocations.collocations(read(spark, tables_dir, "documents"), least=100, longest=5, best=2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents as pieces of a vocabulary and decode them again.

    Columns: ``doc_id``, ``n_pieces``, ``pieces`` and ``restored``: whether the
    decoded text is the document's.
    """
    documents = read(spark, tables_dir, "documents")
    vocabulary = pieces.count_scores(documents, model_file or vocabulary_file())
    documents = documents.select("doc_id", "text", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    found = pieces.with_pieces(documents, vocabulary, keep_text=False, decoded=True)
    return found.select("row.doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces",
                        F.sha2(F.col("decoded").cast("binary"), 256).eqNullSafe(F.col("row.text_sha256")).alias("restored"))


def rank_file() -> str:
    """The ranks of a byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_encoded_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents by byte pairs and decode them again.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the ids as little-endian
    32-bit integers, and ``decoded_sha256`` of the decoded bytes.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = byte_pairs.with_ids(documents, byte_pairs.load_ranks(ranks or rank_file()), keep_text=False, decode=True)
    return found.select("row.doc_id", (F.octet_length("ids") / byte_pairs.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
