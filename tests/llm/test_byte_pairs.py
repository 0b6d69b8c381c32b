"""Byte-pair encoding against the tiktoken library."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from reelstats.llm import byte_pairs

SCHEMA = "doc_id long, text string, row string, ids string"


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def tokens(request) -> list[bytes]:
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken"))


def made_up_texts(tokens: list[bytes]) -> list[str | None]:
    """Made-up texts: odd white space, signs of many scripts, long repeats, joined tokens."""
    draw = random.Random(3)
    blanks = "ab  \n\t\r\x1c 　 's.1é"
    texts = ["".join(draw.choice(blanks) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += ["".join(tokens[draw.randrange(len(tokens))].decode(errors="ignore") for _ in range(30)).replace(" ", gap)
              for gap in ("", " ") for _ in range(500)]
    return texts + [None, "", " ", "  ", "a", "a" * 9999, "ab" * 999, " " * 3000, "日本語" * 500, "🎉é\x00",
                    "<|endoftext|>", "athe atheist", "same", "same"]


def test_ids_are_those_of_the_library(spark, tokens, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_IDS", 30_000)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    texts = made_up_texts(tokens)
    documents = spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(texts)], SCHEMA)
    found = byte_pairs.with_ids(documents, tokens, keep_text=False, decode=True).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.row.doc_id] or ""
        assert byte_pairs.np.frombuffer(row.ids, byte_pairs.ID_TYPE).tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_merges_that_allow_an_earlier_one():
    """A made-up vocabulary in which merging ``ab`` (rank 258) allows ``abcd`` of
    rank 256, which then comes before other merges of rank 258."""
    tokens = [bytes([i]) for i in range(256)] + [b"abcd", b"cd", b"ab", b"abcda", b"bc"]
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    encoder = byte_pairs.Encoder(byte_pairs.Merges(tokens))
    for text in ("abcd", "abcdab", "xabcdabcdab", "abcdabab", "cdab"):
        assert encoder.encode([text.encode()])[0].tolist() == library.encode_ordinary(text)


def test_ids_decode_alone_and_an_empty_table_stays_empty(spark, tokens):
    documents = spark.createDataFrame([(1, "round trip é", None, None), (2, None, None, None)], SCHEMA)
    encoded = byte_pairs.with_ids(documents, tokens).select("row.doc_id", "ids")
    found = byte_pairs.with_decoded(encoded, tokens).select("row.doc_id", "decoded").collect()
    assert {r.doc_id: r.decoded.decode() for r in found} == {1: "round trip é", 2: ""}
    assert byte_pairs.with_ids(documents.limit(0), tokens, decode=True).collect() == []


def test_a_vocabulary_must_have_all_bytes():
    with pytest.raises(ValueError, match="lacks the bytes"):
        byte_pairs.Merges([b"a", b"b"])
