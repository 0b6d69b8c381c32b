"""Collocations against counting every phrase of small texts by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelstats.llm.collocations import Fingerprints, collocations, frequent_phrases, joined_words, split_words

SCHEMA = "doc_id long, text string, lang string, phrase string"


def counted(rows: list[tuple], longest: int = 5) -> tuple[dict, Counter]:
    """Occurrences of every phrase, and all words, by language."""
    phrases, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    phrases.setdefault(lang, Counter())[tuple(words[i:i + n])] += 1
    return phrases, totals


def expected(rows: list[tuple], least: int, best: int) -> list[tuple]:
    phrases, totals = counted(rows)
    result = []
    for lang, counts in phrases.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in candidates.items())
            if not inside:
                score, _, l, r = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k,
                                      counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows(seed: int = 5) -> list[tuple]:
    """Made-up texts over few words, with odd blanks, breaks, letters and repeats."""
    draw = random.Random(seed)
    words = ["the", "The", "new", "York", "york", "é", "É", "a", "a", "ab", "b", "\x00", " x", "-"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b", ";"]
    rows = [(i, "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))),
             draw.choice(["en", "fr", None]), "clash") for i in range(80)]
    rows += [(90, None, "en", None), (91, "", "en", None), (92, " . ", None, None), rows[0], rows[0]]
    return rows + [(93, "new york is a b " * 400, "en", None), (94, "a. b a b, " * 2000, "xx", None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows()


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("slice_bytes,settings", [
    (1 << 19, {}),
    (700, {}),
    # fingerprints and bitmaps so short that most phrases collide
    (5000, {"fingerprint_bits": 5, "bitmap_bits": 10}),
])
def test_equals_counting_by_hand(spark, rows, monkeypatch, slice_bytes, settings):
    monkeypatch.setattr("reelstats.llm.collocations.SLICE_BYTES", slice_bytes)
    monkeypatch.setattr("reelstats.llm.collocations.READ_BYTES", slice_bytes)
    got = found(collocations(spark.createDataFrame(rows, SCHEMA), least=12, best=40, **settings))
    assert got == expected(rows, 12, 40)


def test_points_to_an_occurrence(spark, rows):
    phrases = frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=12).where("size > 0").collect()
    texts = {r[0]: r for r in rows}
    assert len(phrases) > 50
    for p in phrases:
        assert tuple(p.phrase.split(" ")) in counted([texts[p.doc_id]])[0][p.lang]


def test_spelled_words_are_those_that_are_hashed():
    # made-up text with signs that other splitters take for blanks or ends of lines
    text = "  new\tyork, é\x1cb\x85c\u2028d\xa0e.\r\n\x0b\x00 f;g!  h?\x0c:".encode()
    starts, ends, _, _ = Fingerprints().words(np.frombuffer(text, np.uint8))
    words = split_words(text)
    assert words.to_pylist() == [text[i:j].decode() for i, j in zip(starts, ends)]
    assert joined_words(words, np.array([0, 4]), 2).to_pylist() == ["new york", "f g"]
    assert split_words(b" .\n").to_pylist() == []


def test_no_words_give_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, "en", None), (2, " ,", None, None)], SCHEMA)).collect() == []
