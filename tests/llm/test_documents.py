"""Duplicates, benchmark passages and pieces of documents, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from reelstats.llm import decontaminate, exact_dedup, pieces, simhash

SCHEMA = "doc_id long, text string, row string, label int"


def documents(spark, texts):
    """Texts with ids from 1 and two columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts, 1)], SCHEMA)


ODD = [None, "", " ", "Same text", "same TEXT", "Éa", "éa", "word " * 3000, "word " * 3000]


def test_exact_copies_keep_the_largest_id(spark):
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(spark, ODD)).collect()}
    groups = {}
    for i, text in enumerate(ODD, 1):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_exact_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = documents(spark, ["a", "b"]).unionByName(documents(spark, ["a", "b"]))
    left = exact_dedup.drop_duplicates(rows)
    assert left.schema == rows.schema
    assert sorted(r.text for r in left.collect()) == ["a", "b"]
    assert exact_dedup.drop_duplicates(rows.limit(0)).count() == 0


def test_cuckoo_index_grows_and_deletes():
    index, digests = exact_dedup.CuckooIndex(2), [hashlib.sha256(bytes([i // 256, i % 256])).hexdigest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.insert(digest, i, 1)
    assert all(index.find(d) >= 0 for d in digests)
    assert all(index.delete(d) for d in digests[::2])
    assert [index.find(d) >= 0 for d in digests] == [i % 2 == 1 for i in range(3000)]
    assert not index.delete(digests[0])


def test_withdrawn_digests_leave_the_index(spark):
    def change(live):
        return spark.createDataFrame([("ab" * 32, 5, 1, live)], "digest string, doc_id long, size long, live boolean")

    index = exact_dedup.update_index(change(True), shards=3)
    assert exact_dedup.live_digests(index).count() == 1
    assert exact_dedup.live_digests(exact_dedup.update_index(change(False), index)).count() == 0


def test_repeated_digests_are_verified_in_the_index(spark, monkeypatch):
    rows = spark.range(400).selectExpr("sha2(cast(id % 40 as string), 256) as digest", "id as doc_id", "1L as size", "true as live")
    index = exact_dedup.stored(exact_dedup.update_index(rows.repartition(5), shards=2), "index")
    assert index.count() == 2 and index.agg(F.sum("hits")).first()[0] >= 40
    # twice as many digests as fit: the index gets more shards and loses nothing
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 20)
    more = rows.withColumn("live", F.col("doc_id") != 399).where("doc_id >= 390").withColumn("doc_id", F.col("doc_id") + 10)
    grown = exact_dedup.stored(exact_dedup.update_index(more, index), "index")
    assert grown.count() == 4
    found = {r.digest: (r.keep_id, r.group_size) for r in exact_dedup.live_digests(grown).collect()}
    # the digest of 39 was withdrawn, those of 30 to 38 got one more row
    assert found == {hashlib.sha256(str(i).encode()).hexdigest(): (370 + i, 11) if i >= 30 else (360 + i, 10) for i in range(39)}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    texts = [*ODD]
    for _ in range(40):
        base = rng.choices(words, k=120)
        texts += [" ".join(base), " ".join([*base[:-1], "other"]), " ".join(rng.choices(words, k=4))]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
             for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(None if t is None else t.encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert found == {i + 1: (prints[i], group[i] + 1) for i in range(len(texts))}
    left = simhash.keep_one_of_each_group(documents(spark, texts))
    assert {r.doc_id for r in left.collect()} == {g + 1 for g in group}


def test_links_of_many_similar_fingerprints(spark, monkeypatch):
    """Large shards are split; fingerprints go to four shards however many there are."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = base[rng.integers(0, 12, 900)]
    for _ in range(5):
        near ^= np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)
    values = np.unique(np.concatenate([base, near, np.array([0, (1 << 64) - 1], dtype=np.uint64)]))
    distinct = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long")
    assert simhash.block_shards(distinct, 3, 2048).count() == 4 * len(values)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 60)
    assert simhash.split_large_shards(simhash.block_shards(distinct, 3, 2), 3).agg(F.max("part")).first()[0] > 0
    number = {v: i for i, v in enumerate(values.view(np.int64).tolist())}
    found, expected = simhash.Groups(len(values)), simhash.Groups(len(values))
    links = [(number[r.a], number[r.b]) for r in simhash.fingerprint_links(distinct, 3).collect()]
    found.join(*np.array(links).T)
    expected.join(*np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3))
    assert (found.parent == expected.parent).all() and len(set(found.parent.tolist())) > 12


def test_tree_shards_meet_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64))]))
    at, shard, home = simhash.shards_of(values, simhash.plan_tree(values, 8), 3)
    places = [set() for _ in values]
    homes = {}
    for value, place, own in zip(at.tolist(), shard.tolist(), home.tolist()):
        places[value].add(place)
        if own:
            homes[value] = place
    assert len(homes) == len(values)
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3).tolist():
            assert homes[i] in places[j] or homes[j] in places[i]


@pytest.mark.parametrize("window", [3, 10])
def test_benchmark_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    words = list("abcdefgh")
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([5, 12, 1, 0, 3, 12])] + [(7, None), (1, "a b c d")]
    texts = [None, "", "!!", *(" ".join(rng.choices([*words, "Zé", "9"], k=rng.randrange(60))) for _ in range(50)), items[1][1].upper() + "."]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    phrases = [(tuple(w[i:i + window]), item) for item, t in items for w in [split(t)]
               for i in range(max(1, len(w) - window + 1)) if w]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.row.doc_id: r for r in decontaminate.with_contamination(documents(spark, texts), benchmark, window=window).collect()}
    for i, text in enumerate(texts, 1):
        own, hit, seen = split(text), set(), set()
        for phrase, item in phrases:
            for start in range(len(own) - len(phrase) + 1):
                if tuple(own[start:start + len(phrase)]) == phrase:
                    hit |= set(range(start, start + len(phrase)))
                    seen.add(item)
        r = found[i]
        assert r.n_words == len(own) and set(r["items"]) == seen
        assert {w for s in r.spans for w in range(s.start, s.end)} == hit


def test_passages_are_cut_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 20)
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, "seven eight nine")], "item_id long, text string")
    rows = documents(spark, ["Keep one, TWO three four five six end.", "clean text", "seven eight nine", None])
    # a stage holds one pass: only the last is left in the plan
    plan = decontaminate.with_contamination(rows, benchmark, window=3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    left = decontaminate.remove_passages(rows, benchmark, window=3)
    assert left.schema.names == rows.schema.names
    texts = {r.doc_id: r.text and " ".join(r.text.split()) for r in left.collect()}
    assert texts == {1: "Keep end.", 2: "clean text", 4: None}


def test_passages_in_many_long_texts(spark):
    """Texts of several times the size of an index, next to short ones."""
    benchmark = spark.createDataFrame([(1, "alpha bravo charlie")], "item_id long, text string")
    filler = "plain words here " * 60_000
    rows = documents(spark, [filler + "alpha bravo charlie " + filler if i % 3 else "alpha bravo charlie" for i in range(12)])
    found = decontaminate.with_contamination(rows, benchmark, keep_text=False).select("row.doc_id", "n_words", "spans").collect()
    assert {(r.n_words, tuple(map(tuple, r.spans))) for r in found} == {(3, ((0, 3),)), (360_003, ((180_000, 180_003),))}


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_chunked_scan_finds_the_best_sum(vocabulary):
    encoder, rng = pieces.Encoder(vocabulary), random.Random(1)
    for trial in range(150):
        parts = ["the ", "a", " ", "é", "ing ", "▁", "😀", "xq", "\n"] if trial % 2 else list("abcdeting")
        text = pieces.marked("".join(rng.choices(parts, k=rng.randint(1, 120))))
        best = encoder.forward(text)[0][-1]
        assert encoder.best_sum(text) == pytest.approx(best)
        size = rng.choice([17, 20, 33])
        cuts = [text[i:i + size] for i in range(0, len(text), size)]
        ahead = [text[i + size:i + size + vocabulary.longest - 1] for i in range(0, len(text), size)]
        states = pieces.crossings([encoder.transfer(c, a) for c, a in zip(cuts, ahead)])
        own = [(c + a)[begin:len(c) + end] for c, a, begin, end in zip(cuts, ahead, states, states[1:])]
        assert "".join(own) == text
        assert sum(map(encoder.best_sum, own)) == pytest.approx(best)


def test_pieces_decode_to_the_text(spark, vocabulary):
    texts = [*ODD, "a▁b  c\u0000퟿", "x" * 2000, "  two\n\nlines  "]
    for chunk in (300, 65_536):
        found = pieces.with_decoded(pieces.with_pieces(documents(spark, texts), vocabulary, chunk_chars=chunk), vocabulary)
        assert {r.row.doc_id: r.decoded for r in found.select(F.col("row"), "decoded").collect()} == dict(enumerate(texts, 1))


def test_pieces_do_not_depend_on_the_chunks(spark, vocabulary):
    """Words without spaces between their letters, and texts of many words with tied sums."""
    draw = random.Random(8)
    texts = ["".join(draw.choice(["aa", "a", " ", "  ", "ab", "\n", "é", "😀"]) for _ in range(900)) for _ in range(25)]
    found = [{r.row.doc_id: list(r.pieces) for r in pieces.with_pieces(documents(spark, texts), vocabulary, chunk_chars=chunk).collect()}
             for chunk in (100, 301, 65_536)]
    assert found[0] == found[1] == found[2]


def test_the_library_finds_no_higher_sum(vocabulary):
    """The library looks for high sums too when the model file says that its scores
    add up. It finds the same ones, but for some words that begin with "the"."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    kind = model.rindex(b"\x18\x02")  # the field of the model type: 2 is byte pairs, 1 sums of scores
    library = sentencepiece.SentencePieceProcessor(model_proto=model[:kind] + b"\x18\x01" + model[kind + 2:])
    encoder, draw = pieces.Encoder(vocabulary), random.Random(9)
    parts = ["the", "ing", "tion", "a", "b", "er", "é", "ß", "un", "x", "Qu"]
    for _ in range(1000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 6)))
        ours, theirs = encoder.best_sum(pieces.marked(text)), encoder.added[library.encode(text)].sum()
        assert ours == theirs or (ours > theirs and text.startswith("the"))


def test_counted_scores_use_about_as_few_pieces_as_the_model(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["The committee reviewed the proposal and decided to postpone the meeting until further notice.",
             "Several researchers measured how quickly the material cooled.", None, ""]
    counted = pieces.count_scores(documents(spark, texts), file)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    ours = sum(len(x) for x in pieces.Encoder(counted).encode([pieces.marked(t) for t in texts[:2]]))
    assert ours <= sum(map(len, model.encode(texts[:2])))
    assert pieces.count_scores(documents(spark, texts[:1]), file).decoded == counted.decoded


def test_scores_are_counted_on_every_text(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    draw = random.Random(2)
    words = ["the", "é", "\n", "", "", "committee", "a\tb", "🎬x", "ab12"]
    # made-up texts, with runs of blanks at all places
    texts = [" ".join(draw.choices(words, k=draw.randrange(9))) for _ in range(5000)]
    uses = np.full(len(model), pieces.RARE)
    for ids in model.encode(texts):
        np.add.at(uses, ids, 1)
    counted = pieces.count_scores(documents(spark, [*texts, None]), file)
    for score, i in counted.scored.values():
        assert score == pytest.approx(np.log(uses[i] / uses.sum()))
