"""Near duplicates: SimHash fingerprints linked through vantage-point trees.

Fingerprints that differ by ``radius`` bits or fewer agree in at least one of
``radius + 1`` blocks of bits. Each distinct fingerprint therefore goes to one
shard per block, however many shards there are, and every close pair meets in
one. Inside a shard fingerprints are partitioned by their Hamming distance to
vantage points. Two within ``radius`` bits differ by at most ``radius`` in their
distance to any point, so all rings of equal distance but the nearest are
pruned before fingerprints are compared. A shard that many similar fingerprints
make too large is split by the upper nodes of such a tree; fingerprints near a
boundary also visit the part beyond it. Links become groups by repeated star
contraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.common import map_texts, stored
from reelstats.session import ship_package

HASH_SEED = 42
# Distinct fingerprints a shard is planned for; one of over twice as many is split.
SHARD_SIZE = 16_384
# Fingerprints drawn in all to place the vantage points that split large shards.
TREE_SAMPLE = 100_000
# Pairs compared at once inside a shard.
BLOCK_PAIRS = 1 << 20


def fingerprint(text: bytes | None, words: int, sum_block: int = 65_536) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. Texts with fewer
    words than a shingle are one shingle; texts without words give zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    last = ends[min(words, len(parts)) - 1:]
    hashes = [digest(joined[a:b - 1], seed) for a, b in zip(starts, last)]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), sum_block):
        block = np.array(hashes[start:start + sum_block], dtype="<u8")
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, text: str, words: int, keep_text: bool = True) -> DataFrame:
    """Each row as the struct ``row`` with its ``fingerprint`` as signed 64 bits."""
    def make():
        def apply(texts: list) -> list:
            found = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
            return [found.view(np.int64)]
        return apply

    return map_texts(documents, text, [T.StructField("fingerprint", T.LongType())], make, keep_text)


def distance(values: np.ndarray, point: int) -> np.ndarray:
    """Hamming distance of unsigned 64-bit values to a point."""
    return np.bitwise_count(values ^ np.uint64(point)).astype(np.int16)


def plan_tree(sample: np.ndarray, shards: int) -> list[tuple]:
    """Top-level vantage-point tree as a list of nodes in heap order.

    A node is ``(point, median)``; a list of ``2**k - 1`` nodes has ``2**k``
    leaves. Each node takes the candidate point whose distances spread most.
    """
    levels = max(0, math.ceil(math.log2(max(1, shards))))
    nodes: list[tuple] = []
    parts = [sample]
    for _ in range(levels):
        below = []
        for part in parts:
            if not len(part):
                part = sample[:1]
            spread = [(distance(part, p).std(), int(p)) for p in part[:16]]
            point = max(spread)[1]
            away = distance(part, point)
            median = int(np.median(away))
            nodes.append((point, median))
            below += [part[away <= median], part[away > median]]
        parts = below
    return nodes


def shards_of(values: np.ndarray, nodes: list[tuple], radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shards that each value belongs to or visits.

    Returns (position in ``values``, shard, home). A pair that a node splits
    is met once: the value on the near side visits the far side's shards whose
    boundary is within ``radius``.
    """
    at = np.arange(len(values))
    node = np.zeros(len(values), dtype=np.int64)
    home = np.ones(len(values), dtype=bool)
    levels = (len(nodes) + 1).bit_length() - 1
    points = np.array([n[0] for n in nodes], dtype=np.uint64)
    medians = np.array([n[1] for n in nodes], dtype=np.int16)
    for _ in range(levels):
        away = np.bitwise_count(values[at] ^ points[node]).astype(np.int16)
        middle = medians[node]
        near = np.where(home, away <= middle, away <= middle + radius)
        far = away > middle - radius
        far_home = home & (away > middle)
        at = np.concatenate([at[near], at[far]])
        home, node = (np.concatenate([home[near], far_home[far]]),
                      np.concatenate([node[near] * 2 + 1, node[far] * 2 + 2]))
    return at, node - len(nodes), home


class Groups:
    """Disjoint sets over positions, joined by whole arrays of pairs."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            roots_a, roots_b = self.parent[a], self.parent[b]
            apart = roots_a != roots_b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            low = np.minimum(roots_a[apart], roots_b[apart])
            high = np.maximum(roots_a[apart], roots_b[apart])
            np.minimum.at(self.parent, high, low)
            self.flatten()

    def flatten(self) -> None:
        while True:
            above = self.parent[self.parent]
            if (above == self.parent).all():
                return
            self.parent = above


def link(values: np.ndarray, queries: np.ndarray, members: np.ndarray, radius: int,
         groups: Groups) -> None:
    """Join the groups of all pairs (query, member) within ``radius`` bits.

    ``queries`` and ``members`` are positions in ``values``. Members are cut
    into rings of equal distance to a vantage point; a ring meets only the
    queries whose own distance is within ``radius`` of it.
    """
    stack = [(queries, members)]
    while stack:
        queries, members = stack.pop()
        if not len(queries) or not len(members):
            continue
        if len(queries) * len(members) > BLOCK_PAIRS:
            point = int(values[members[len(members) // 2]])
            of_queries, of_members = distance(values[queries], point), distance(values[members], point)
            rings = np.unique(of_members)
            if len(rings) > 1:
                stack += [(queries[np.abs(of_queries - ring) <= radius], members[of_members == ring])
                          for ring in rings]
                continue
        step = max(1, BLOCK_PAIRS // len(members))
        for start in range(0, len(queries), step):
            part = queries[start:start + step]
            close = np.bitwise_count(values[part][:, None] ^ values[members][None, :]) <= radius
            i, j = np.nonzero(close)
            i, j = part[i], members[j]
            apart = i != j
            groups.join(i[apart], j[apart])


def block_shards(distinct: DataFrame, radius: int, shards: int) -> DataFrame:
    """Each fingerprint once per block of bits, with the ``shard`` for the
    block's value; there are ``shards`` for every block."""
    width = 64 // (radius + 1)
    blocks = [F.shiftrightunsigned("fingerprint", i * width) for i in range(radius + 1)]
    blocks[:-1] = [b.bitwiseAND(F.lit((1 << width) - 1)) for b in blocks[:-1]]
    places = [F.pmod(F.xxhash64(b), F.lit(shards)) + i * shards for i, b in enumerate(blocks)]
    return distinct.select("fingerprint", F.explode(F.array(*places)).alias("shard"))


def split_large_shards(placed: DataFrame, radius: int) -> DataFrame:
    """Add the ``part`` of its shard to each fingerprint, and whether it is at
    ``home`` there or visits from beyond a boundary.

    Only shards of over twice ``SHARD_SIZE`` have several parts. The driver gets
    their sizes and about ``TREE_SAMPLE`` of their fingerprints.
    """
    sizes = placed.groupBy("shard").count().where(F.col("count") > 2 * SHARD_SIZE)
    large = {r["shard"]: r["count"] for r in sizes.collect()}
    if not large:
        return placed.select("shard", F.lit(0).cast("long").alias("part"), "fingerprint", F.lit(True).alias("home"))
    share = min(1.0, TREE_SAMPLE / sum(large.values()))
    of_large = placed.join(F.broadcast(placed.sparkSession.createDataFrame([(k,) for k in large], "shard long")), "shard")
    drawn = of_large.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_003)) < share * 1_000_003).toPandas()
    trees = {shard: plan_tree(np.sort(found["fingerprint"].to_numpy(dtype=np.int64)).view(np.uint64), -(-large[shard] // SHARD_SIZE))
             for shard, found in drawn.groupby("shard")}

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            split = frame["shard"].isin(trees.keys())
            yield frame[~split].assign(part=0, home=True)
            for shard, found in frame[split].groupby("shard"):
                values = found["fingerprint"].to_numpy(dtype=np.int64)
                at, part, home = shards_of(values.view(np.uint64), trees[shard], radius)
                yield pd.DataFrame({"shard": shard, "part": part, "fingerprint": values[at], "home": home})

    return placed.mapInPandas(spread, "shard bigint, part bigint, fingerprint bigint, home boolean")


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits.

    ``distinct`` has one row per ``fingerprint``. Returns pairs ``(a, b)``
    with a > b that join the same groups as all close pairs would, at most one
    pair per fingerprint and shard.
    """
    spark = distinct.sparkSession
    ship_package(spark)
    at_once = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-distinct.count() // SHARD_SIZE), -(-at_once // (radius + 1)))
    placed = split_large_shards(block_shards(distinct, radius, shards), radius)

    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        signed = frame["fingerprint"].to_numpy(dtype=np.int64)
        order = np.argsort(signed)
        signed, home = signed[order], frame["home"].to_numpy(dtype=bool)[order]
        groups = Groups(len(signed))
        link(signed.view(np.uint64), np.arange(len(signed)), np.flatnonzero(home), radius, groups)
        linked = groups.parent != np.arange(len(signed))
        return pd.DataFrame({"a": signed[linked], "b": signed[groups.parent[linked]]})

    return placed.groupBy("shard", "part").applyInPandas(connect, "a bigint, b bigint").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` with a > b.

    Returns ``(a, root)`` for every node but the roots; the root is the
    smallest node of its component. Each round points all larger neighbours of
    a node at its smallest neighbour, then the smaller ones, and stores the
    result, until nothing changes.
    """
    state = stored(links, "links")
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(mark) == seen:
            return state.select("a", F.col("b").alias("root"))
        seen = tuple(mark)
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("m").alias("b")))
        state = stored(small.distinct(), "links")


def near_duplicate_groups(documents: DataFrame, text: str = "text", words: int = 3,
                          radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``radius`` bits or fewer.

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed 64 bits)
    and ``component_id``, the smallest id that can be reached over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows appear as often as in the input; null ids take part in the
    links and are never a ``component_id`` unless the group has no other id.
    """
    prints = stored(with_fingerprints(documents.select("doc_id", text), text, words, keep_text=False)
                    .select("row.doc_id", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(distinct, radius))
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["a"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, text: str = "text", words: int = 3,
                           radius: int = 3) -> DataFrame:
    """The documents with one left of each near-duplicate group, that with the
    smallest id. Columns are those of ``documents``."""
    kept = (near_duplicate_groups(documents, text, words, radius)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component_id").agg(F.min("fingerprint").alias("kept_print")))
    packed = with_fingerprints(documents, text, words)
    same = (packed["fingerprint"] == kept["kept_print"]) & packed["row.doc_id"].eqNullSafe(kept["component_id"])
    return (packed.join(kept, same).dropDuplicates(["kept_print", "component_id"]).select("row.*"))
