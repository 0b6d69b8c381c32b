"""A trie over conversations: which beginnings they share.

A conversation is a path of keys, one per turn. The trie is built as a burst
trie. At first every distinct first turn is a head, and a container under it
holds the conversations that go on from there. A container with too many of
them bursts: its conversations move to containers under longer heads, told apart
by the next turn after all that they have in common. What remains are many
containers of bounded size. Spark spreads them over the cluster and sorts the
paths in each, so that one sweep gives its nodes. The few nodes above the heads
follow from the totals of the containers.

Equal conversations are one path with a count, so any number of copies takes
one place in a container.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import stored
from reelstats.session import ship_package

KEY_BYTES = 16  # of the digest that stands for a turn

# Ids that are joined to one string before they are hashed in order.
IDS_PER_BLOCK = 4096

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
        " saved_tokens long, end_conv_id long")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (the keys of its turns) and
    ``sizes`` (the code points of their texts).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out, as are rows without ``conv_id``. Turns are ordered by ``turn``, null
    first, then by role and key; null roles and texts count as empty. A row that
    comes twice is two turns. Texts stay where they are: only a key of 16 bytes
    and a number a turn are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.left(F.sha2(whole.cast("binary"), 256), F.lit(2 * KEY_BYTES)).alias("key"), F.length(text).alias("size"))
    ordered = keyed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "key", "size"))).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.col("turns")["key"], "")).alias("path"),
                          F.col("turns")["size"].alias("sizes"))


def n_turns(path: str) -> Column:
    return (F.octet_length(path) / KEY_BYTES).cast("int")


def prefix(path: str, depth: Column) -> Column:
    """The keys of the first ``depth`` turns."""
    return F.substr(F.col(path), F.lit(1), depth * KEY_BYTES)


def keys(path: str) -> Column:
    """The keys of a path as an array."""
    return F.transform(F.sequence(F.lit(0), n_turns(path) - 1),
                       lambda i: F.substr(F.col(path), i * KEY_BYTES + 1, F.lit(KEY_BYTES)))


def containers(paths: DataFrame, capacity: int) -> DataFrame:
    """Distinct ``paths`` with the depth of the ``head`` that each stands under.

    Containers of more than ``capacity`` paths burst until there are none. A path
    that ends above the new heads keeps the longer ``head_depth``.
    """
    settled, current = [], paths.withColumn("head_depth", F.lit(1))
    while True:
        current = stored(current.withColumn("head", prefix("path", F.col("head_depth"))), "containers")
        # sorted, the first and last path have in common what all have
        differ = F.array_position(F.zip_with(keys("lowest"), keys("highest"), lambda a, b: a.eqNullSafe(b)), False)
        full = stored(current.where(n_turns("path") >= F.col("head_depth")).groupBy("head")
                      .agg(F.count(F.lit(1)).alias("held"), F.min("path").alias("lowest"), F.max("path").alias("highest"))
                      .where(F.col("held") > capacity).select("head", differ.cast("int").alias("longer")), "full-heads")
        if full.isEmpty():
            settled.append(current)
            break
        settled.append(current.join(full, "head", "left_anti"))
        current = current.join(full, "head").drop("head").withColumn("head_depth", F.col("longer")).drop("longer")
    whole = settled[0]
    for rows in settled[1:]:
        whole = whole.unionByName(rows)
    return whole


class Node:
    """A node that the sweep is still below."""

    __slots__ = ("depth", "size", "convs", "first", "children", "leaves", "saved", "end", "waiting")

    def __init__(self, depth: int, size: int) -> None:
        self.depth, self.size = depth, size
        self.convs = self.leaves = self.saved = self.children = 0
        self.first = self.end = None
        self.waiting: list[tuple] = []  # children, until the smallest member here is known

    def add(self, convs: int, first: int) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(self.first, first)

    def closed(self, parent: Node | None) -> tuple:
        """The finished node, counted into its parent."""
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size
        if parent:
            parent.add(self.convs, self.first)
            parent.children += 1
            parent.leaves += self.leaves
            parent.saved += self.saved
        return self.first, self.depth, self.convs, self.children, self.leaves, self.saved, self.end


def sweep(rows: DataFrame) -> DataFrame:
    """The nodes of all containers, from the head of each down.

    Columns of ``NODE``, and for heads, whose parent lies above, ``top`` (the
    path of the head) and ``top_sizes``.
    """
    schema = f"{NODE}, top binary, top_sizes array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_nodes: list[Node] = []
        before, head, head_sizes, found = b"", None, [], []

        def close(depth: int) -> None:
            while open_nodes and open_nodes[-1].depth > depth:
                node = open_nodes.pop()
                row = node.closed(open_nodes[-1] if open_nodes else None)
                found.extend((c[0], c[1], node.first, *c[2:], None, None) for c in node.waiting)
                if open_nodes:
                    open_nodes[-1].waiting.append(row)
                else:
                    found.append((row[0], row[1], None, *row[2:], head, head_sizes))

        def rows_found() -> pa.RecordBatch:
            columns = list(zip(*found))
            found.clear()
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 6, pa.binary(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=[*(x.split()[0] for x in NODE.split(", ")), "top", "top_sizes"])

        for batch in batches:
            for row_head, path, sizes, convs, first in zip(*(column.to_pylist() for column in batch.columns)):
                if row_head != head:
                    close(0)
                    head, before = row_head, row_head
                    head_sizes = sizes[:len(head) // KEY_BYTES]
                    open_nodes.append(Node(len(head_sizes), head_sizes[-1]))
                common = len(os.path.commonprefix([before, path])) // KEY_BYTES
                close(common)
                open_nodes.extend(Node(depth + 1, sizes[depth]) for depth in range(common, len(sizes)))
                open_nodes[-1].add(convs, first)
                open_nodes[-1].end = first
                before = path
            if len(found) > 10_000:
                yield rows_found()
        close(0)
        if found:
            yield rows_found()

    return (rows.select("head", "path", "sizes", "convs", "first")
            .repartition("head").sortWithinPartitions("head", "path").mapInArrow(run, schema))


def nodes_above(tops: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes above all heads, from the totals of the heads (``tops``, nodes of
    :func:`sweep`) and the paths that end there (``ends``).

    Columns: those of ``NODE`` but the parent's id, and the node's path ``top``.
    """
    totals = tops.select("top", "top_sizes", (n_turns("top") - 1).alias("deepest"), "n_convs", F.col("conv_id").alias("first"),
                         "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("end"))
    totals = totals.union(ends.select("path", "sizes", n_turns("path"), "convs", "first", F.lit(0), F.lit(0), "first"))
    above = (totals.select("*", F.explode(F.sequence(F.lit(0), "deepest")).alias("depth"))
             .groupBy("depth", prefix("top", F.col("depth")).alias("top"))
             .agg(F.sum("n_convs").alias("n_convs"), F.min("first").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"),
                  F.sum("saved_tokens").alias("saved_below"),
                  F.max(F.when(F.col("depth") == F.col("deepest"), F.col("end"))).alias("end_conv_id"),
                  F.first(F.slice("top_sizes", 1, F.col("depth"))).alias("top_sizes")))
    above = stored(above, "nodes-above")
    own = (F.col("n_convs") - 1) * F.coalesce(F.try_element_at("top_sizes", F.greatest(F.col("depth"), F.lit(1))), F.lit(0))
    saved = (above.where("depth > 0").select("top", own.alias("own"), F.explode(F.sequence(F.lit(0), "depth")).alias("depth"))
             .groupBy(prefix("top", F.col("depth")).alias("top")).agg(F.sum("own").alias("saved_above")))
    children = (tops.select("top").union(above.where("depth > 0").select("top"))
                .groupBy(prefix("top", n_turns("top") - 1).alias("top")).agg(F.count(F.lit(1)).alias("n_children")))
    return (above.join(saved, "top", "left").join(children, "top", "left")
            .select("top", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    # a root without children is a leaf itself
                    F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                    (F.col("saved_below") + F.coalesce("saved_above", F.lit(0))).alias("saved_tokens"), "end_conv_id"))


def copies_sha256(paths: DataFrame) -> DataFrame:
    """For each distinct path its smallest ``conv_id`` and ``ends_sha256``, the digest
    of all ids that have it, in order and joined by commas.

    Ids are joined in blocks first, and the blocks of a path are hashed one after
    the other, so that no number of copies has to fit in memory.
    """
    blocks = (paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select("path", "block", F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, smallest, digest = None, None, sha256()
        for batch in batches:
            found = []
            for next_path, first, ids in zip(*(batch[c].to_pylist() for c in ("path", "first", "ids"))):
                if next_path == path:
                    digest.update(b",")
                else:
                    if path is not None:
                        found.append((smallest, digest.hexdigest()))
                    path, smallest, digest = next_path, first, sha256()
                digest.update(ids.encode())
            yield as_rows(found)
        if path is not None:
            yield as_rows([(smallest, digest.hexdigest())])

    def as_rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in ((0, pa.int64()), (1, pa.string()))],
                                          names=["end_conv_id", "ends_sha256"])

    return (blocks.repartition("path").sortWithinPartitions("path", "block")
            .mapInArrow(run, "end_conv_id long, ends_sha256 string"))


def prefix_nodes(paths: DataFrame, capacity: int = 256) -> DataFrame:
    """All nodes of the trie over ``paths``, the result of :func:`conversation_paths`.

    A node stands for the distinct beginning of a conversation, the root for none
    at all. It is named by its smallest member ``conv_id`` and its ``depth``.
    ``parent_conv_id`` is null for the root; ``n_convs`` counts members,
    ``n_children`` and ``n_leaves`` nodes below. ``saved_tokens`` sums, over the
    node and all below, the size of the last text for each member but one: what
    need not be computed again when beginnings are shared. ``ends_sha256``
    digests the ids of the conversations that end at the node. Without
    conversations there are no nodes.
    """
    ship_package(paths.sparkSession)
    paths = stored(paths, "paths")
    distinct = paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("convs"),
                                         F.min("conv_id").alias("first"))
    held = containers(distinct, capacity)
    below = F.octet_length("path") >= F.col("head_depth") * KEY_BYTES
    nodes = stored(sweep(held.where(below)), "nodes")
    tops = nodes.where(F.col("top").isNotNull())
    above = stored(nodes_above(tops, held.where(~below)), "above")

    columns = [x.split()[0] for x in NODE.split(", ")]
    parents = above.select(F.col("top").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = (tops.drop("parent_conv_id", "top_sizes").unionByName(above)
             .withColumn("parent", F.when(F.col("depth") > 0, prefix("top", F.col("depth") - 1)))
             .join(parents, "parent", "left"))
    every = nodes.where(F.col("top").isNull()).select(columns).unionByName(upper.select(columns))
    ended = every.where(F.col("end_conv_id").isNotNull()).join(copies_sha256(paths), "end_conv_id")
    passed = every.where(F.col("end_conv_id").isNull()).withColumn("ends_sha256", F.lit(sha256().hexdigest()))
    return ended.unionByName(passed).drop("end_conv_id")
