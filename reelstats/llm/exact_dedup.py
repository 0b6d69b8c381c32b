"""Exact duplicates through a sharded cuckoo-filter index of live digests.

The index is a table with one row per shard of the digest space. A row holds
the shard's cuckoo filter (16-bit tags, four slots a bucket) and, slot by
slot, the full digest with the largest id and the number of rows that carry
it. Insertions of the same digest meet there: a tag that matches is only a
candidate, and counts as a duplicate once the digest stored in the same slot is
equal. When an insertion finds no free slot, the filter doubles and is filled
again from the stored digests; when the shards get too full, their number grows
in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.llm.common import ascii_lower, stored
from reelstats.session import ship_package

SLOTS = 4
MAX_KICKS = 200
# Digests that a shard is planned for; a task holds one shard at a time.
SHARD_DIGESTS = 200_000
# What a change does, in the order in which changes are applied: digests of an
# index that gets more shards come first.
MOVED, WITHDRAWN, INSERTED = 0, 1, 2
INDEX_SCHEMA = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("slots", T.ArrayType(T.IntegerType())),
    T.StructField("digests", T.ArrayType(T.StringType())),
    T.StructField("keep_ids", T.ArrayType(T.LongType())),
    T.StructField("sizes", T.ArrayType(T.LongType())),
    T.StructField("hits", T.LongType()),
])
CHANGE_SCHEMA = "digest string, step int, doc_id bigint, size bigint"


class CuckooIndex:
    """Cuckoo filter whose slots also hold the stored entry they stand for."""

    def __init__(self, buckets: int = 64):
        self.buckets = buckets
        self.tags = [0] * (buckets * SLOTS)
        self.entries: list = [None] * (buckets * SLOTS)
        self.hits = 0

    def _place(self, digest: str) -> tuple[int, int, int]:
        """Tag and the two buckets of a digest (hex text)."""
        tag = int(digest[-4:], 16) or 1
        first = int(digest[8:20], 16) % self.buckets
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 % self.buckets)

    def find(self, digest: str) -> int:
        """Slot of a live digest, or -1. A matching tag is verified against
        the digest stored in its slot."""
        tag, first, second = self._place(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == digest:
                    return slot
        return -1

    def insert(self, digest: str, doc_id: int | None, size: int) -> None:
        """Add rows of a digest. One that is live already is a hit: its entry
        keeps the largest id and adds up the rows."""
        slot = self.find(digest)
        if slot >= 0:
            self.hits += 1
            _, known, rows = self.entries[slot]
            ids = [i for i in (known, doc_id) if i is not None]
            self.entries[slot] = (digest, max(ids) if ids else None, rows + size)
            return
        self._add((digest, doc_id, size))

    def _add(self, entry: tuple) -> None:
        while True:
            entry = self._try_add(entry)
            if entry is None:
                return
            self._grow()

    def _try_add(self, entry: tuple) -> tuple | None:
        """Store ``entry``, moving others to their second bucket; returns the
        entry left over when no slot came free."""
        tag, bucket, second = self._place(entry[0])
        for kick in range(MAX_KICKS):
            for b in (bucket, second):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return None
            slot = second * SLOTS + kick % SLOTS
            self.tags[slot], tag = tag, self.tags[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = second = self._other(second, tag)
        return entry

    def _grow(self) -> None:
        """Double the filter and fill it again from the stored digests."""
        kept, hits = [e for e in self.entries if e is not None], self.hits
        self.__init__(self.buckets * 2)
        self.hits = hits
        for entry in kept:
            self._add(entry)

    def delete(self, digest: str) -> bool:
        """Remove a live digest; false if it isn't in the index."""
        slot = self.find(digest)
        if slot < 0:
            return False
        self.tags[slot], self.entries[slot] = 0, None
        return True


def text_digest(text) -> F.Column:
    """SHA-256 (hex) of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _shard_of(digest, shards: int):
    return F.conv(F.substring(digest, 1, 7), 16, 10).cast("int") % shards


def _combined(changes: DataFrame) -> DataFrame:
    """Add up the equal changes of each batch of rows, without a shuffle.

    However many rows carry a digest, it reaches its shard once a batch at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (pa.Table.from_batches([batch]).group_by(["digest", "step"])
                     .aggregate([("doc_id", "max"), ("size", "sum")]))
            yield from (found.select(["digest", "step", "doc_id_max", "size_sum"])
                        .rename_columns(batch.schema.names).to_batches())

    return changes.mapInArrow(run, CHANGE_SCHEMA)


def update_index(changes: DataFrame, index: DataFrame | None = None,
                 shards: int | None = None) -> DataFrame:
    """Apply insertions and withdrawals to an index; returns the new index.

    ``changes`` has ``digest`` (64 hex digits), ``doc_id``, ``size`` (rows it
    stands for) and ``live``: true inserts, false withdraws the digest with
    all its rows. Withdrawals come first. A digest may be inserted any number of
    times; ``hits`` counts, by shard, the insertions that met a live digest.

    The number of shards follows the number of digests, so that a shard fits in
    a task; a new index has at least ``shards``, or as many as the session has
    shuffle partitions. An existing index that gets too full is dealt out
    again. It is read more than once: keep it as a table.
    """
    spark = changes.sparkSession
    ship_package(spark)
    step = F.when(F.col("live"), INSERTED).otherwise(WITHDRAWN)
    combined = stored(_combined(changes.select("digest", step.alias("step"), F.col("doc_id").cast("long").alias("doc_id"),
                                               F.col("size").cast("long").alias("size"))), "digest-changes")
    held = (None, None) if index is None else index.agg(F.max("shard") + 1, F.sum(F.size("digests"))).first()
    needed = -(-(combined.count() + (held[1] or 0)) // SHARD_DIGESTS)
    if held[0] and needed <= held[0]:
        shards = held[0]
    else:
        shards = max(needed, 2 * (held[0] or 0) or shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
        if held[0]:
            combined = combined.unionByName(live_digests(index).select(
                "digest", F.lit(MOVED).alias("step"), F.col("keep_id").alias("doc_id"), F.col("group_size").alias("size")))
        index = spark.createDataFrame([], INDEX_SCHEMA)
    # every shard has a row, so that the table itself tells their number
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    placed = (combined.withColumn("shard", _shard_of(F.col("digest"), shards))
              .unionByName(every, allowMissingColumns=True))
    out = to_arrow_schema(INDEX_SCHEMA)

    def apply(key: tuple, new: pa.Table, old: pa.Table) -> pa.Table:
        table = CuckooIndex()
        for row in old.to_pylist():
            entries = iter(zip(row["digests"], row["keep_ids"], row["sizes"]))
            table = CuckooIndex(row["buckets"])
            table.tags = row["slots"]
            table.entries = [next(entries) if tag else None for tag in table.tags]
        for change in (MOVED, WITHDRAWN, INSERTED):
            rows = new.filter(pc.equal(new["step"], change))
            for digest, doc_id, size in zip(*(rows[c].to_pylist() for c in ("digest", "doc_id", "size"))):
                if change == WITHDRAWN:
                    table.delete(digest)
                else:
                    table.insert(digest, doc_id, size)
        live = [e for e in table.entries if e is not None]
        row = {"shard": key[0].as_py(), "buckets": table.buckets, "slots": table.tags,
               "digests": [e[0] for e in live], "keep_ids": [e[1] for e in live],
               "sizes": [e[2] for e in live], "hits": table.hits}
        return pa.Table.from_pylist([row], schema=out)

    return (placed.groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(apply, INDEX_SCHEMA))


def live_digests(index: DataFrame) -> DataFrame:
    """The entries of an index: ``digest``, ``keep_id`` and ``group_size``."""
    return (index.select(F.explode(F.arrays_zip("digests", "keep_ids", "sizes")).alias("e"))
            .select(F.col("e.digests").alias("digest"), F.col("e.keep_ids").alias("keep_id"),
                    F.col("e.sizes").alias("group_size")))


def duplicate_groups(documents: DataFrame, text: str = "text") -> DataFrame:
    """Group every document with those of equal text and say which one stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. Null and empty texts
    are equal. Of repeated rows that share the largest id, one is kept. In a
    group without any id ``keep_id`` is null and one row is kept.
    """
    rows = stored(documents.select("doc_id", text_digest(F.col(text)).alias("digest"))
                  .groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("size")), "digests")
    live = live_digests(update_index(rows.withColumn("live", F.lit(True))))
    return (rows.join(live, "digest")
            .select("doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("copy"),
                    F.col("digest").alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts the row with the
    largest id stays. Columns are those of ``documents``."""
    packed = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                              text_digest(F.col(text)).alias("digest"))
    kept = (duplicate_groups(documents, text).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256")))
    same = (packed["digest"] == kept["text_sha256"]) & packed["id"].eqNullSafe(kept["kept_id"])
    return (packed.join(kept, same).dropDuplicates(["digest", "id"]).select("row.*"))
