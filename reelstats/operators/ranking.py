"""Ranks with ties and gaps, per group and over a whole table.

``rank`` semantics throughout: 1 plus the number of rows of the same group
that come strictly first, so ties share a rank and gaps follow. Ties are
never broken inside a rank window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.tables import stored_once


def order_key(column: str, descending: bool, nulls_largest: bool = True) -> Column:
    """Sort key where NULL counts as larger than every value (by default)."""
    c = F.col(column)
    if descending:
        return c.desc_nulls_first() if nulls_largest else c.desc_nulls_last()
    return c.asc_nulls_last() if nulls_largest else c.asc_nulls_first()


def rank_within(df: DataFrame, partition_by: Sequence[str], measure: str, descending: bool,
                rank_col: str = "rank", nulls_largest: bool = True) -> DataFrame:
    """Add ``rank_col`` (BIGINT): the rank of ``measure`` within each group."""
    w = Window.partitionBy(*partition_by).orderBy(order_key(measure, descending, nulls_largest))
    return df.withColumn(rank_col, F.rank().over(w).cast("bigint"))


def top_k_within(df: DataFrame, partition_by: Sequence[str], measure: str, k: int,
                 descending: bool = True, rank_col: str = "rank",
                 nulls_largest: bool = True) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties kept.

    The filter sits directly on the window output, which lets Spark plan a
    ``WindowGroupLimit`` on both sides of the shuffle: each map task already
    drops rows that cannot reach rank ``k``.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_key(measure, descending, nulls_largest))
    ranked = df.withColumn(rank_col, F.rank().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("bigint"))


def rank_by_count(df: DataFrame, measure: str, partition_by: Sequence[str] = (),
                  rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the descending rank of the count ``measure`` within each group.

    No window ever sees the rows themselves. The rows are reduced to a
    histogram of (group, distinct value) -> rows, each rank is ``1 + rows of
    the group with a larger value`` (a running sum over that histogram), and
    the rank is joined back. n counts summing to N take at most sqrt(2N)
    distinct values, so even a group holding a third of all rows gives a
    small histogram. Group keys match NULL to NULL.
    """
    keys = list(partition_by)
    histogram = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = (Window.partitionBy(*keys).orderBy(F.col(measure).desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    ahead = histogram.select(
        *[F.col(c).alias(f"_h_{c}") for c in keys + [measure]],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1).cast("bigint").alias(rank_col))
    on = [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in keys + [measure]]
    return df.join(ahead, on).drop(*[f"_h_{c}" for c in keys + [measure]])


def global_top_k_by_count(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``measure`` (descending, over the whole table) is at most ``k``.

    ``measure`` must be a non-negative count. Instead of one window over the
    whole table (a single task), the k-th largest value is found with a
    distributed top-k, rows at or above it are kept, and each rank comes from
    :func:`rank_by_count` over the kept rows.
    """
    cutoff = df.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure))
    kept = df.where(F.col(measure) >= cutoff.scalar())
    return rank_by_count(kept, measure, rank_col=rank_col)


def numbered_parts(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``number``, from 0 up, to stored ``rows`` that name their partition in ``part``.

    Each partition numbers its own rows in ``order`` after those of the
    partitions before, so no task sees all rows.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per partition
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (rows.withColumn("place", place).join(F.broadcast(starts), "part")
            .withColumn("number", (F.col("start") + F.col("place") - 1).cast("int")).drop("part", "place", "start"))


def numbered_in_order(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``number``, from 0 up, in the given order of all rows."""
    ranges = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    return numbered_parts(stored_once(ranges, "ranges"), order)
