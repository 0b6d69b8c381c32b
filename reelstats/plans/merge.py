"""Incremental tables: per-title statistics merged batch by batch, the latest
rating per user and movie, and ratings stored by submit month.

A merge reads the newest version of its table, combines it with the batch and
writes the next version (see ``reelstats.sources.versions``). A stop in the
middle leaves the previous version in place, and the merge can be run again.
Writing each version also cuts the lineage, so many merges never build one
ever-growing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.stats import mean_from_sum
from reelstats.operators import titles as TS
from reelstats.sources.tables import is_folder, read_table, table_path, with_submit_time
from reelstats.sources.versions import COMPLETE, newest_version, next_version, publish, table_root
from reelstats.session import work_dir

DEFAULT_BATCHES = 4


def table_batches(spark: SparkSession, tables_dir: str, name: str,
                  batches: int = DEFAULT_BATCHES) -> list[DataFrame]:
    """A table in ``batches`` parts that together hold every row once.

    A table of part files is dealt out file by file, so that a batch reads no
    other batch's files; a single file is dealt out row by row.
    """
    rows = read_table(spark, tables_dir, name)
    by_file = is_folder(spark, table_path(tables_dir, name))
    key = F.xxhash64(*(["_metadata.file_path"] if by_file else rows.columns))
    return [rows.where(F.pmod(key, F.lit(batches)) == i) for i in range(batches)]


# --- latest rating per (user, movie) ----------------------------------------

def latest_key() -> F.Column:
    """Order of candidate rows: newest epoch (as a number), then highest rating;
    NULLs rank below every value. The epoch text breaks any remaining tie."""
    return F.struct(F.col("submit_time_epoch").try_cast("bigint").alias("t"),
                    F.col("rating").alias("r"), F.col("submit_time_epoch").alias("e"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the greatest by :func:`latest_key`.

    ``max`` over a struct is a partial aggregation, so a heavy user is
    reduced map-side; it is also idempotent, so merging a batch twice
    changes nothing.
    """
    best = rows.groupBy("user_id", "movie_id").agg(F.max(latest_key()).alias("_k"))
    return best.select("user_id", "movie_id", F.col("_k.r").alias("rating"),
                       F.col("_k.e").alias("submit_time_epoch"))


def upsert_latest(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current-ratings table at ``root`` and return the table."""
    rows = batch.select("user_id", "movie_id", "rating", "submit_time_epoch")
    current = newest_version(spark, root)
    if current:
        rows = spark.read.schema(rows.schema).parquet(current).unionByName(rows)
    return publish(latest_per_key(rows), root)


def ratings_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ratings, in batches, into the current-ratings table and return it."""
    root = f"{work_dir(spark, 'ratings_upsert_latest')}/current_ratings"
    for batch in table_batches(spark, tables_dir, "ratings"):
        current = upsert_latest(spark, root, batch)
    return current


# --- per-title statistics merged per batch ----------------------------------

def title_parts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mergeable per-title parts: ``title, count, rating_tenths, rated``."""
    return TS.title_stats(ratings, movies).select("title", "count", "rating_tenths", "rated")


# A version of the statistics is complete once its totals are.
TOTALS_COMPLETE = f"totals/{COMPLETE}"


def merge_title_batch(spark: SparkSession, root: str, batch_id: str, ratings: DataFrame,
                      movies: DataFrame) -> bool:
    """Add one batch of ratings to the stored per-title statistics at ``root``.

    Each version holds the ids of the merged batches (``batches``) and their
    ``totals``. A batch id already merged is skipped, so re-merging a batch is
    a no-op. Returns whether the batch was merged.
    """
    current = newest_version(spark, root, TOTALS_COMPLETE)
    parts = title_parts(ratings, movies)
    merged = spark.createDataFrame([(batch_id,)], "batch_id string")
    if current:
        before = spark.read.schema(merged.schema).parquet(f"{current}/batches")
        if not before.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        parts = spark.read.schema(parts.schema).parquet(f"{current}/totals").unionByName(parts)
        merged = before.unionByName(merged)
    totals = parts.groupBy("title").agg(*[F.sum(c).alias(c) for c in ("count", "rating_tenths", "rated")])
    version = next_version(spark, root)
    merged.coalesce(1).write.parquet(f"{version}/batches")
    totals.write.parquet(f"{version}/totals")
    return True


def read_title_totals(spark: SparkSession, root: str) -> DataFrame:
    """``(count, title, avg)`` from the newest version of the merged statistics."""
    totals = spark.read.parquet(f"{newest_version(spark, root, TOTALS_COMPLETE)}/totals")
    return totals.select("count", "title", mean_from_sum("rating_tenths", "rated").alias("avg"))


def incremental_title_stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ratings batch by batch into stored per-title statistics.

    The first batch is offered a second time at the end to show that a
    repeated merge leaves the totals unchanged.
    """
    root = f"{work_dir(spark, 'incremental_title_stats_merge')}/title_stats"
    movies = read_table(spark, tables_dir, "movie_list")
    batches = table_batches(spark, tables_dir, "ratings")
    for i, batch in enumerate(batches):
        merge_title_batch(spark, root, f"batch-{i}", batch, movies)
    merge_title_batch(spark, root, "batch-0", batches[0], movies)
    return read_title_totals(spark, root)


# --- ratings stored by UTC submit month -------------------------------------

def ratings_store_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed ratings partitioned by UTC ``YYYY-MM``; return rows per partition.

    A rerun replaces the table ``ratings_by_month``. A rebalance on the month lets adaptive
    execution size the write tasks: each task holds few months (few open
    files) and a month far larger than the rest is split over several tasks.
    """
    typed = with_submit_time(read_table(spark, tables_dir, "ratings"))
    by_month = typed.withColumn("month", F.date_format("submit_time", "yyyy-MM"))
    stored = publish(by_month.hint("rebalance", "month"), table_root(spark, tables_dir, "ratings_by_month"), ["month"])
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# --- The same results in SQL ------------------------------------------------

RATINGS_UPSERT_LATEST_SQL = """
SELECT user_id, movie_id, best.r AS rating, best.e AS submit_time_epoch
FROM (SELECT user_id, movie_id,
             arg_max(struct_pack(r := rating, e := submit_time_epoch),
                     (COALESCE(CAST(submit_time_epoch AS BIGINT), -9223372036854775808),
                      COALESCE(rating, -1))) AS best
      FROM ratings GROUP BY user_id, movie_id) g"""

RATINGS_STORE_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(CAST(submit_time_epoch AS BIGINT) * 1000000), '%Y-%m') AS month,
       count(*) AS rows
FROM ratings GROUP BY 1"""
