"""Streams survive a stop and restart; merges do not depend on batching."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from conftest import data_dir
from reelstats.operators import titles as T
from reelstats.plans import merge as M
from reelstats.sources.tables import read_table
from reelstats.session import work_dir


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, returned in arrival order."""
    staged = f"{folder}/staged"
    df.repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


def test_title_merge_is_split_independent_and_idempotent(spark, tables):
    ratings = read_table(spark, tables, "ratings")
    movies = read_table(spark, tables, "movie_list")
    expected = spark_rows(T.title_rating_stats(T.title_stats(ratings, movies)))
    for parts in (2, 3):
        root = f"{work_dir(spark, 'test_title_merge')}/stats"
        batches = M.table_batches(spark, tables, "ratings", parts)
        for i, b in reversed(list(enumerate(batches))):
            assert M.merge_title_batch(spark, root, f"b{i}", b, movies)
        assert not M.merge_title_batch(spark, root, "b0", batches[0], movies)
        assert spark_rows(M.read_title_totals(spark, root)) == expected


def test_upsert_is_split_independent_and_idempotent(spark, tables):
    ratings = read_table(spark, tables, "ratings")
    expected = spark_rows(M.latest_per_key(ratings))
    root = f"{work_dir(spark, 'test_upsert')}/current"
    batches = M.table_batches(spark, tables, "ratings", 3)
    for b in batches + [batches[1]]:
        current = M.upsert_latest(spark, root, b)
    assert spark_rows(current) == expected


def test_batches_of_part_files_read_their_own_files(spark, tables):
    folder = work_dir(spark, "test_batches")
    ratings = read_table(spark, tables, "ratings")
    ratings.repartition(6).write.parquet(f"{folder}/ratings.parquet")
    batches = M.table_batches(spark, folder, "ratings", 3)
    files = [{r[0] for r in b.select("_metadata.file_path").distinct().collect()} for b in batches]
    assert sum(map(len, files)) == len(set().union(*files)) == 6
    for batch, own in zip(batches, files):
        scanned = batch.select("user_id")
        scanned.collect()
        assert f"number of files read: {len(own)}" in files_read(scanned)
    assert sum(b.count() for b in batches) == ratings.count()


def files_read(df) -> str:
    """The file count that the scan of an executed plan reports."""
    plan = df._jdf.queryExecution().executedPlan()
    leaf = plan.collectLeaves().head()
    return f"number of files read: {leaf.metrics().apply('numFiles').value()}"


def test_merges_of_an_empty_table_are_empty(spark, tables):
    folder = work_dir(spark, "test_empty_merge")
    for name in ("ratings", "movie_list"):
        read_table(spark, tables, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert M.ratings_upsert_latest(spark, folder).count() == 0
    assert M.incremental_title_stats_merge(spark, folder).count() == 0
    assert M.ratings_store_by_month(spark, folder).count() == 0
