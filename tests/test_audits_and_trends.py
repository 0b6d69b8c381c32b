"""Hand-built cases: duplicate titles, tag trends and coverage, count ranks, retention, drift
and genome relevance by year."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from reelstats.functions.text import title_name_key
from reelstats.operators import quality as Q
from reelstats.operators.activity import rater_retention, user_activity
from reelstats.operators import titles as T
from reelstats.operators.ranking import rank_by_count
from reelstats.plans import activity, cohort
from reelstats.sources.schemas import MOVIE_LIST, RATINGS

# Made-up catalogue rows: pairs that differ only in form, near misses and odd rows.
TITLES = [
    (1, "Matrix, The (1999)", "Action"),
    (2, "The Matrix (1999)", "Action"),
    (3, "Heat (1995)", "Crime"),
    (4, "Heat (1986)", "Crime"),
    (5, "Amélie  (2001)", "Comedy"),
    (6, "AMÉLIE: (2001)", "Romance"),
    (7, "Solo (2018)", "Drama"),
    (7, "Solo (2018)", "Drama"),
    (8, "!!! (2000)", "Drama"),
    (9, "?? (2000)", "Drama"),
    (10, "No Year", "Drama"),
    (11, "no year", "Drama"),
    (12, None, "Drama"),
    (13, "Heat (1995)", "Thriller"),
    (13, "Heat (1995)", "Crime"),
]


def test_title_name_key(spark):
    df = spark.createDataFrame([(t,) for t in ["Matrix, The (1999)", "The Matrix (1999)",
                                               "Amélie  (2001)", "Cat, A (Le chat) (1971)",
                                               "  Se7en  (1995) ", "!!! (2000)"]], "title string")
    got = [r[0] for r in df.select(title_name_key("title")).collect()]
    assert got == ["the matrix", "the matrix", "amélie", "cat a le chat", "se7en", ""]


def test_title_year_duplicates(spark):
    movies = spark.createDataFrame(TITLES, MOVIE_LIST)
    rows = {(r.movie_year, r.name_key, r.movie_id, r.title, r.ids)
            for r in Q.title_year_duplicates(movies).collect()}
    assert rows == {
        ("1999", "the matrix", 1, "Matrix, The (1999)", 2),
        ("1999", "the matrix", 2, "The Matrix (1999)", 2),
        ("1995", "heat", 3, "Heat (1995)", 2),
        ("1995", "heat", 13, "Heat (1995)", 2),
        ("2001", "amélie", 5, "Amélie  (2001)", 2),
        ("2001", "amélie", 6, "AMÉLIE: (2001)", 2),
    }


def test_rank_by_count_matches_a_window(spark):
    rng = random.Random(7)
    # A hot group (None) holds most rows; counts repeat so ties are common.
    data = [(rng.choice([None, None, None, 1, 2]), f"k{i}", rng.randint(0, 6)) for i in range(400)]
    df = spark.createDataFrame(data, "grp int, key string, n long")
    got = {(r.grp, r.key, r.rank) for r in rank_by_count(df, "n", ["grp"]).collect()}
    want_df = df.withColumn("rank", F.rank().over(Window.partitionBy("grp").orderBy(F.col("n").desc())))
    want = {(r.grp, r.key, r.rank) for r in want_df.collect()}
    assert got == want
    whole = {(r.key, r.rank) for r in rank_by_count(df, "n").collect()}
    whole_want = {(r.key, r.rank) for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("n").desc()))).collect()}
    assert whole == whole_want


def test_rater_retention(spark):
    # Made-up ratings. Epochs: 2000-01-01, 2001-06-01, 2002-03-01.
    y2000, y2001, y2002 = "946684800", "991353600", "1014940800"
    heavy = [(1, m, "4.0", y2000) for m in range(50)]
    rows = heavy + [
        (1, 1, "3.0", y2002),
        (2, 1, "4.0", y2000), (2, 2, None, y2001),
        (3, 1, "5.0", y2001), (3, 1, "5.0", y2001),
        (4, 1, "2.0", None),
        (None, 1, "2.0", y2000),
    ]
    ratings = spark.createDataFrame(
        rows, "user_id long, movie_id long, rating string, submit_time_epoch string")
    got = {(r.first_year, r.active_year, r.raters, r.retained_share)
           for r in rater_retention(ratings).collect()}
    assert got == {
        (2000, 2000, 2, 1.0), (2000, 2001, 1, 0.5), (2000, 2002, 1, 0.5),
        (2001, 2001, 1, 1.0),
    }


def test_title_year_drift(spark):
    # Made-up catalogue: ids 1 and 2 share a title and pool; id 3 stays below the cutoff.
    movies = spark.createDataFrame(
        [(1, "Twin (1994)", "Drama"), (2, "Twin (1994)", "Drama"), (3, "Lone (1994)", "War")],
        MOVIE_LIST)
    y2000, y2001 = "946684800", "991353600"
    rows = [(10, 1, Decimal("4.0"), y2000), (11, 2, Decimal("2.0"), y2000),
            (12, 1, Decimal("5.0"), y2001), (13, 2, None, y2001),
            (14, 1, Decimal("3.0"), None), (15, 3, Decimal("1.0"), y2000)]
    ratings = spark.createDataFrame(rows, RATINGS)
    stats = T.title_stats(ratings, movies)
    cohort = T.popular_cohort(stats, T.popularity_cutoff(stats))
    got = {(r.title, r.submit_year, r.ratings, r.mean_rating, r.all_time_mean, r.drift)
           for r in T.title_year_drift(T.yearly_rating_parts(ratings), movies, cohort).collect()}
    assert got == {
        ("Twin (1994)", 2000, 2, 3.0, 3.5, -0.5),
        ("Twin (1994)", 2001, 2, 5.0, 3.5, 1.5),
        ("Twin (1994)", None, 1, 3.0, 3.5, -0.5),
    }


def test_share_shift_matches_brute_force(spark):
    got = cohort.cohort_genre_share_shift(spark, data_dir("sf0.001"))
    shares = cohort.genre_threshold_shares(spark, data_dir("sf0.001"))
    for count_col, rank_col in [("all_count", "rank_all"), ("n30", "rank_30"),
                                ("n35", "rank_35"), ("n40", "rank_40")]:
        shares = shares.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(count_col).desc())))
    want = {(r.genre, r.rank_all, r.rank_30, r.rank_35, r.rank_40) for r in shares.collect()}
    rows = got.collect()
    assert {(r.genre, r.rank_all, r.rank_30, r.rank_35, r.rank_40) for r in rows} == want
    for r in rows:
        for suffix in ["30", "35", "40"]:
            share = r[f"share_{suffix}"]
            shift = r[f"shift_{suffix}"]
            assert (shift is None) == (share is None)
            if share is not None:
                assert abs(shift - (share - r.share_all)) < 1e-12


@pytest.mark.parametrize("job", [Q.dedup_rows, Q.duplicate_rows, user_activity])
def test_rows_are_shuffled_before_they_are_aggregated(spark, job):
    ratings = spark.range(9).selectExpr("id AS user_id", "id AS movie_id", "cast(id % 5 AS decimal(2,1)) AS rating",
                                        "string(id) AS submit_time_epoch")
    plan = job(ratings)._jdf.queryExecution().executedPlan().toString()  # the source comes last
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_checked_ratings_are_written_by_small_tasks(spark, tmp_path):
    # made-up ratings in one small file, which one task reads
    ratings = spark.range(20_000).selectExpr("id AS user_id", "id % 7 AS movie_id", "cast(id % 5 + 0.5 AS decimal(2,1)) AS rating",
                                             "string(id) AS submit_time_epoch")
    ratings.coalesce(1).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(i, "A film", "Drama") for i in range(6)], MOVIE_LIST).write.parquet(f"{tmp_path}/movie_list.parquet")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # off, since this table is small
    spark.conf.set(merged, "false")
    try:
        failing = activity.ratings_validation_quarantine(spark, str(tmp_path))
    finally:
        spark.conf.set(merged, "true")
    clean = activity.clean_ratings(spark, str(tmp_path))
    assert clean.count() + failing.count() == 20_000 and len(clean.inputFiles()) > 2
