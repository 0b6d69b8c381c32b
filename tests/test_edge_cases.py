"""Hand-worked cases: a small invented catalogue with known answers, and
single-purpose inputs for interpolation, rounding, time and CSV rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelstats.operators import genres as G
from reelstats.operators import prepare as P
from reelstats.operators import titles as T
from reelstats.sources.csv import export_csv, read_exported_csv
from reelstats.sources.schemas import MOVIE_LIST, RATINGS
from reelstats.sources.tables import read_csv_table, with_submit_time
from reelstats.session import work_dir

# Invented catalogue: id, title, genres, ratings.
CATALOGUE = [
    (1, "Alpha (1994)", "Drama|Crime", ["4", "4", "4", "4.5"]),
    (2, "Bravo, The (Le Bravo) (1994)", "Drama", ["4", "4", "4", "4"]),
    (3, "Twin (1994)", "Drama|War", ["3.5", "3.5"]),
    (4, "Twin (1994)", "Drama", ["3.5", "3.5"]),
    (5, "2040: Écho (1994) (2001)", "Comedy", ["3", "3", "4", "4"]),
    (6, "No Year", "Comedy|Drama", ["5", "5", "5", "5"]),
    (7, "Blank (1994)", "(no genres listed)", ["2", "2", "2", "2"]),
    (8, "Unrated (2001)", "Action", []),
    (9, "Rare (2001)", "Action|", ["1"]),
    (10, "Null Genre (2001)", None, ["3", "3", "3", "3"]),
]


@pytest.fixture(scope="module")
def small(spark):
    movies = spark.createDataFrame([(m, t, g) for m, t, g, _ in CATALOGUE], MOVIE_LIST)
    rows = [(100 + i, m, Decimal(r), "1000000000") for m, _, _, rs in CATALOGUE for i, r in enumerate(rs)]
    rows.append((999, 99, Decimal("0.5"), "1000000000"))
    ratings = spark.createDataFrame(rows, RATINGS)
    stats = T.title_stats(ratings, movies)
    cutoff = T.popularity_cutoff(stats)
    cohort = T.popular_cohort(stats, cutoff)
    bridge = P.genre_bridge(P.build_bridge_rows(movies))
    return dict(movies=movies, ratings=ratings, stats=stats, cutoff=cutoff, cohort=cohort, bridge=bridge)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_genre_rows(small):
    exploded = P.explode_genres(small["movies"])
    assert exploded.count() == 14
    genres = [r.genre for r in exploded.collect()]
    assert "" in genres and None in genres
    years = P.build_bridge_rows(small["movies"])
    assert years.count() == 13
    assert {r.movie_year for r in years.where("movie_id = 5").collect()} == {"1994"}
    assert P.missing_year_audit(years).count() == 2
    assert small["bridge"].count() == 11


def test_title_stats_pool_by_title(small):
    stats = {r.title: r for r in small["stats"].collect()}
    assert len(stats) == 8
    assert stats["Twin (1994)"]["count"] == 4


def test_cutoff_and_cohort(small):
    assert small["cutoff"].first()[0] == 4.0
    cohort = {r.title: r for r in small["cohort"].collect()}
    assert len(cohort) == 7 and "Rare (2001)" not in cohort
    assert cohort["Alpha (1994)"]["round"] == Decimal("4.13")


def test_gated_summaries(small):
    quartiles = sorted(r[0] for r in T.rating_quartiles(T.movie_rating_parts(small["ratings"], ["rating"]),
                                                        small["movies"], small["cutoff"]).collect())
    assert quartiles == [3.0, 3.5, 4.0]
    mean = T.overall_mean_rating(T.movie_rating_parts(small["ratings"]), small["cutoff"]).collect()
    assert [r[0] for r in mean] == [Decimal("3.40")]


def test_genre_counts(small):
    counts = dict(_rows(G.genre_counts(G.cohort_genre_rows(small["cohort"], small["bridge"])), "genre", "count"))
    assert counts == {"Drama": 4, "Comedy": 1, "Crime": 1, "War": 1, None: 0}
    assert dict(_rows(G.genre_counts_min(small["cohort"], small["bridge"], 4.0), "genre", "count")) == {
        "Drama": 2, "Crime": 1}
    assert dict(_rows(G.genre_counts_min(small["cohort"], small["bridge"], 3.5), "genre", "count")) == {
        "Drama": 4, "Comedy": 1, "Crime": 1, "War": 1}


def test_year_ranks_keep_ties(small):
    trend = {(r.movie_year, r.genre): r.movie_rank
             for r in G.genre_trend_by_year(small["cohort"], small["bridge"]).collect()}
    assert trend[("1994", "Drama")] == 4
    assert trend[("1994", "Comedy")] == trend[("1994", "Crime")] == trend[("1994", "War")] == 1
    assert trend[("2001", None)] == 1
    top = {(r.movie_year, r.genre): r.movie_rank
           for r in G.top_genres_by_year(small["cohort"], small["bridge"]).collect()}
    assert top[("1994", "Drama")] == 1 and top[("1994", "War")] == 2
    rated = {(r.movie_year, r.title): r.movie_rank
             for r in G.top_titles_by_year(small["cohort"], small["bridge"], "round").collect()}
    assert rated[("1994", "Alpha (1994)")] == 1 and rated[("1994", "Bravo, The (Le Bravo) (1994)")] == 2
    assert rated[("1994", "Twin (1994)")] == 3 and rated[("1994", "2040: Écho (1994) (2001)")] == 3
    popular = G.top_titles_by_year(small["cohort"], small["bridge"], "count").collect()
    assert {r.movie_rank for r in popular if r.movie_year == "1994"} == {1}


def test_interpolated_cutoff(spark):
    stats = spark.range(1, 11).select(F.col("id").alias("count"))
    assert T.popularity_cutoff(stats).first()[0] == pytest.approx(9.1)
    got = T.title_count_percentiles(stats, [0.25, 0.5, 0.75]).collect()
    assert [r.value for r in got] == pytest.approx([3.25, 5.5, 7.75])
    empty = stats.where("count < 0")
    assert T.popularity_cutoff(empty).first()[0] is None
    assert [r.value for r in T.title_count_percentiles(empty, [0.5]).collect()] == [None]


def test_mean_is_rounded_once(spark):
    movies = spark.createDataFrame([(1, "Close Call (2000)", "Drama")], MOVIE_LIST)
    ratings = spark.createDataFrame([(1, 1, Decimal("3.5"), "1")] * 201 + [(1, 1, Decimal("4.0"), "1")] * 19898,
                                    RATINGS)
    assert T.title_stats(ratings, movies).first()["round"] == Decimal("3.99")


def test_epoch_conversion(spark):
    df = spark.createDataFrame([("1000000000",), ("9999999999",), (None,)], "submit_time_epoch string")
    got = [r.submit_time for r in with_submit_time(df).collect()]
    assert got == [dt.datetime(2001, 9, 9, 1, 46, 40), dt.datetime(2286, 11, 20, 17, 46, 39), None]
    bad = spark.createDataFrame([("x",)], "submit_time_epoch string")
    with pytest.raises(PySparkException):
        with_submit_time(bad).collect()


def test_csv_round_trip(spark):
    # Invented rows with awkward text: quotes, commas, blanks, a backslash, a line break.
    rows = [(1, 'x "q", y', "", " pad "), (2, None, "a\\b", "line\nbreak")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genre string, movie_year string")
    path = f"{work_dir(spark, 'test_csv')}/out.csv"
    export_csv(df, path, single_file=True)
    back = read_exported_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.movie_id) == sorted(df.collect(), key=lambda r: r.movie_id)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"x ""q"", y"' in text and ',"",' in text


def test_csv_read_is_strict(spark):
    folder = work_dir(spark, "test_csv_strict")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/ratings.csv", "w", encoding="utf-8") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,2,3.25,100\n")
    with pytest.raises(PySparkException):
        read_csv_table(spark, f"{folder}/ratings.csv", "ratings").collect()
    with open(f"{folder}/movies.csv", "w", encoding="utf-8") as fh:
        fh.write('movieId,title,genres\n1,"A, ""B""",\n2,"",Drama\n')
    got = sorted(read_csv_table(spark, f"{folder}/movies.csv", "movie_list").collect())
    assert [tuple(r) for r in got] == [(1, 'A, "B"', None), (2, "", "Drama")]


def test_export_keeps_trailing_zeros(spark):
    df = spark.createDataFrame([(Decimal("4.10"),)], "round decimal(24,2)")
    path = f"{work_dir(spark, 'test_csv_zeros')}/out.csv"
    export_csv(df, path, single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "4.10" in text
