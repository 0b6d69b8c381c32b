"""Relations that must hold between the reports, and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelstats.plans import cohort as C


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return data_dir(request.param)


def _counts(df):
    return {r.genre: r["count"] for r in df.collect()}


def test_thresholds_nest(spark, tables):
    all_ = _counts(C.cohort_genre_counts(spark, tables))
    c30 = _counts(C.genre_counts_min_3_0(spark, tables))
    c35 = _counts(C.genre_counts_min_3_5(spark, tables))
    c40 = _counts(C.genre_counts_min_4_0(spark, tables))
    below = _counts(C.genre_counts_below_3_0(spark, tables))
    for genre, n in all_.items():
        assert c40.get(genre, 0) <= c35.get(genre, 0) <= c30.get(genre, 0) <= n
        assert c30.get(genre, 0) + below.get(genre, 0) == n


def test_year_trend_sums_to_genre_counts(spark, tables):
    trend = C.genre_trend_by_year(spark, tables).groupBy("genre").agg(F.sum("count").alias("count"))
    assert _counts(trend) == _counts(C.cohort_genre_counts(spark, tables))


def test_top_genres_are_trend_reranked(spark, tables):
    trend = C.genre_trend_by_year(spark, tables).collect()
    by_year: dict = {}
    for r in trend:
        by_year.setdefault(r.movie_year, []).append(r)
    expected = set()
    for year, rows in by_year.items():
        for r in rows:
            rank = 1 + sum(1 for o in rows if o["count"] > r["count"])
            if rank <= 3:
                expected.add((year, r.genre, r["count"], rank))
    got = {(r.movie_year, r.genre, r["count"], r.movie_rank) for r in C.top_genres_by_year(spark, tables).collect()}
    assert got == expected


def test_top_k_keeps_every_title_above_the_last(spark, tables):
    stats = C.title_rating_stats(spark, tables).collect()
    top = C.most_rated_titles(spark, tables).collect()
    assert len(top) == min(100, len(stats))
    floor = min(r["count"] for r in top)
    names = {r.title for r in top}
    assert all(r.title in names for r in stats if r["count"] > floor)
    cohort = C.popular_cohort(spark, tables).collect()
    best = C.best_rated_popular_titles(spark, tables).collect()
    assert len(best) == min(100, len(cohort))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, tables):
    for job in (C.title_rating_stats, C.top_genres_by_year, C.top_rated_by_year, C.genre_trend_by_year):
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_year_top_k_uses_group_limit(spark, tables):
    for job in (C.top_genres_by_year, C.top_rated_by_year, C.top_popular_by_year):
        df = job(spark, tables)
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_rating_scan_is_pruned(spark, tables):
    plan = _plan(C.title_rating_stats(spark, tables))
    scans = [line for line in plan.splitlines() if "ratings.parquet" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<movie_id:bigint,rating:decimal(2,1)>" in line for line in scans)
