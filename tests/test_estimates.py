"""Approximate, sampled and nearest-neighbour results checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelstats.plans import activity, approx, cohort
from reelstats.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return data_dir(request.param)


def test_approx_cutoff_rank_error(spark, tables):
    counts = sorted(r["count"] for r in cohort.title_rating_stats(spark, tables).collect())
    v = approx.approx_popularity_cutoff(spark, tables).first()[0]
    n = len(counts)
    assert v in counts
    assert sum(c < v for c in counts) <= 0.91 * n and sum(c <= v for c in counts) >= 0.89 * n


def test_approx_quartiles_rank_error(spark, tables):
    ratings = read_table(spark, tables, "ratings")
    ids = {r.movie_id for r in read_table(spark, tables, "movie_list").collect()}
    values = sorted(float(r.rating) for r in ratings.collect() if r.movie_id in ids and r.rating is not None)
    n = len(values)
    got = {r.fraction: r.value for r in approx.approx_rating_quartiles(spark, tables).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for f, v in got.items():
        assert sum(x < v for x in values) <= (f + 0.01) * n
        assert sum(x <= v for x in values) >= (f - 0.01) * n


def test_approx_distinct_raters(spark, tables):
    exact = {r.movie_id: r.users for r in
             read_table(spark, tables, "ratings").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("users")).collect()}
    got = {r.movie_id: r.raters for r in approx.approx_distinct_raters(spark, tables).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[m] - exact[m]) / exact[m] for m in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[m] - exact[m]) / exact[m] <= 0.10 for m in exact if exact[m] >= 1000)


def test_sample_size(spark, tables):
    n = read_table(spark, tables, "ratings").count()
    k = approx.sampled_ratings(spark, tables).count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * n)


def test_heavy_hitters_bounds(spark, tables):
    top = {r.tag: r.uses for r in activity.top_user_tags(spark, tables).collect()}
    heavy = {r.tag: r.uses for r in activity.approx_top_user_tags(spark, tables).collect()}
    total = sum(heavy.values())
    assert heavy and total > 0
    for tag, uses in heavy.items():
        if tag in top:
            assert uses == top[tag]


def test_approx_neighbours_recall(spark, tables):
    exact = {(r.movie_id, r.neighbor_id): r.similarity
             for r in activity.similar_movies_genome(spark, tables).collect()}
    got = {(r.movie_id, r.neighbor_id): r.similarity
           for r in activity.approx_similar_movies_genome(spark, tables).collect()}
    assert len(set(exact) & set(got)) >= 0.9 * len(exact)
    vectors = {r.movie_id: np.array(r.vector) for r in activity.genome_vectors(spark, tables).collect()}
    for (a, b), s in got.items():
        va, vb = vectors[a], vectors[b]
        assert s == pytest.approx(float(va @ vb / (np.linalg.norm(va) * np.linalg.norm(vb))), abs=1e-9)
