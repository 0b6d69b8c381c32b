"""Stored tables across reruns, and the tables and files that jobs write beside their result."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from reelstats.operators.quality import catalogue_issues
from reelstats.plans import activity, catalogue, cohort, ingest, reports
from reelstats.session import work_dir
from reelstats.sources.csv import read_exported_csv
from reelstats.sources.schemas import MOVIE_LIST
from reelstats.sources.tables import read_table
from reelstats.sources.versions import newest_version, publish, read_current, table_root


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


def test_rerun_replaces_the_table(spark, tables):
    for job, name in ((ingest.load_ratings, "ratings"), (ingest.materialize_table, "avg_movie_ratings"),
                      (catalogue.genre_bridge, "movie_genres")):
        first, second = job(spark, tables), job(spark, tables)
        current = read_current(spark, table_root(spark, tables, name))
        assert spark_rows(current) == spark_rows(second) == spark_rows(first)


def test_stopped_write_leaves_the_table(spark):
    root = work_dir(spark, "test_versions")
    with pytest.raises(FileNotFoundError):
        read_current(spark, root)
    publish(spark.range(3), root)
    stopped = publish(spark.range(5), root).inputFiles()[0].removeprefix("file://")
    os.remove(os.path.join(os.path.dirname(stopped), "_SUCCESS"))
    assert read_current(spark, root).count() == 3
    assert publish(spark.range(7), root).count() == 7
    assert newest_version(spark, root).endswith("3") and read_current(spark, root).count() == 7


def test_clean_and_failing_ratings_are_all_ratings(spark, tables):
    failing = activity.ratings_validation_quarantine(spark, tables)
    clean = activity.clean_ratings(spark, tables)
    ratings = read_table(spark, tables, "ratings")
    movies = read_table(spark, tables, "movie_list")
    expected = (ratings.where("rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)")
                .where(r"submit_time_epoch RLIKE '^-?[0-9]+\\z'").join(movies, "movie_id", "left_semi"))
    assert spark_rows(clean) == spark_rows(expected.select(*ratings.columns))
    assert spark_rows(failing.drop("reason").distinct()) == spark_rows(ratings.exceptAll(clean).distinct())


def test_bridge_job_stores_the_rows_without_a_year(spark, tables):
    catalogue.build_genre_bridge(spark, tables)
    audit = read_current(spark, table_root(spark, tables, "missing_year_audit"))
    assert_same(audit, duck(tables), catalogue.MISSING_YEAR_AUDIT_SQL)


def test_catalogue_issues(spark):
    # made-up catalogue rows, each with the issues named in its comment
    movies = spark.createDataFrame([
        (1, "Fine (1990)", "Drama|War"),
        (2, "Twin (1991)", None),  # null_genres, shared_title
        (3, "Twin (1991)", "(no genres listed)"),  # placeholder, shared_title
        (4, "No year", "Drama||Drama"),  # no_year, empty_token, repeated_token
        (5, "Blank (1992) ", "War"),  # edge_blank
        (6, "Token (1993)", " War"),  # edge_blank
    ], MOVIE_LIST)
    assert {(r.movie_id, r.issue) for r in catalogue_issues(movies).collect()} == {
        (2, "null_genres"), (2, "shared_title"), (3, "placeholder"), (3, "shared_title"), (4, "no_year"),
        (4, "empty_token"), (4, "repeated_token"), (5, "edge_blank"), (6, "edge_blank")}


def test_exported_reports_hold_the_reports(spark, tables):
    out = work_dir(spark, "test_exports")
    counted = reports.export_cohort_reports(spark, read_table(spark, tables, "ratings"),
                                            read_table(spark, tables, "movie_list"), out).collect()
    assert len(counted) == 8
    for row in counted:
        expected = getattr(cohort, row.report)(spark, tables)
        found = read_exported_csv(spark, f"{out}/exports/{row.report}.csv", expected.schema)
        assert len(found.inputFiles()) == 1
        assert spark_rows(found) == spark_rows(expected)
        assert row.rows == found.count()


def test_cohort_reports_read_the_ratings_once(spark, tables):
    # the stored statistics come from one read; nothing after them reads ratings again
    for job in (cohort.popular_cohort, cohort.genre_threshold_shares, cohort.movie_rating_drift_by_year,
                cohort.rating_quartiles, cohort.overall_mean_rating):
        result = job(spark, tables)
        assert not any("ratings.parquet" in f for f in result.inputFiles())
        assert "ratings.parquet" not in result._jdf.queryExecution().toString()
