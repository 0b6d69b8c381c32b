"""The cohort report run: eight CSV exports from one pass over the ratings.

Title statistics and the genre bridge are computed once and stored; the
cutoff, the cohort and all eight reports are then derived from those two
small stored tables, so the ratings are scanned a single time however many
reports are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import genres as G
from reelstats.operators import prepare as P
from reelstats.operators import titles as T
from reelstats.sources.csv import export_csv, read_exported_csv
from reelstats.sources.tables import read_stored, read_table, store_table
from reelstats.session import work_dir


def cohort_reports(cohort: DataFrame, bridge: DataFrame) -> dict[str, DataFrame]:
    """The eight reports, each sorted for reading (ties in a set order)."""
    return {
        "cohort_genre_counts": G.genre_counts(G.cohort_genre_rows(cohort, bridge))
        .orderBy(F.col("count").desc(), F.col("genre").asc_nulls_last()),
        "genre_counts_min_4_0": G.genre_counts_min(cohort, bridge, 4.0)
        .orderBy(F.col("count").desc(), F.col("genre").asc_nulls_last()),
        "genre_counts_min_3_5": G.genre_counts_min(cohort, bridge, 3.5)
        .orderBy(F.col("count").desc(), F.col("genre").asc_nulls_last()),
        "genre_counts_min_3_0": G.genre_counts_min(cohort, bridge, 3.0)
        .orderBy(F.col("count").desc(), F.col("genre").asc_nulls_last()),
        "genre_trend_by_year": G.genre_trend_by_year(cohort, bridge)
        .orderBy(F.col("movie_year").desc(), F.col("genre").asc_nulls_last()),
        "top_genres_by_year": G.top_genres_by_year(cohort, bridge, 3)
        .orderBy(F.col("movie_year").desc(), "movie_rank", F.col("genre").asc_nulls_last()),
        "top_rated_by_year": G.top_titles_by_year(cohort, bridge, "round", 3)
        .orderBy("movie_year", "movie_rank", "title"),
        "top_popular_by_year": G.top_titles_by_year(cohort, bridge, "count", 3)
        .orderBy("movie_year", "movie_rank", "title"),
    }


def export_cohort_reports(spark: SparkSession, ratings: DataFrame, movies: DataFrame,
                          out_dir: str) -> DataFrame:
    """Store title statistics and the bridge, export the eight reports under
    ``out_dir/exports/<report>.csv`` and return ``(report, rows)``."""
    store_table(T.title_stats(ratings, movies), f"{out_dir}/avg_movie_ratings")
    store_table(P.genre_bridge(P.build_bridge_rows(movies)), f"{out_dir}/movie_genres")
    stats = read_stored(spark, f"{out_dir}/avg_movie_ratings")
    bridge = read_stored(spark, f"{out_dir}/movie_genres")
    cohort = T.popular_cohort(stats, T.popularity_cutoff(stats))
    counts = []
    for name, report in cohort_reports(cohort, bridge).items():
        path = f"{out_dir}/exports/{name}.csv"
        export_csv(report, path, single_file=True)
        lines = read_exported_csv(spark, path, report.schema)
        counts.append(lines.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionAll, counts)


def cohort_report_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the eight cohort reports from one stored set of statistics."""
    return export_cohort_reports(spark, read_table(spark, tables_dir, "ratings"),
                                 read_table(spark, tables_dir, "movie_list"),
                                 work_dir(spark, "cohort_report_exports"))
