"""Jobs for approximate and sampled statistics at very large scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import approx as AP
from reelstats.operators import titles as T
from reelstats.sources.tables import read_table


def approx_popularity_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-title count within 1/10,000 in rank of the 90th percentile."""
    stats = T.title_stats(read_table(spark, tables_dir, "ratings"),
                          read_table(spark, tables_dir, "movie_list"))
    return AP.approx_count_percentile(stats, 0.9)


def approx_rating_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating values at the quartiles of all catalogue-matched ratings."""
    return AP.approx_rating_quartiles(read_table(spark, tables_dir, "ratings"),
                                      read_table(spark, tables_dir, "movie_list"))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie id."""
    return AP.approx_distinct_raters(read_table(spark, tables_dir, "ratings"))


def sampled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of the ratings rows."""
    return AP.bernoulli_sample(read_table(spark, tables_dir, "ratings"), 0.01)
