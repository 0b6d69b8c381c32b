"""Approximate and sampled statistics for very large inputs.

Each estimate states its error: ``percentile_approx`` (Greenwald-Khanna
summaries, rank error ``1/accuracy``), ``approx_count_distinct``
(HyperLogLog++, relative standard deviation ``rsd``) and Bernoulli row
sampling. Where an exact answer costs the same as an estimate, as for a
percentile over a handful of distinct rating values, the exact one is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.titles import QUARTILE_FRACTIONS, matched_rating_histogram, movie_rating_parts

# Rank error of 1/10,000 for approximate percentiles.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of distinct-count estimates: 1.6% in practice
# (4,096 registers), so 95% of estimates fall within ~3.2%.
DISTINCT_RSD = 0.02


def approx_count_percentile(stats: DataFrame, fraction: float = 0.9,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row, ``top10_percent``: a count whose rank is within ``1/accuracy`` of ``fraction``."""
    return stats.agg(F.percentile_approx("count", fraction, accuracy).cast("double")
                     .alias("top10_percent"))


def histogram_quantiles(hist: DataFrame, value: str, weight: str,
                        fractions: Sequence[float]) -> DataFrame:
    """``(fraction, value)``: for each fraction the smallest value whose cumulative
    weight reaches ``fraction`` of the total (an inverse CDF, rank error 0).

    ``hist`` holds one row per distinct value; the running sum is one window
    over it, so use this only when distinct values are few (a rating scale).
    """
    running = hist.where(F.col(value).isNotNull()).withColumn(
        "_cum", F.sum(weight).over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    total = hist.where(F.col(value).isNotNull()).agg(F.sum(weight)).scalar()
    wanted = running.select(F.col(value).cast("double").alias("value"), "_cum", F.explode(
        F.array(*[F.lit(float(p)) for p in fractions])).alias("fraction"))
    return (wanted.where(F.col("_cum") >= F.col("fraction") * total)
            .groupBy("fraction").agg(F.min("value").alias("value")))


def approx_rating_quartiles(ratings: DataFrame, movies: DataFrame,
                            fractions: Sequence[float] = QUARTILE_FRACTIONS) -> DataFrame:
    """Quartile values of catalogue-matched ratings, read off their histogram."""
    return histogram_quantiles(matched_rating_histogram(movie_rating_parts(ratings, ["rating"]), movies), "rating", "rows", fractions)


def approx_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per movie id: an estimate of its distinct raters (repeats never add)."""
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters"))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
