"""Per-title rating statistics, the popularity cutoff and the popular cohort.

Identity is the title, not the id: two ids with one title pool their
ratings. Ratings are first reduced per ``movie_id`` (a partial aggregation
that runs before any shuffle, so a movie holding a large share of all rows
costs no more than any other), then the small per-movie table is joined to
the catalogue and combined per title. The fact table is never joined row by
row, which removes both the join shuffle of the ratings and its skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.stats import mean_from_sum, round2_from_sum, tenths
from reelstats.functions.time import epoch_text_to_utc

DEFAULT_FRACTION = 0.9
QUARTILE_FRACTIONS = (0.25, 0.5, 0.75)


def movie_rating_parts(ratings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``movie_id`` (and ``keys``): rows, sum of rating tenths and number of non-null ratings."""
    return ratings.groupBy("movie_id", *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(tenths("rating")).alias("rating_tenths"),
        F.count("rating").alias("rated"))


def title_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Statistics per title from the ratings; see :func:`pool_by_title`."""
    return pool_by_title(movie_rating_parts(ratings), movies)


def pool_by_title(parts: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title with at least one matched rating, from :func:`movie_rating_parts`
    with any keys.

    Columns: ``count`` (matched rating rows, repeats and NULL ratings
    included), ``title``, ``avg`` (exact mean of non-null ratings, DOUBLE),
    ``round`` (that mean rounded once to two places, DECIMAL(24,2)) and the
    exact parts ``rating_tenths`` and ``rated`` they come from.
    """
    pooled = parts.join(movies.select("movie_id", "title"), "movie_id").groupBy("title").agg(
        F.sum("rows").alias("count"),
        F.sum("rating_tenths").alias("rating_tenths"),
        F.sum("rated").alias("rated"))
    return pooled.select(
        "count", "title",
        mean_from_sum("rating_tenths", "rated").alias("avg"),
        round2_from_sum("rating_tenths", "rated").alias("round"),
        "rating_tenths", "rated")


def title_rating_stats(stats: DataFrame) -> DataFrame:
    """``(count, title, avg)`` from :func:`title_stats`."""
    return stats.select("count", "title", "avg")


def popularity_cutoff(stats: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """One row, ``top10_percent``: the exact interpolated percentile of per-title counts.

    Spark's ``percentile`` keeps one map entry per distinct count; n titles
    with N ratings have at most sqrt(2N) distinct counts (about 7,000 for 25
    million ratings), so the final merge is small. Do not use it on a
    continuous measure with many distinct values. NULL when there are no titles.
    """
    return stats.agg(F.percentile("count", F.lit(fraction)).alias("top10_percent"))


def title_count_percentiles(stats: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """``(fraction, value)`` for each fraction: interpolated percentiles of the counts
    (one pass; values are NULL when there are no titles)."""
    values = stats.agg(F.percentile("count", F.array(*[F.lit(float(p)) for p in fractions]))
                       .alias("values"))
    return values.select(F.inline(F.transform(
        F.array(*[F.lit(float(p)) for p in fractions]),
        lambda p, i: F.struct(p.alias("fraction"), F.col("values")[i].alias("value")))))


def popular_cohort(stats: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Titles whose count reaches the cutoff (inclusive); empty when it is NULL.

    The cutoff is a one-row frame used as a scalar subquery, so it is
    evaluated once inside the plan and never passes through the driver.
    """
    return stats.where(F.col("count") >= cutoff.select("top10_percent").scalar())


def most_rated_titles(stats: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the largest count (a distributed top-k)."""
    return (stats.orderBy(F.col("count").desc(), F.col("title").asc())
            .limit(k).select("count", "title", "avg"))


def best_rated_titles(cohort: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cohort titles with the highest unrounded mean (NULL first)."""
    return (cohort.orderBy(F.col("avg").desc_nulls_first(), F.col("title").asc())
            .limit(k).select("count", "title", "round"))


def matched_rating_histogram(parts: DataFrame, movies: DataFrame) -> DataFrame:
    """``(rating, rows)`` over ratings whose movie is in the catalogue.

    ``parts`` are :func:`movie_rating_parts` per rating, so the catalogue join
    sees at most ten rows per movie instead of every rating.
    """
    matched = parts.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    return matched.groupBy("rating").agg(F.sum("rows").alias("rows"))


def rating_quartiles(parts: DataFrame, movies: DataFrame, cutoff: DataFrame,
                     fractions: Sequence[float] = QUARTILE_FRACTIONS) -> DataFrame:
    """Interpolated quartiles of all catalogue-matched ratings, gated on their count.

    This spans every matched rating, not only the cohort's. The whole result
    appears only when the number of matched rows reaches the cutoff. The
    percentile runs on the (rating, rows) histogram with a frequency column.
    ``parts`` are :func:`movie_rating_parts` per rating.
    """
    hist = matched_rating_histogram(parts, movies)
    gated = (hist.agg(F.sum("rows").alias("rows"),
                      F.percentile(F.col("rating").cast("double"),
                                   F.array(*[F.lit(float(p)) for p in fractions]),
                                   F.col("rows")).alias("q"))
             .where(F.col("rows") >= cutoff.select("top10_percent").scalar()))
    return gated.select(F.explode("q").alias("quartiles"))


def overall_mean_rating(parts: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Two-place mean of every rating (no catalogue join), gated on the row count.

    ``parts`` are :func:`movie_rating_parts`.
    """
    totals = parts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                       F.sum("rating_tenths").alias("rating_tenths"),
                       F.sum("rated").alias("rated"))
    return (totals.where(F.col("rows") >= cutoff.select("top10_percent").scalar())
            .select(round2_from_sum("rating_tenths", "rated").alias("avg_top10perc_rating")))


def yearly_rating_parts(ratings: DataFrame) -> DataFrame:
    """:func:`movie_rating_parts` per UTC submit year (NULL for a NULL time)."""
    return movie_rating_parts(ratings.withColumn("submit_year", F.year(epoch_text_to_utc("submit_time_epoch"))),
                              ["submit_year"])


def title_year_drift(parts: DataFrame, movies: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort title and UTC submit year (NULL for a NULL time): rating rows,
    the exact mean of that year's ratings, the title's all-time mean and
    ``drift``, the year's mean minus the all-time mean.

    ``parts`` are :func:`yearly_rating_parts`; ids sharing a title pool as in
    :func:`title_stats`.
    """
    per_year = parts.join(movies.select("movie_id", "title"), "movie_id").groupBy("title", "submit_year").agg(
        F.sum("rows").alias("ratings"), F.sum("rating_tenths").alias("_tenths"),
        F.sum("rated").alias("_rated"))
    year_mean = mean_from_sum("_tenths", "_rated")
    return (per_year.join(cohort.select("title", F.col("avg").alias("all_time_mean")), "title")
            .select("title", "submit_year", "ratings", year_mean.alias("mean_rating"), "all_time_mean",
                    (year_mean - F.col("all_time_mean")).alias("drift")))
