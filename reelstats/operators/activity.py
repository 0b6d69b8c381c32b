"""Activity and volume statistics over all ratings.

Per-genre and per-year rollups reduce ratings per movie first and join the
small per-movie table to the genre membership, so the skewed fact table is
never joined row by row. Distinct counts are planned by Spark as a two-level
aggregation (first on the group and the distinct key together), which
spreads a heavy user or movie over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.stats import mean_from_sum, tenths
from reelstats.functions.time import epoch_text_to_utc
from reelstats.operators.titles import movie_rating_parts


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, exact mean rating, first and last submit time.

    Rows are shuffled by user and movie before they are counted: few pairs repeat
    within one input split, whose pairs would all be held in memory.
    """
    timed = (ratings.repartition("user_id", "movie_id")
             .withColumn("submit_time", epoch_text_to_utc("submit_time_epoch")))
    return timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        mean_from_sum(F.sum(tenths("rating")), F.count("rating")).alias("mean_rating"),
        F.min("submit_time").alias("first_time"),
        F.max("submit_time").alias("last_time"))


def ratings_by_submit_year(ratings: DataFrame) -> DataFrame:
    """Per UTC submit year (NULL year for NULL epochs): rows, users, movies, mean."""
    timed = ratings.withColumn("submit_year", F.year(epoch_text_to_utc("submit_time_epoch")))
    return timed.groupBy("submit_year").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        mean_from_sum(F.sum(tenths("rating")), F.count("rating")).alias("mean_rating"))


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value (NULL its own row): rows and share of all rows."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return counts.select("rating", "count", (F.col("count") / total).cast("double").alias("share"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie with ratings: rows, distinct users and exact mean."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.sum(tenths("rating")).alias("_tenths"),
        F.count("rating").alias("_rated"))
    return (per_movie.join(movies.select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "ratings", "users",
                    mean_from_sum("_tenths", "_rated").alias("mean_rating")))


def membership_stats(ratings: DataFrame, membership: DataFrame, keys: list[str],
                     rating_keys: list[str] | None = None) -> DataFrame:
    """Rating volume per group of a movie-to-group ``membership`` (distinct rows).

    Each rating joins every group of its movie. ``rating_keys`` are columns
    of the ratings (such as a submit year) kept through the per-movie
    reduction so ``keys`` can use them. Columns: ``keys``, ``ratings``
    (joined rating rows), ``movies`` (distinct rated movies) and
    ``mean_rating`` (exact mean of non-null joined ratings).
    """
    parts = movie_rating_parts(ratings, rating_keys or [])
    joined = parts.join(membership, "movie_id")
    return joined.groupBy(*keys).agg(
        F.sum("rows").alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        mean_from_sum(F.sum("rating_tenths"), F.sum("rated")).alias("mean_rating"))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Raters grouped by the UTC year of their first rating, followed year by year.

    Per (``first_year``, ``active_year``): ``raters`` of that first year who
    rated in ``active_year``, and ``retained_share``, their share of the
    first year's raters. Rows without a rater or a submit time are not
    activity. Ratings reduce to one row per (rater, year) map-side, so the
    heaviest rater costs a few dozen rows; the first year is a window over a
    rater's year rows and the cohort size a window over the year-by-year
    counts, neither of which sees the rating rows.
    """
    years = (ratings.where(F.col("user_id").isNotNull())
             .select("user_id", F.year(epoch_text_to_utc("submit_time_epoch")).alias("active_year"))
             .where(F.col("active_year").isNotNull())
             .distinct())
    firsts = years.withColumn("first_year", F.min("active_year").over(Window.partitionBy("user_id")))
    counts = firsts.groupBy("first_year", "active_year").agg(F.count(F.lit(1)).alias("raters"))
    cohort = F.max(F.when(F.col("active_year") == F.col("first_year"), F.col("raters"))).over(
        Window.partitionBy("first_year"))
    return counts.select("first_year", "active_year", "raters",
                         (F.col("raters") / cohort).cast("double").alias("retained_share"))
