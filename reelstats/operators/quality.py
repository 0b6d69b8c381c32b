"""Data-quality checks: repeated rows, orphan ratings, catalogue issues, validation.

Rows are compared on all columns with NULL equal to NULL, which is what
``distinct`` and ``groupBy`` do. Every check is an aggregation or a
projection; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import (NO_GENRES, GENRE_DELIMITER, has_edge_blank, release_year,
                                     split_list, title_name_key)
from reelstats.functions.time import epoch_is_integer
from reelstats.sources.tables import stored_once

# Valid star ratings: 0.5 to 5.0 in half stars.
VALID_RATINGS = [x / 2 for x in range(1, 11)]


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, NULL equal to NULL).

    Rows are shuffled before they are compared: few repeat within one input
    split, whose distinct rows would all be held in memory.
    """
    return df.repartition(*df.columns).distinct()


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per group of identical rows with two or more members, plus ``copies``.

    Shuffled first, as in :func:`dedup_rows`.
    """
    return (df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id absent from the catalogue: rating rows and distinct users.

    Orphans are found with an anti join of the per-(movie, user) reduction,
    so the join never sees the raw, skewed fact rows.
    """
    per_user = ratings.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_user.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(F.sum("rows").alias("ratings"),
                                           F.count("user_id").alias("users"))


def title_year_duplicates(movies: DataFrame) -> DataFrame:
    """Catalogue rows that may describe one film under several ids, for merge review.

    Rows match when their release years are equal and their
    :func:`title_name_key` names are equal and non-empty; a group is
    reported when it holds two or more distinct movie ids. Rows without a
    year are not compared. One row per distinct (movie_id, title) of each
    group, with the group's ``ids``: the group sizes come from a partial
    aggregation and are joined back, so no group is ever collected into one
    row or task.
    """
    keyed = (movies.select("movie_id", "title",
                           release_year("title").alias("movie_year"),
                           title_name_key("title").alias("name_key"))
             .where(F.col("movie_year").isNotNull() & (F.col("name_key") != ""))
             .distinct())
    groups = (keyed.groupBy("movie_year", "name_key")
              .agg(F.count_distinct("movie_id").alias("ids"))
              .where(F.col("ids") > 1))
    return keyed.join(groups, ["movie_year", "name_key"]).select(
        "movie_year", "name_key", "movie_id", "title", "ids")


def catalogue_issues(movies: DataFrame, delimiter: str = GENRE_DELIMITER,
                     placeholder: str = NO_GENRES) -> DataFrame:
    """``(movie_id, title, issue)``, one row per catalogue row and issue that applies.

    Issues: ``null_genres``, ``placeholder``, ``empty_token``,
    ``repeated_token``, ``no_year``, ``shared_title`` (another id has exactly
    the same title) and ``edge_blank`` (the title or a token begins or ends
    with white space).
    """
    tokens = split_list("genres", delimiter)
    # Titles carried by more than one row, found by a partial aggregation so a
    # title repeated across many rows never lands whole in one window task.
    shared = (movies.groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("title", F.lit(True).alias("_shared")))
    checks = [
        ("null_genres", F.col("genres").isNull()),
        ("placeholder", F.col("genres") == F.lit(placeholder)),
        ("empty_token", F.array_contains(tokens, F.lit(""))),
        ("repeated_token", F.size(F.array_distinct(tokens)) < F.size(tokens)),
        ("no_year", release_year("title").isNull()),
        ("shared_title", F.col("_shared").isNotNull()),
        ("edge_blank", has_edge_blank("title") | F.exists(tokens, has_edge_blank)),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return (movies.join(shared, "title", "left")
            .select("movie_id", "title", F.explode(issues).alias("issue")))


def rating_failures(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows tagged with the array ``reasons`` of every failed check.

    Checks: ``null_rating``, ``bad_rating`` (not a half star from 0.5 to
    5.0), ``null_time``, ``bad_time`` (not an optional minus and digits) and
    ``unknown_movie``. The distinct catalogue ids are stored before the join:
    Spark splits a hot movie's rows only if no aggregate stands on the other side.
    """
    known = stored_once(movies.select("movie_id").distinct(), "known-movies").withColumn("_known", F.lit(True))
    checked = ratings.join(known, "movie_id", "left")
    valid = F.col("rating").isin([F.lit(v).cast("decimal(2,1)") for v in VALID_RATINGS])
    checks = [
        ("null_rating", F.col("rating").isNull()),
        ("bad_rating", F.col("rating").isNotNull() & ~valid),
        ("null_time", F.col("submit_time_epoch").isNull()),
        ("bad_time", F.col("submit_time_epoch").isNotNull() & ~epoch_is_integer("submit_time_epoch")),
        ("unknown_movie", F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return checked.select(*ratings.columns, reasons.alias("reasons"))


def quarantine_rows(failures: DataFrame) -> DataFrame:
    """One row per failing rating row and reason."""
    return failures.select(*[c for c in failures.columns if c != "reasons"],
                           F.explode("reasons").alias("reason"))
