"""Cohort reports over the movie-by-genre bridge.

The cohort joins the bridge on the exact title, so every bridge row of a
title counts: repeated tokens and ids sharing a title count more than once.
Counts use ``count(genre)``, so a NULL genre forms a group whose count is 0.
After the join every report is an aggregate of the (small) joined rows, and
ranks are computed per release year, never over one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.stats import mean_from_sum
from reelstats.operators.ranking import rank_by_count, rank_within, top_k_within

REPORT_THRESHOLDS = (4.0, 3.5, 3.0)


def cohort_genre_rows(cohort: DataFrame, bridge: DataFrame) -> DataFrame:
    """Cohort titles joined to every bridge row with the same title."""
    return cohort.join(bridge.select("title", "genre", "movie_year"), "title")


def _round_at_least(threshold: float):
    return F.col("round") >= F.lit(threshold).cast("decimal(24,2)")


def genre_counts(joined: DataFrame) -> DataFrame:
    """``(genre, count)``: joined rows per genre."""
    return joined.groupBy("genre").agg(F.count("genre").alias("count"))


def genre_counts_min(cohort: DataFrame, bridge: DataFrame, threshold: float) -> DataFrame:
    """Genre counts over cohort titles whose two-place mean is at least ``threshold``."""
    return genre_counts(cohort_genre_rows(cohort.where(_round_at_least(threshold)), bridge))


def genre_counts_below(cohort: DataFrame, bridge: DataFrame, threshold: float) -> DataFrame:
    """Genre counts over cohort titles whose two-place mean is below ``threshold``."""
    weak = cohort.where(F.col("round").isNotNull() & ~_round_at_least(threshold))
    return genre_counts(cohort_genre_rows(weak, bridge))


def year_genre_counts(cohort: DataFrame, bridge: DataFrame) -> DataFrame:
    """``(movie_year, genre, count)`` over the joined rows."""
    return (cohort_genre_rows(cohort, bridge)
            .groupBy("movie_year", "genre").agg(F.count("genre").alias("count")))


def genre_trend_by_year(cohort: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every (year, genre) count ranked ascending within the year: rank 1 is the rarest."""
    counts = year_genre_counts(cohort, bridge)
    return rank_within(counts, ["movie_year"], "count", descending=False, rank_col="movie_rank")


def top_genres_by_year(cohort: DataFrame, bridge: DataFrame, k: int = 3) -> DataFrame:
    """Genres ranked at most ``k`` by count within each year, ties kept."""
    counts = year_genre_counts(cohort, bridge)
    return top_k_within(counts, ["movie_year"], "count", k, descending=True, rank_col="movie_rank")


def top_titles_by_year(cohort: DataFrame, bridge: DataFrame, measure: str, k: int = 3) -> DataFrame:
    """Titles ranked at most ``k`` within each year by ``measure`` (NULL highest).

    The joined rows are reduced to distinct (year, title, measure) first, so
    a title counts once per year however many genres it has.
    """
    per_year = (cohort_genre_rows(cohort, bridge)
                .select("movie_year", "title", measure).distinct())
    return top_k_within(per_year, ["movie_year"], measure, k, descending=True,
                        rank_col="movie_rank")


def cohort_year_summary(cohort: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per release year: cohort titles, exact mean and maximum of their two-place means."""
    per_year = (cohort_genre_rows(cohort, bridge)
                .select("movie_year", "title", "round").distinct())
    return per_year.groupBy("movie_year").agg(
        F.count(F.lit(1)).alias("titles"),
        mean_from_sum((F.sum("round") * 100).cast("bigint"), F.count("round"), 100).alias("mean_round"),
        F.max("round").alias("best_round"))


def genre_threshold_shares(cohort: DataFrame, bridge: DataFrame,
                           thresholds: tuple[float, float, float] = (3.0, 3.5, 4.0)) -> DataFrame:
    """Each named genre's count and share in the cohort and above each threshold.

    All four counts come from one aggregation of the joined rows; each share
    divides by that report's total over named genres, taken from one scalar
    subquery rather than a single-partition window.
    """
    joined = cohort_genre_rows(cohort, bridge).where(F.col("genre").isNotNull())
    names = ["n30", "n35", "n40"]
    counts = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("all_count"),
        *[F.count(F.when(_round_at_least(t), F.lit(1))).alias(n) for t, n in zip(thresholds, names)])
    # One scalar subquery yields all four totals, so the cohort is planned once for them.
    totals = counts.agg(F.struct(*[F.sum(c).alias(c) for c in ["all_count"] + names])).scalar()
    shares = []
    for c, share in zip(["all_count"] + names, ["share_all", "share_30", "share_35", "share_40"]):
        total = totals.getField(c)
        shares.append(F.try_divide(F.col(c).cast("double"),
                                   F.nullif(total, F.lit(0)).cast("double")).alias(share))
    return counts.select("genre", "all_count", *names, *shares)


def genre_share_shift(cohort: DataFrame, bridge: DataFrame,
                      thresholds: tuple[float, float, float] = (3.0, 3.5, 4.0)) -> DataFrame:
    """How each named genre's share moves from the whole cohort to the titles
    above each threshold.

    Per genre: count, share and rank in the cohort; then for each threshold
    the count, share, ``shift`` (that share minus the cohort share) and rank.
    Ranks are by count, largest first, ties sharing a rank, and come from
    histograms of the counts rather than single-partition windows.
    """
    shares = genre_threshold_shares(cohort, bridge, thresholds)
    counts = ["all_count", "n30", "n35", "n40"]
    # All four ranks in one pass: one row per (genre, count column), ranked
    # within the column, then turned back into one column per rank.
    long = shares.unpivot("genre", counts, "which", "value")
    ranked = rank_by_count(long, "value", ["which"], rank_col="rank")
    wide = ranked.groupBy("genre").pivot("which", counts).agg(F.max("rank"))
    wide = wide.select("genre", *[F.col(c).alias(r) for c, r in
                                  zip(counts, ["rank_all", "rank_30", "rank_35", "rank_40"])])
    shares = shares.join(wide, "genre")
    columns = ["genre", "all_count", "share_all", "rank_all"]
    for suffix in ["30", "35", "40"]:
        shift = (F.col(f"share_{suffix}") - F.col("share_all")).alias(f"shift_{suffix}")
        columns += [f"n{suffix}", f"share_{suffix}", shift, f"rank_{suffix}"]
    return shares.select(*columns)
