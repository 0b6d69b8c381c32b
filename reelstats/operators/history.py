"""What was known at an earlier time: ratings before a rating, the cohort of each year.

Running totals come from one window over all ratings of a key. Only a hot movie
or a busy rater is taken in steps, so that no window sorts all of its ratings:
one window for each period of 30 days, to which the sums of earlier periods are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.stats import mean_from_sum, tenths
from reelstats.functions.time import strict_epoch_seconds

DAY_SECONDS = 86_400
PERIOD_SECONDS = 30 * DAY_SECONDS
MOST_BUSY_KEYS = 10_000


def busiest_keys(ratings: DataFrame, key: str, most_together: int) -> DataFrame:
    """Values of ``key`` with more than ``most_together`` ratings, those with most
    ratings if there are over ``MOST_BUSY_KEYS``.

    The bound keeps the result small enough for every task at any number of
    ratings. A value beyond it has less than its share of them, one in ``MOST_BUSY_KEYS``.
    """
    counts = ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") > most_together).orderBy(F.col("rows").desc(), key)
            .limit(MOST_BUSY_KEYS).select(key))


def with_totals_before(rated: DataFrame, timed: DataFrame, key: str, name: str, most_together: int) -> DataFrame:
    """``rated`` with the number and exact mean of the ratings of the same ``key``
    in all strictly earlier seconds, as ``<name>_prior_ratings`` and ``<name>_prior_mean``.

    ``rated`` holds the ratings in ``timed``, perhaps with further columns. A row
    without a key gets nulls.
    """
    busiest = busiest_keys(timed, key, most_together)
    second = strict_epoch_seconds("submit_time_epoch")
    period = F.floor(second / PERIOD_SECONDS)
    parts = {"rows": F.count(F.lit(1)), "tenths": F.sum(tenths("rating")), "rated": F.count("rating")}
    earlier = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = (timed.join(busiest, key).groupBy(key, period.alias("period")).agg(*[part.alias(c) for c, part in parts.items()])
               .select(key, "period", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in parts]))

    # The period is null where the ratings of a key stay together. What the window needs
    # besides is worked out after the shuffle, which then moves fewer columns.
    spread = (rated.join(busiest.withColumn("busy", F.lit(True)), key, "left")
              .select(*rated.columns, F.when(F.col("busy") | F.col(key).isNull(), period).alias("period"))
              .repartition(key, "period").withColumn("second", second))
    within = Window.partitionBy(key, "period").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    found = (spread.select("*", *[F.coalesce(part.over(within), F.lit(0)).alias(c) for c, part in parts.items()])
             .join(periods, [key, "period"], "left"))
    rows, total, n = (F.col(c) + F.when(F.col("period").isNull(), 0).otherwise(F.col(f"earlier_{c}")) for c in parts)
    return found.select(*rated.columns, rows.alias(f"{name}_prior_ratings"), mean_from_sum(total, n).alias(f"{name}_prior_mean"))


def with_history(ratings: DataFrame, most_together: int = 10_000) -> DataFrame:
    """Every rating with the number and exact mean of the earlier ratings of its
    movie and of its rater.

    Ratings of the same second don't count for one another. A rating without a
    submit time has no history and counts for no other. All ratings are shuffled
    once for each of the two keys; those of a key with more than ``most_together``
    are spread over several tasks.
    """
    timed = ratings.where(F.col("submit_time_epoch").isNotNull())
    found = with_totals_before(timed, timed, "user_id", "user", most_together)
    found = with_totals_before(found, timed, "movie_id", "movie", most_together)
    history = ["movie_prior_ratings", "movie_prior_mean", "user_prior_ratings", "user_prior_mean"]
    untimed = ratings.where(F.col("submit_time_epoch").isNull()).select(
        "*", *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in history])
    return found.select(*ratings.columns, *history).unionByName(untimed)


def cohort_changes(yearly: DataFrame, fraction: float) -> DataFrame:
    """Which titles enter, stay in and leave the popular cohort in each year.

    ``yearly`` has the ratings of a ``title`` in a ``submit_year`` as ``rows``. A
    year's cohort holds the titles whose count up to the end of that year
    reaches the ``fraction`` percentile of all titles rated by then. Years in
    which nothing was rated don't appear. ``change`` is ``entered``, ``stayed`` or
    ``left``; a title can enter again.

    A title takes one row per year since its first rating, so the windows and
    arrays hold no more entries than there are years.
    """
    years = yearly.agg(F.array_sort(F.collect_set("submit_year"))).scalar()
    counts = (yearly.groupBy("title").agg(F.collect_list(F.struct("submit_year", "rows")).alias("counts"))
              .withColumn("years", years))

    def until(year: Column) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"),
                           lambda total, c: total + F.when(c["submit_year"] <= year, c["rows"]).otherwise(0))

    grown = (counts.select("title", F.explode(F.transform(
                 "years", lambda y: F.struct(y.alias("submit_year"), until(y).alias("count")))).alias("year"))
             .select("title", "year.*").where(F.col("count") > 0))
    cutoffs = grown.groupBy("submit_year").agg(F.percentile("count", F.lit(fraction)).alias("cutoff"))
    before = F.lag("popular", 1, False).over(Window.partitionBy("title").orderBy("submit_year"))
    return (grown.join(cutoffs, "submit_year").withColumn("popular", F.col("count") >= F.col("cutoff"))
            .withColumn("before", before).where(F.col("popular") | F.col("before"))
            .select("submit_year", "title", "count", "cutoff",
                    F.when(~F.col("before"), "entered").when(F.col("popular"), "stayed").otherwise("left").alias("change")))
