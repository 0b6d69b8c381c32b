"""Jobs that look back: ratings with what was known before them, the cohort year
by year, and raters over any span of months.

Each takes ``(spark, tables_dir)``. The ``*_SQL`` constants state the same
results over the raw tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import history as H
from reelstats.operators import spans as S
from reelstats.operators import titles as T
from reelstats.session import resumed_dir
from reelstats.sources.tables import read_table, stored_once


def ratings_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the earlier rating count and mean of its movie and its rater."""
    return H.with_history(read_table(spark, tables_dir, "ratings"))


def cohort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that enter, stay in and leave the popular cohort, year by year."""
    parts = T.yearly_rating_parts(read_table(spark, tables_dir, "ratings")).where(F.col("submit_year").isNotNull())
    yearly = (parts.join(read_table(spark, tables_dir, "movie_list").select("movie_id", "title"), "movie_id")
              .groupBy("title", "submit_year").agg(F.sum("rows").alias("rows")))
    return H.cohort_changes(stored_once(yearly, "yearly_counts"), T.DEFAULT_FRACTION)


def active_raters_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different raters in every span of months, from one stored
    summary per month."""
    summaries = resumed_dir(spark, "monthly_raters", tables_dir)
    S.summarise_months(read_table(spark, tables_dir, "ratings"), summaries)
    return S.raters_in_spans(S.read_summaries(spark, summaries))


RATINGS_WITH_HISTORY_SQL = """
WITH r AS (SELECT *, CAST(submit_time_epoch AS BIGINT) AS second FROM ratings),
m AS (SELECT DISTINCT movie_id, second, count(*) OVER w AS n, sum(rating) OVER w AS total, count(rating) OVER w AS rated
      FROM r WHERE second IS NOT NULL
      WINDOW w AS (PARTITION BY movie_id ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
u AS (SELECT DISTINCT user_id, second, count(*) OVER w AS n, sum(rating) OVER w AS total, count(rating) OVER w AS rated
      FROM r WHERE second IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT r.user_id, r.movie_id, r.rating, r.submit_time_epoch,
       m.n AS movie_prior_ratings, CAST(m.total AS DOUBLE) / NULLIF(m.rated, 0) AS movie_prior_mean,
       u.n AS user_prior_ratings, CAST(u.total AS DOUBLE) / NULLIF(u.rated, 0) AS user_prior_mean
FROM r LEFT JOIN m ON r.movie_id = m.movie_id AND r.second = m.second
       LEFT JOIN u ON r.user_id = u.user_id AND r.second = u.second"""

COHORT_HISTORY_SQL = """
WITH matched AS (SELECT m.title, CAST(year(make_timestamp(CAST(r.submit_time_epoch AS BIGINT) * 1000000)) AS INTEGER) AS y
                 FROM ratings r JOIN movie_list m ON r.movie_id = m.movie_id WHERE r.submit_time_epoch IS NOT NULL),
years AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM (SELECT DISTINCT y FROM matched)),
grown AS (SELECT years.y, title, count(*) AS count FROM matched JOIN years ON matched.y <= years.y GROUP BY ALL),
cutoffs AS (SELECT y, quantile_cont(count, 0.9) AS cutoff FROM grown GROUP BY y),
cohorts AS (SELECT y, title FROM grown JOIN cutoffs USING (y) WHERE count >= cutoff)
SELECT g.y AS submit_year, g.title, g.count, CAST(k.cutoff AS DOUBLE) AS cutoff,
       CASE WHEN b.title IS NULL THEN 'entered' WHEN c.title IS NULL THEN 'left' ELSE 'stayed' END AS change
FROM grown g JOIN cutoffs k ON g.y = k.y JOIN years ON g.y = years.y
LEFT JOIN cohorts c ON c.y = g.y AND c.title = g.title
LEFT JOIN cohorts b ON b.y = years.before AND b.title = g.title
WHERE b.title IS NOT NULL OR c.title IS NOT NULL"""
