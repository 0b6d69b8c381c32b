"""Jobs for title statistics, the popularity cutoff, the cohort and its reports.

Each job takes ``(spark, tables_dir)``, reads the raw tables it needs from
``tables_dir`` and returns a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over the raw tables (DuckDB dialect) and serve
as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import genome as GN
from reelstats.operators import genres as G
from reelstats.operators import prepare as P
from reelstats.operators import titles as T
from reelstats.sources.tables import read_table, stored_once

TITLE_COUNT_FRACTIONS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.title_stats(read_table(spark, tables_dir, "ratings"),
                         read_table(spark, tables_dir, "movie_list"))


def _bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.genre_bridge(P.build_bridge_rows(read_table(spark, tables_dir, "movie_list")))


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    # stored, since the cutoff and the cohort both derive from them: the ratings are read once
    stats = stored_once(_stats(spark, tables_dir), "title_stats")
    return T.popular_cohort(stats, T.popularity_cutoff(stats))


def title_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and exact mean per title (ids sharing a title pooled)."""
    return T.title_rating_stats(_stats(spark, tables_dir))


def most_rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 titles with the most ratings."""
    return T.most_rated_titles(_stats(spark, tables_dir), 100)


def popularity_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 90th percentile of per-title rating counts."""
    return T.popularity_cutoff(_stats(spark, tables_dir))


def title_count_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles 0.1 ... 0.99 of per-title rating counts."""
    return T.title_count_percentiles(_stats(spark, tables_dir), TITLE_COUNT_FRACTIONS)


def popular_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose rating count reaches the cutoff, with their two-place mean."""
    return _cohort(spark, tables_dir).select("count", "title", "round")


def best_rated_popular_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 cohort titles with the highest unrounded mean."""
    return T.best_rated_titles(_cohort(spark, tables_dir), 100)


def rating_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of all catalogue-matched ratings, gated on the cutoff."""
    movies = read_table(spark, tables_dir, "movie_list")
    parts = stored_once(T.movie_rating_parts(read_table(spark, tables_dir, "ratings"), ["rating"]), "rating_parts")
    return T.rating_quartiles(parts, movies, T.popularity_cutoff(T.pool_by_title(parts, movies)))


def overall_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-place mean of every rating, gated on the cutoff."""
    parts = stored_once(T.movie_rating_parts(read_table(spark, tables_dir, "ratings")), "movie_parts")
    stats = T.pool_by_title(parts, read_table(spark, tables_dir, "movie_list"))
    return T.overall_mean_rating(parts, T.popularity_cutoff(stats))


def cohort_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts of the cohort's bridge rows."""
    return G.genre_counts(G.cohort_genre_rows(_cohort(spark, tables_dir), _bridge(spark, tables_dir)))


def genre_counts_min_4_0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts over cohort titles with a two-place mean of at least 4.00."""
    return G.genre_counts_min(_cohort(spark, tables_dir), _bridge(spark, tables_dir), 4.0)


def genre_counts_min_3_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts over cohort titles with a two-place mean of at least 3.50."""
    return G.genre_counts_min(_cohort(spark, tables_dir), _bridge(spark, tables_dir), 3.5)


def genre_counts_min_3_0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts over cohort titles with a two-place mean of at least 3.00."""
    return G.genre_counts_min(_cohort(spark, tables_dir), _bridge(spark, tables_dir), 3.0)


def genre_counts_below_3_0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts over cohort titles with a two-place mean below 3.00."""
    return G.genre_counts_below(_cohort(spark, tables_dir), _bridge(spark, tables_dir), 3.0)


def genre_threshold_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's share of the cohort and of the cohort above 3, 3.5 and 4."""
    return G.genre_threshold_shares(_cohort(spark, tables_dir), _bridge(spark, tables_dir))


def genre_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year-by-genre cohort count, ranked ascending within the year."""
    return G.genre_trend_by_year(_cohort(spark, tables_dir), _bridge(spark, tables_dir))


def top_genres_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent cohort genres per year, ties kept."""
    return G.top_genres_by_year(_cohort(spark, tables_dir), _bridge(spark, tables_dir), 3)


def top_rated_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best two-place means per year among cohort titles, ties kept."""
    return G.top_titles_by_year(_cohort(spark, tables_dir), _bridge(spark, tables_dir), "round", 3)


def top_popular_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most-rated cohort titles per year, ties kept."""
    return G.top_titles_by_year(_cohort(spark, tables_dir), _bridge(spark, tables_dir), "count", 3)


def cohort_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: cohort titles, their mean and best two-place mean."""
    return G.cohort_year_summary(_cohort(spark, tables_dir), _bridge(spark, tables_dir))


def cohort_genre_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: the change in share from the cohort to each mean threshold, with ranks."""
    return G.genre_share_shift(_cohort(spark, tables_dir), _bridge(spark, tables_dir))


def movie_rating_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort title: its mean rating in each submit year against its all-time mean."""
    movies = read_table(spark, tables_dir, "movie_list")
    parts = stored_once(T.yearly_rating_parts(read_table(spark, tables_dir, "ratings")), "yearly_parts")
    stats = T.pool_by_title(parts, movies)
    return T.title_year_drift(parts, movies, T.popular_cohort(stats, T.popularity_cutoff(stats)))


def cohort_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, the three genome tags most relevant to its cohort titles, ties kept."""
    return GN.genre_tag_profile(_cohort(spark, tables_dir), _bridge(spark, tables_dir),
                                read_table(spark, tables_dir, "movie_list"), read_table(spark, tables_dir, "genome_scores"),
                                read_table(spark, tables_dir, "genome_tags"), 3)


# --- The same results in SQL, over the raw tables as views -----------------

# Per-title parts: matched rows, exact sum of rating tenths, non-null ratings.
TITLE_PARTS_SQL = """
SELECT count(*) AS count, m.title,
       CAST(sum(r.rating) * 10 AS BIGINT) AS tenths, count(r.rating) AS rated
FROM ratings r JOIN movie_list m ON r.movie_id = m.movie_id
GROUP BY m.title"""

# Title statistics with the exact mean and the once-rounded two-place mean.
TITLE_STATS_SQL = f"""
SELECT count, title, CAST(tenths AS DOUBLE) / (10.0 * NULLIF(rated, 0)) AS avg,
       CAST(((20 * tenths + rated) // NULLIF(2 * rated, 0)) / 100.0 AS DECIMAL(24,2)) AS round
FROM ({TITLE_PARTS_SQL}) p"""

CUTOFF_SQL = f"SELECT quantile_cont(count, 0.9) AS top10_percent FROM ({TITLE_STATS_SQL}) s"

COHORT_SQL = f"""
SELECT * FROM ({TITLE_STATS_SQL}) s
WHERE count >= (SELECT quantile_cont(count, 0.9) FROM ({TITLE_STATS_SQL}) c)"""

BRIDGE_SQL = """
SELECT * FROM (
  SELECT movie_id, title, genre, regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS movie_year
  FROM (SELECT movie_id, title,
               CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END AS toks
        FROM movie_list) m, unnest(toks) AS u(genre)
  WHERE genre IS DISTINCT FROM '(no genres listed)') b
WHERE movie_year <> ''"""

TITLE_RATING_STATS_SQL = f"SELECT count, title, avg FROM ({TITLE_STATS_SQL}) s"

POPULARITY_CUTOFF_SQL = CUTOFF_SQL

TITLE_COUNT_PERCENTILE_SQL = f"""
SELECT v.f AS fraction, list_extract(q.qs, v.i) AS value
FROM (SELECT quantile_cont(count, [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS qs
      FROM ({TITLE_STATS_SQL}) s) q,
     (VALUES (0.1, 1), (0.25, 2), (0.5, 3), (0.75, 4), (0.9, 5), (0.99, 6)) v(f, i)"""

POPULAR_COHORT_SQL = f"SELECT count, title, round FROM ({COHORT_SQL}) c"

RATING_QUARTILES_SQL = f"""
SELECT unnest(quantile_cont(CAST(r.rating AS DOUBLE), [0.25, 0.5, 0.75])) AS quartiles
FROM ratings r JOIN movie_list m ON r.movie_id = m.movie_id
HAVING count(*) >= ({CUTOFF_SQL})"""

OVERALL_MEAN_RATING_SQL = f"""
SELECT CAST(((20 * CAST(sum(rating) * 10 AS BIGINT) + count(rating))
             // NULLIF(2 * count(rating), 0)) / 100.0 AS DECIMAL(24,2)) AS avg_top10perc_rating
FROM ratings HAVING count(*) >= ({CUTOFF_SQL})"""

COHORT_GENRE_COUNTS_SQL = f"""
SELECT b.genre, count(b.genre) AS count
FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title GROUP BY b.genre"""


def _min_sql(threshold: str) -> str:
    return f"""
SELECT b.genre, count(b.genre) AS count
FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title
WHERE c.round >= {threshold} GROUP BY b.genre"""


GENRE_COUNTS_MIN_4_0_SQL = _min_sql("4.00")
GENRE_COUNTS_MIN_3_5_SQL = _min_sql("3.50")
GENRE_COUNTS_MIN_3_0_SQL = _min_sql("3.00")

GENRE_COUNTS_BELOW_3_0_SQL = f"""
SELECT b.genre, count(b.genre) AS count
FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title
WHERE c.round < 3.00 GROUP BY b.genre"""

YEAR_GENRE_SQL = f"""
SELECT b.movie_year, b.genre, count(b.genre) AS count
FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title
GROUP BY b.movie_year, b.genre"""

GENRE_TREND_BY_YEAR_SQL = f"""
SELECT movie_year, genre, count,
       rank() OVER (PARTITION BY movie_year ORDER BY count ASC) AS movie_rank
FROM ({YEAR_GENRE_SQL}) y"""

TOP_GENRES_BY_YEAR_SQL = f"""
SELECT * FROM (
  SELECT movie_year, genre, count,
         rank() OVER (PARTITION BY movie_year ORDER BY count DESC) AS movie_rank
  FROM ({YEAR_GENRE_SQL}) y) t
WHERE movie_rank <= 3"""


def _top_titles_sql(measure: str) -> str:
    return f"""
SELECT * FROM (
  SELECT movie_year, title, {measure},
         rank() OVER (PARTITION BY movie_year ORDER BY {measure} DESC NULLS FIRST) AS movie_rank
  FROM (SELECT DISTINCT b.movie_year, c.title, c.{measure}
        FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title) d) t
WHERE movie_rank <= 3"""


TOP_RATED_BY_YEAR_SQL = _top_titles_sql("round")
TOP_POPULAR_BY_YEAR_SQL = _top_titles_sql("count")

COHORT_YEAR_SUMMARY_SQL = f"""
SELECT movie_year, count(*) AS titles, CAST(avg(CAST(round AS DOUBLE)) AS DOUBLE) AS mean_round,
       max(round) AS best_round
FROM (SELECT DISTINCT b.movie_year, c.title, c.round
      FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title) d
GROUP BY movie_year"""

GENRE_THRESHOLD_SHARES_SQL = f"""
WITH j AS (SELECT b.genre, c.round FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title
           WHERE b.genre IS NOT NULL),
g AS (SELECT genre, count(*) AS all_count,
             count(*) FILTER (WHERE round >= 3.00) AS n30,
             count(*) FILTER (WHERE round >= 3.50) AS n35,
             count(*) FILTER (WHERE round >= 4.00) AS n40
      FROM j GROUP BY genre)
SELECT genre, all_count, n30, n35, n40,
       all_count / NULLIF(CAST(sum(all_count) OVER () AS DOUBLE), 0) AS share_all,
       n30 / NULLIF(CAST(sum(n30) OVER () AS DOUBLE), 0) AS share_30,
       n35 / NULLIF(CAST(sum(n35) OVER () AS DOUBLE), 0) AS share_35,
       n40 / NULLIF(CAST(sum(n40) OVER () AS DOUBLE), 0) AS share_40
FROM g"""

COHORT_GENRE_SHARE_SHIFT_SQL = f"""
SELECT genre, all_count, share_all, rank() OVER (ORDER BY all_count DESC) AS rank_all,
       n30, share_30, share_30 - share_all AS shift_30, rank() OVER (ORDER BY n30 DESC) AS rank_30,
       n35, share_35, share_35 - share_all AS shift_35, rank() OVER (ORDER BY n35 DESC) AS rank_35,
       n40, share_40, share_40 - share_all AS shift_40, rank() OVER (ORDER BY n40 DESC) AS rank_40
FROM ({GENRE_THRESHOLD_SHARES_SQL}) s"""

MOVIE_RATING_DRIFT_BY_YEAR_SQL = f"""
WITH y AS (SELECT m.title,
                  CAST(year(make_timestamp(CAST(r.submit_time_epoch AS BIGINT) * 1000000)) AS INTEGER)
                    AS submit_year,
                  count(*) AS ratings,
                  CAST(sum(r.rating) AS DOUBLE) / NULLIF(count(r.rating), 0) AS mean_rating
           FROM ratings r JOIN movie_list m ON r.movie_id = m.movie_id GROUP BY 1, 2)
SELECT y.title, y.submit_year, y.ratings, y.mean_rating, c.avg AS all_time_mean,
       y.mean_rating - c.avg AS drift
FROM y JOIN ({COHORT_SQL}) c ON y.title = c.title"""

COHORT_TAG_PROFILE_SQL = f"""
WITH g AS (SELECT DISTINCT b.genre, c.title FROM ({COHORT_SQL}) c JOIN ({BRIDGE_SQL}) b ON c.title = b.title
           WHERE b.genre IS NOT NULL),
s AS (SELECT m.title, s.tag_id, s.relevance
      FROM genome_scores s JOIN movie_list m ON s.movie_id = m.movie_id),
p AS (SELECT g.genre, s.tag_id, count(DISTINCT g.title) AS titles, sum(s.relevance) AS total, count(*) AS n
      FROM g JOIN s ON g.title = s.title GROUP BY g.genre, s.tag_id)
SELECT * FROM (SELECT p.genre, p.tag_id, t.tag, p.titles, CAST(p.total AS DOUBLE) / p.n AS mean_relevance,
                      rank() OVER (PARTITION BY p.genre ORDER BY CAST(p.total AS DOUBLE) / p.n DESC) AS tag_rank
               FROM p JOIN genome_tags t ON p.tag_id = t.tag_id) r
WHERE tag_rank <= 3"""
