"""Jobs over all ratings and tags: activity, volume, quality and genome reports.

Each job takes ``(spark, tables_dir)``; the ``*_SQL`` constants restate the
results over the raw tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_text_to_utc
from reelstats.operators import activity as A
from reelstats.operators import genome as GN
from reelstats.operators import prepare as P
from reelstats.operators import quality as Q
from reelstats.operators import tags as TG
from reelstats.sources.tables import read_table
from reelstats.sources.versions import publish, read_current, table_root


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater: ratings, distinct movies, mean rating, first and last submit time."""
    return A.user_activity(_t(spark, tables_dir, "ratings"))


def ratings_by_submit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating activity and mean per UTC calendar year of submission."""
    return A.ratings_by_submit_year(_t(spark, tables_dir, "ratings"))


def rater_retention_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raters by first rating year, and how many of them rate in each later year."""
    return A.rater_retention(_t(spark, tables_dir, "ratings"))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per rating value."""
    return A.rating_value_histogram(_t(spark, tables_dir, "ratings"))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows, distinct raters and mean per catalogue movie id."""
    return A.movie_rating_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movie_list"))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume and mean per genre over all rated movies."""
    rows = P.drop_placeholder_genres(P.explode_genres(_t(spark, tables_dir, "movie_list")))
    membership = rows.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    return A.membership_stats(_t(spark, tables_dir, "ratings"), membership, ["genre"])


def genre_year_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume and mean per release year and genre over all rated movies."""
    bridge = P.genre_bridge(P.build_bridge_rows(_t(spark, tables_dir, "movie_list")))
    membership = (bridge.where(F.col("genre").isNotNull())
                  .select("movie_id", "genre", "movie_year").distinct())
    return A.membership_stats(_t(spark, tables_dir, "ratings"), membership,
                              ["movie_year", "genre"]).select(
        "movie_year", "genre", "ratings", "movies", "mean_rating")


def genre_mean_by_submit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume and mean per genre and UTC submit year over all rated movies."""
    rows = P.drop_placeholder_genres(P.explode_genres(_t(spark, tables_dir, "movie_list")))
    membership = rows.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    timed = _t(spark, tables_dir, "ratings").withColumn(
        "submit_year", F.year(epoch_text_to_utc("submit_time_epoch")))
    return A.membership_stats(timed, membership, ["genre", "submit_year"],
                              rating_keys=["submit_year"]).select(
        "genre", "submit_year", "ratings", "movies", "mean_rating")


def orphan_ratings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of ids missing from the catalogue, per id."""
    return Q.orphan_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movie_list"))


def duplicate_ratings_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical ratings rows with their size."""
    return Q.duplicate_rows(_t(spark, tables_dir, "ratings"))


def dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ratings rows, stored and read back."""
    return publish(Q.dedup_rows(_t(spark, tables_dir, "ratings")), table_root(spark, tables_dir, "ratings_dedup"))


def dedup_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags rows, stored and read back."""
    return publish(Q.dedup_rows(_t(spark, tables_dir, "tags")), table_root(spark, tables_dir, "tags_dedup"))


def ratings_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing ratings rows with each reason; clean rows are stored apart from them.

    All rows are checked and written once, to the table ``ratings_checked``
    with one partition of clean and one of failing rows. ``clean_ratings``
    reads the clean ones.
    """
    checked = Q.rating_failures(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movie_list"))
    # writing partitions sorts the rows of a task, so tasks should be small
    stored = publish(checked.withColumn("clean", F.size("reasons") == 0).hint("rebalance", "user_id", "movie_id"),
                     table_root(spark, tables_dir, "ratings_checked"), partition_by=["clean"])
    return Q.quarantine_rows(stored.where("NOT clean").drop("clean"))


CHECKED_RATINGS = ("user_id bigint, movie_id bigint, rating decimal(2,1), submit_time_epoch string, "
                   "reasons array<string>, clean boolean")


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that passed every check of the last ``ratings_validation_quarantine``."""
    checked = read_current(spark, table_root(spark, tables_dir, "ratings_checked"), CHECKED_RATINGS)
    return checked.where("clean").drop("clean", "reasons")


def top_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most used normalised user tags, ties kept."""
    return TG.top_user_tags(_t(spark, tables_dir, "tags"), 20)


def user_tag_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tag uses per UTC submit year, ranked within the year."""
    return TG.tag_trend_by_year(_t(spark, tables_dir, "tags"))


def tag_coverage_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: the share of rated movies with a user tag and tags per tagged movie."""
    return TG.tag_coverage_by_year(_t(spark, tables_dir, "movie_list"), _t(spark, tables_dir, "ratings"),
                                   _t(spark, tables_dir, "tags"))


def approx_top_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised tags used on at least 1% of tag rows."""
    return TG.heavy_hitter_tags(_t(spark, tables_dir, "tags"), 0.01)


def user_tag_genome_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: user tags, those matching the vocabulary, and their mean relevance."""
    return TG.tag_genome_match(_t(spark, tables_dir, "tags"), _t(spark, tables_dir, "genome_scores"),
                               _t(spark, tables_dir, "genome_tags"))


def labeled_tag_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genome scores with their tag text."""
    return GN.labeled_tag_scores(_t(spark, tables_dir, "genome_scores"),
                                 _t(spark, tables_dir, "genome_tags"))


def movie_top_genome_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genomed movie, its three most relevant tags, ties kept."""
    return GN.movie_top_tags(labeled_tag_scores(spark, tables_dir), 3)


def genome_tag_relevance_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean genome relevance per vocabulary tag and release year of the genomed movies."""
    return GN.tag_relevance_by_year(_t(spark, tables_dir, "genome_scores"),
                                    _t(spark, tables_dir, "genome_tags"), _t(spark, tables_dir, "movie_list"))


def tag_relevance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary tag: movies scored, mean and max relevance, strong movies."""
    return GN.tag_relevance_stats(_t(spark, tables_dir, "genome_scores"),
                                  _t(spark, tables_dir, "genome_tags"))


def genome_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genomed movie's relevance vector in tag-id order."""
    return GN.genome_vectors(_t(spark, tables_dir, "genome_scores"), _t(spark, tables_dir, "genome_tags"))


def similar_movies_genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar movies per genomed movie by cosine, ties kept."""
    return GN.similar_movies(genome_vectors(spark, tables_dir), 10)


# --- The same results in SQL ------------------------------------------------

_EPOCH_TS = "make_timestamp(CAST(submit_time_epoch AS BIGINT) * 1000000)"
_MEAN = "CAST(sum(rating) AS DOUBLE) / NULLIF(count(rating), 0)"

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, {_MEAN} AS mean_rating,
       min({_EPOCH_TS}) AS first_time, max({_EPOCH_TS}) AS last_time
FROM ratings GROUP BY user_id"""

RATINGS_BY_SUBMIT_YEAR_SQL = f"""
SELECT CAST(year({_EPOCH_TS}) AS INTEGER) AS submit_year, count(*) AS ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, {_MEAN} AS mean_rating
FROM ratings GROUP BY 1"""

RATER_RETENTION_BY_YEAR_SQL = f"""
WITH y AS (SELECT DISTINCT user_id, CAST(year({_EPOCH_TS}) AS INTEGER) AS active_year
           FROM ratings WHERE user_id IS NOT NULL AND submit_time_epoch IS NOT NULL),
f AS (SELECT user_id, min(active_year) AS first_year FROM y GROUP BY user_id),
c AS (SELECT f.first_year, y.active_year, count(*) AS raters
      FROM y JOIN f ON y.user_id = f.user_id GROUP BY 1, 2)
SELECT c.first_year, c.active_year, c.raters, c.raters / CAST(s.raters AS DOUBLE) AS retained_share
FROM c JOIN c s ON s.first_year = c.first_year AND s.active_year = s.first_year"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS count, count(*) / CAST((SELECT count(*) FROM ratings) AS DOUBLE) AS share
FROM ratings GROUP BY rating"""

MOVIE_RATING_STATS_SQL = f"""
SELECT r.movie_id, m.title, count(*) AS ratings, count(DISTINCT r.user_id) AS users,
       CAST(sum(r.rating) AS DOUBLE) / NULLIF(count(r.rating), 0) AS mean_rating
FROM ratings r JOIN movie_list m ON r.movie_id = m.movie_id GROUP BY r.movie_id, m.title"""

_GENRE_ROWS = """
SELECT movie_id, title, genre,
       NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS movie_year
FROM (SELECT movie_id, title,
             CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END AS toks
      FROM movie_list) m, unnest(toks) AS u(genre)
WHERE genre IS DISTINCT FROM '(no genres listed)'"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, count(*) AS ratings, count(DISTINCT r.movie_id) AS movies,
       CAST(sum(r.rating) AS DOUBLE) / NULLIF(count(r.rating), 0) AS mean_rating
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM ({_GENRE_ROWS}) x
                     WHERE genre IS NOT NULL) g ON r.movie_id = g.movie_id
GROUP BY g.genre"""

GENRE_YEAR_RATING_TREND_SQL = f"""
SELECT g.movie_year, g.genre, count(*) AS ratings, count(DISTINCT r.movie_id) AS movies,
       CAST(sum(r.rating) AS DOUBLE) / NULLIF(count(r.rating), 0) AS mean_rating
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre, movie_year FROM ({_GENRE_ROWS}) x
                     WHERE genre IS NOT NULL AND movie_year IS NOT NULL) g ON r.movie_id = g.movie_id
GROUP BY g.movie_year, g.genre"""

GENRE_MEAN_BY_SUBMIT_YEAR_SQL = f"""
SELECT g.genre, CAST(year({_EPOCH_TS}) AS INTEGER) AS submit_year, count(*) AS ratings,
       count(DISTINCT r.movie_id) AS movies,
       CAST(sum(r.rating) AS DOUBLE) / NULLIF(count(r.rating), 0) AS mean_rating
FROM ratings r JOIN (SELECT DISTINCT movie_id, genre FROM ({_GENRE_ROWS}) x
                     WHERE genre IS NOT NULL) g ON r.movie_id = g.movie_id
GROUP BY 1, 2"""

ORPHAN_RATINGS_AUDIT_SQL = """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movie_list) GROUP BY movie_id"""

DUPLICATE_RATINGS_AUDIT_SQL = """
SELECT user_id, movie_id, rating, submit_time_epoch, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1"""

DEDUP_RATINGS_SQL = "SELECT DISTINCT * FROM ratings"
DEDUP_TAGS_SQL = "SELECT DISTINCT * FROM tags"

RATINGS_VALIDATION_QUARANTINE_SQL = """
WITH c AS (
  SELECT r.*, [CASE WHEN rating IS NULL THEN 'null_rating' END,
               CASE WHEN rating IS NOT NULL AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                    THEN 'bad_rating' END,
               CASE WHEN submit_time_epoch IS NULL THEN 'null_time' END,
               CASE WHEN submit_time_epoch IS NOT NULL
                         AND NOT regexp_full_match(submit_time_epoch, '-?[0-9]+') THEN 'bad_time' END,
               CASE WHEN r.movie_id NOT IN (SELECT movie_id FROM movie_list) THEN 'unknown_movie' END
              ] AS reasons
  FROM ratings r)
SELECT user_id, movie_id, rating, submit_time_epoch, reason
FROM c, unnest(reasons) AS u(reason) WHERE reason IS NOT NULL"""

_NORM = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"

TOP_USER_TAGS_SQL = f"""
SELECT * FROM (
  SELECT tag, uses, movies, users, rank() OVER (ORDER BY uses DESC) AS tag_rank
  FROM (SELECT {_NORM.format(c='tag')} AS tag, count(*) AS uses,
               count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users
        FROM tags WHERE tag IS NOT NULL GROUP BY 1) t
  WHERE tag <> '') r
WHERE tag_rank <= 20"""

USER_TAG_TREND_BY_YEAR_SQL = f"""
SELECT submit_year, tag, uses, movies, users,
       rank() OVER (PARTITION BY submit_year ORDER BY uses DESC) AS tag_rank
FROM (SELECT CAST(year({_EPOCH_TS}) AS INTEGER) AS submit_year, {_NORM.format(c='tag')} AS tag,
             count(*) AS uses, count(DISTINCT movie_id) AS movies, count(DISTINCT user_id) AS users
      FROM tags WHERE tag IS NOT NULL GROUP BY 1, 2) t
WHERE tag <> ''"""

TAG_COVERAGE_BY_RELEASE_YEAR_SQL = f"""
WITH y AS (SELECT DISTINCT movie_id, regexp_extract(title, '\\(([0-9]{{4}})\\)', 1) AS movie_year
           FROM movie_list),
r AS (SELECT DISTINCT movie_id FROM ratings),
n AS (SELECT movie_id, {_NORM.format(c='tag')} AS tag FROM tags WHERE tag IS NOT NULL),
t AS (SELECT movie_id, count(DISTINCT tag) AS tags FROM n WHERE tag <> '' GROUP BY movie_id)
SELECT y.movie_year, count(*) AS rated_movies, count(t.tags) AS tagged_movies,
       count(t.tags) / CAST(count(*) AS DOUBLE) AS tagged_share, CAST(avg(t.tags) AS DOUBLE) AS mean_tags
FROM y JOIN r ON y.movie_id = r.movie_id LEFT JOIN t ON y.movie_id = t.movie_id
WHERE y.movie_year <> ''
GROUP BY y.movie_year"""

APPROX_TOP_USER_TAGS_SQL = f"""
WITH t AS (SELECT {_NORM.format(c='tag')} AS tag FROM tags WHERE tag IS NOT NULL),
n AS (SELECT * FROM t WHERE tag <> '')
SELECT tag, count(*) AS uses FROM n GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM n)"""

USER_TAG_GENOME_MATCH_SQL = f"""
WITH v AS (SELECT {_NORM.format(c='tag')} AS norm, min(tag_id) AS tag_id FROM genome_tags GROUP BY 1),
s AS (SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores GROUP BY 1, 2),
t AS (SELECT movie_id, {_NORM.format(c='tag')} AS norm FROM tags WHERE tag IS NOT NULL)
SELECT t.movie_id, count(*) AS tag_rows, count(v.tag_id) AS matched,
       CAST(avg(CASE WHEN v.tag_id IS NOT NULL THEN s.relevance END) AS DOUBLE) AS mean_relevance
FROM t LEFT JOIN v ON t.norm = v.norm
       LEFT JOIN s ON s.movie_id = t.movie_id AND s.tag_id = v.tag_id
GROUP BY t.movie_id"""

LABELED_TAG_SCORES_SQL = """
SELECT s.movie_id, s.tag_id, s.relevance, t.tag
FROM genome_scores s JOIN genome_tags t ON s.tag_id = t.tag_id"""

MOVIE_TOP_GENOME_TAGS_SQL = f"""
SELECT * FROM (
  SELECT movie_id, tag_id, tag, relevance,
         rank() OVER (PARTITION BY movie_id ORDER BY relevance DESC) AS tag_rank
  FROM ({LABELED_TAG_SCORES_SQL}) l) r
WHERE tag_rank <= 3"""

GENOME_TAG_RELEVANCE_BY_RELEASE_YEAR_SQL = """
WITH s AS (SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores GROUP BY 1, 2),
y AS (SELECT DISTINCT movie_id, regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS movie_year FROM movie_list),
g AS (SELECT s.tag_id, y.movie_year, count(DISTINCT s.movie_id) AS movies,
             CAST(sum(s.relevance) AS DOUBLE) / count(s.relevance) AS mean_relevance
      FROM s JOIN y ON s.movie_id = y.movie_id WHERE y.movie_year <> '' GROUP BY 1, 2)
SELECT g.tag_id, t.tag, g.movie_year, g.movies, g.mean_relevance
FROM g JOIN genome_tags t ON g.tag_id = t.tag_id"""

TAG_RELEVANCE_STATS_SQL = """
SELECT t.tag_id, t.tag, count(DISTINCT s.movie_id) AS movies,
       CAST(avg(CAST(s.relevance AS DOUBLE)) AS DOUBLE) AS mean_relevance, max(s.relevance) AS max_relevance,
       count(DISTINCT CASE WHEN s.relevance >= 0.5 THEN s.movie_id END) AS strong_movies
FROM genome_tags t LEFT JOIN genome_scores s ON s.tag_id = t.tag_id
GROUP BY t.tag_id, t.tag"""

GENOME_VECTORS_SQL = """
WITH s AS (SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores GROUP BY 1, 2),
m AS (SELECT DISTINCT movie_id FROM genome_scores)
SELECT m.movie_id,
       list(COALESCE(CAST(s.relevance AS DOUBLE), 0.0) ORDER BY t.tag_id) AS vector
FROM m CROSS JOIN genome_tags t LEFT JOIN s ON s.movie_id = m.movie_id AND s.tag_id = t.tag_id
GROUP BY m.movie_id"""

SIMILAR_MOVIES_GENOME_SQL = f"""
WITH v AS ({GENOME_VECTORS_SQL}),
p AS (SELECT a.movie_id, b.movie_id AS neighbor_id,
             round(list_cosine_similarity(a.vector, b.vector), 12) AS similarity
      FROM v a JOIN v b ON a.movie_id <> b.movie_id
      WHERE list_sum(list_transform(a.vector, lambda x: x * x)) > 0
        AND list_sum(list_transform(b.vector, lambda x: x * x)) > 0)
SELECT * FROM (
  SELECT *, rank() OVER (PARTITION BY movie_id ORDER BY similarity DESC) AS sim_rank FROM p) r
WHERE sim_rank <= 10"""


def approx_similar_movies_genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten nearest genome neighbours per movie (inverted-file search)."""
    return GN.approx_similar_movies(genome_vectors(spark, tables_dir), 10)
