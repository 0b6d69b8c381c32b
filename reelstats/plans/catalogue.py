"""Catalogue jobs: genre rows, release years, the bridge and catalogue audits.

Each job takes ``(spark, tables_dir)``; the ``*_SQL`` constants restate the
results over the raw tables (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import prepare as P
from reelstats.operators import quality as Q
from reelstats.operators import spelling
from reelstats.sources.tables import read_table
from reelstats.sources.versions import publish, table_root


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_list")


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of each catalogue entry."""
    return P.explode_genres(_movies(spark, tables_dir))


def drop_placeholder_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows without the '(no genres listed)' placeholder."""
    return P.drop_placeholder_genres(P.explode_genres(_movies(spark, tables_dir)))


def extract_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows with the release year taken from the title."""
    return P.build_bridge_rows(_movies(spark, tables_dir))


def missing_year_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre rows whose title has no release year."""
    return P.missing_year_audit(P.build_bridge_rows(_movies(spark, tables_dir)))


def genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie-by-genre bridge, stored for reuse as the table ``movie_genres``."""
    return publish(P.genre_bridge(P.build_bridge_rows(_movies(spark, tables_dir))),
                   table_root(spark, tables_dir, "movie_genres"))


def build_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bridge and the audit of rows dropped for lacking a year.

    They become the tables ``movie_genres``, which is returned, and
    ``missing_year_audit``.
    """
    rows = P.build_bridge_rows(_movies(spark, tables_dir))
    publish(P.missing_year_audit(rows), table_root(spark, tables_dir, "missing_year_audit"))
    return publish(P.genre_bridge(rows), table_root(spark, tables_dir, "movie_genres"))


def split_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre list's first token and the remainder after the first pipe."""
    return P.split_head_tail(_movies(spark, tables_dir))


def strip_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title without brace and parenthesis characters."""
    return P.strip_title_brackets(_movies(spark, tables_dir))


def movie_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie with year, genre list and external ids."""
    return P.movie_dimension(_movies(spark, tables_dir), read_table(spark, tables_dir, "links"))


def catalogue_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows the reports would drop, merge or miscount, with the issue."""
    return Q.catalogue_issues(_movies(spark, tables_dir))


def title_year_duplicates_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that share a release year and a normalised name, for merge review."""
    return Q.title_year_duplicates(_movies(spark, tables_dir))


def near_equal_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of titles at most two typing errors apart, for merge review."""
    return spelling.near_equal_titles(_movies(spark, tables_dir))


# --- The same results in SQL ------------------------------------------------

GENRE_ROWS_SQL = """
SELECT movie_id, title, genre
FROM (SELECT movie_id, title,
             CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END AS toks
      FROM movie_list) m, unnest(toks) AS u(genre)"""

EXPLODE_GENRES_SQL = GENRE_ROWS_SQL

DROP_PLACEHOLDER_GENRES_SQL = f"""
SELECT * FROM ({GENRE_ROWS_SQL}) g WHERE genre IS DISTINCT FROM '(no genres listed)'"""

EXTRACT_RELEASE_YEAR_SQL = f"""
SELECT movie_id, title, genre,
       NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS movie_year
FROM ({DROP_PLACEHOLDER_GENRES_SQL}) d"""

MISSING_YEAR_AUDIT_SQL = f"SELECT * FROM ({EXTRACT_RELEASE_YEAR_SQL}) y WHERE movie_year IS NULL"

GENRE_BRIDGE_SQL = f"SELECT * FROM ({EXTRACT_RELEASE_YEAR_SQL}) y WHERE movie_year IS NOT NULL"

BUILD_GENRE_BRIDGE_SQL = GENRE_BRIDGE_SQL

SPLIT_HEAD_TAIL_SQL = """
SELECT movie_id,
       CASE WHEN strpos(genres, '|') > 0 THEN substr(genres, 1, strpos(genres, '|') - 1)
            ELSE genres END AS head,
       CASE WHEN strpos(genres, '|') > 0 THEN substr(genres, strpos(genres, '|') + 1) END AS tail
FROM movie_list"""

STRIP_CHARACTERS_SQL = """
SELECT movie_id, translate(title, '{}()', '') AS stripped FROM movie_list"""

MOVIE_DIMENSION_SQL = """
SELECT m.movie_id, m.title,
       NULLIF(regexp_extract(m.title, '\\(([0-9]{4})\\)', 1), '') AS movie_year,
       string_split(m.genres, '|') AS genre_list, l.ext_id, l.alt_ext_id
FROM movie_list m LEFT JOIN links l ON m.movie_id = l.movie_id"""

# The title name key: lower-case, year groups dropped, trailing article moved
# to the front, runs of non-letters/digits to one blank, trimmed.
_NAME_KEY = r"""trim(regexp_replace(
    regexp_replace(trim(regexp_replace(lower(title), '\(([0-9]{4})\)', '', 'g')),
                   '^(.*), (the|a|an)$', '\2 \1'),
    '[^\pL\pN]+', ' ', 'g'))"""

TITLE_YEAR_DUPLICATES_AUDIT_SQL = f"""
WITH k AS (SELECT DISTINCT movie_id, title,
                  regexp_extract(title, '\\(([0-9]{{4}})\\)', 1) AS movie_year,
                  {_NAME_KEY} AS name_key
           FROM movie_list),
v AS (SELECT * FROM k WHERE movie_year <> '' AND name_key <> ''),
g AS (SELECT movie_year, name_key, count(DISTINCT movie_id) AS ids FROM v
      GROUP BY 1, 2 HAVING count(DISTINCT movie_id) > 1)
SELECT v.movie_year, v.name_key, v.movie_id, v.title, g.ids
FROM v JOIN g ON v.movie_year = g.movie_year AND v.name_key = g.name_key"""

NEAR_EQUAL_TITLES_SQL = """
WITH t AS (SELECT DISTINCT title FROM movie_list)
SELECT a.title, b.title AS other_title, CAST(levenshtein(a.title, b.title) AS INTEGER) AS edits
FROM t a JOIN t b ON a.title < b.title AND abs(length(a.title) - length(b.title)) <= 2
WHERE levenshtein(a.title, b.title) <= 2"""
