"""Load jobs: typed tables from the raw inputs, stored results and exports.

Typed tables and stored results have a fixed place under the shared work root,
given by the table's name and the input folder. A rerun, also after a stop,
publishes a new version there, which replaces the table; nothing is appended
twice. Each job returns the stored table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators import prepare as P
from reelstats.operators import titles as TS
from reelstats.sources.csv import export_csv as write_csv
from reelstats.sources.csv import read_exported_csv
from reelstats.sources.schemas import RAW_SCHEMAS, TIMED_TABLES
from reelstats.sources.tables import (create_empty_table, insert_by_position, read_csv_table, read_stored,
                                      read_table, with_submit_time)
from reelstats.sources.versions import publish, table_root
from reelstats.session import work_dir


def typed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` with its declared types; timed tables gain ``submit_time``."""
    df = read_table(spark, tables_dir, name)
    return with_submit_time(df) if name in TIMED_TABLES else df


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Store the typed form of raw table ``name`` and read it back."""
    return publish(typed_table(spark, tables_dir, name), table_root(spark, tables_dir, name))


def load_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue table."""
    return load_table(spark, tables_dir, "movie_list")


def load_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed external-id table."""
    return load_table(spark, tables_dir, "links")


def load_genome_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tag vocabulary."""
    return load_table(spark, tables_dir, "genome_tags")


def load_genome_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed genome relevance scores."""
    return load_table(spark, tables_dir, "genome_scores")


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings with submit time."""
    return load_table(spark, tables_dir, "ratings")


def load_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user tags with submit time."""
    return load_table(spark, tables_dir, "tags")


def ratings_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with ``submit_time`` filled from the epoch text."""
    return typed_table(spark, tables_dir, "ratings")


def tags_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User tags with ``submit_time`` filled from the epoch text."""
    return typed_table(spark, tables_dir, "tags")


def ingest_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all six typed tables; return ``(table, rows)`` counted from the stored tables."""
    counts = []
    for name in RAW_SCHEMAS:
        stored = load_table(spark, tables_dir, name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    return reduce(DataFrame.unionAll, counts)


def load_csv_tables(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Store the typed tables of a folder of headed CSV files and profile them.

    ``csv_dir`` holds ``<table>.csv``, a file or a folder of part files, for
    each of the six tables. A malformed row or a value that doesn't fit its
    type ends the load. Returns one row per stored column: ``table``,
    ``column``, ``rows``, ``nulls``, ``distinct_values`` and ``characters``
    (text columns only).
    """
    profiles = []
    for name in RAW_SCHEMAS:
        rows = read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
        typed = with_submit_time(rows) if name in TIMED_TABLES else rows
        profiles.append(column_profile(publish(typed, table_root(spark, csv_dir, name)), name))
    return reduce(DataFrame.unionAll, profiles)


def column_profile(rows: DataFrame, name: str) -> DataFrame:
    """Row, null, distinct and character counts of every column of a stored table.

    Each column is read and counted alone: together, a task would hold the
    distinct values of all columns, each with the room of a whole row.
    """
    facts = []
    for field in rows.schema:
        is_text = isinstance(field.dataType, T.StringType)
        size = F.coalesce(F.sum(F.length(field.name)), F.lit(0)) if is_text else F.lit(None).cast("bigint")
        facts.append(rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(field.name).isNull()).alias("nulls"),
                              F.countDistinct(field.name).alias("distinct_values"), size.alias("characters"))
                     .select(F.lit(name).alias("table"), F.lit(field.name).alias("column"), "*"))
    return reduce(DataFrame.unionAll, facts)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in ratings."""
    return read_table(spark, tables_dir, "ratings").agg(F.count(F.lit(1)).alias("count"))


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the per-title statistics as the table ``avg_movie_ratings`` and read it back."""
    stats = TS.title_stats(read_table(spark, tables_dir, "ratings"),
                           read_table(spark, tables_dir, "movie_list"))
    return publish(TS.title_rating_stats(stats), table_root(spark, tables_dir, "avg_movie_ratings"))


INSERT_TARGET = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres_og", T.StringType()),
])


def insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the catalogue projection twice, by position, to an empty target table."""
    path = f"{work_dir(spark, 'insert_select')}/temp_movies"
    create_empty_table(spark, path, INSERT_TARGET)
    batch = read_table(spark, tables_dir, "movie_list").select("movie_id", "title", "genres")
    insert_by_position(spark, batch, path)
    insert_by_position(spark, batch, path)
    return read_stored(spark, path)


BRIDGE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("movie_year", T.StringType()),
])


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the genre bridge as headed CSV and return the file read back."""
    path = f"{work_dir(spark, 'export_csv')}/movie_genres.csv"
    bridge = P.genre_bridge(P.build_bridge_rows(read_table(spark, tables_dir, "movie_list")))
    write_csv(bridge, path)
    return read_exported_csv(spark, path, BRIDGE_SCHEMA)


# --- The same results in SQL ------------------------------------------------

def _with_time_sql(table: str, cols: str) -> str:
    return f"""
SELECT {cols}, submit_time_epoch,
       CAST(make_timestamp(CAST(submit_time_epoch AS BIGINT) * 1000000) AS TIMESTAMP) AS submit_time
FROM {table}"""


RATINGS_WITH_TIME_SQL = _with_time_sql("ratings", "user_id, movie_id, rating")
TAGS_WITH_TIME_SQL = _with_time_sql("tags", "user_id, movie_id, tag")
LOAD_RATINGS_SQL = RATINGS_WITH_TIME_SQL
LOAD_TAGS_SQL = TAGS_WITH_TIME_SQL
LOAD_MOVIES_SQL = "SELECT * FROM movie_list"
LOAD_LINKS_SQL = "SELECT * FROM links"
LOAD_GENOME_TAGS_SQL = "SELECT * FROM genome_tags"
LOAD_GENOME_SCORES_SQL = "SELECT * FROM genome_scores"
ROW_COUNT_SQL = "SELECT count(*) AS count FROM ratings"
INGEST_RAW_FILES_SQL = """
SELECT 'movie_list' AS "table", count(*) AS rows FROM movie_list UNION ALL
SELECT 'links', count(*) FROM links UNION ALL
SELECT 'genome_tags', count(*) FROM genome_tags UNION ALL
SELECT 'genome_scores', count(*) FROM genome_scores UNION ALL
SELECT 'ratings', count(*) FROM ratings UNION ALL
SELECT 'tags', count(*) FROM tags"""
INSERT_SELECT_SQL = """
SELECT movie_id, title, genres AS genres_og FROM movie_list UNION ALL
SELECT movie_id, title, genres AS genres_og FROM movie_list"""
