"""Catalogue preparation: genre rows, release years and the movie-by-genre bridge.

Each step is a narrow projection, filter or generator over the catalogue, so
the whole chain runs in one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import (NO_GENRES, GENRE_DELIMITER, head_token, release_year,
                                      split_list, strip_characters, tail_after_first)


def explode_genres(movies: DataFrame, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """One row per genre token: ``(movie_id, title, genre)``.

    Tokens are split on every delimiter and kept as they are (untrimmed, case
    kept, empty and repeated tokens each a row); a NULL list gives one row
    with a NULL genre, so a list with k delimiters gives k + 1 rows.
    """
    return movies.select("movie_id", "title",
                         F.explode_outer(split_list("genres", delimiter)).alias("genre"))


def drop_placeholder_genres(genre_rows: DataFrame, placeholder: str = NO_GENRES) -> DataFrame:
    """Remove rows whose genre equals the placeholder exactly; NULL genres stay."""
    return genre_rows.where(~F.col("genre").eqNullSafe(F.lit(placeholder)))


def extract_release_year(genre_rows: DataFrame) -> DataFrame:
    """Add ``movie_year``: the digits of the first '(dddd)' in the title, or NULL."""
    return genre_rows.withColumn("movie_year", release_year("title"))


def missing_year_audit(year_rows: DataFrame) -> DataFrame:
    """The genre rows whose title has no release year."""
    return year_rows.where(F.col("movie_year").isNull())


def genre_bridge(year_rows: DataFrame) -> DataFrame:
    """The final bridge: genre rows that have a release year, repeats kept."""
    return year_rows.where(F.col("movie_year").isNotNull())


def build_bridge_rows(movies: DataFrame, placeholder: str = NO_GENRES,
                      delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """Catalogue -> genre rows with ``movie_year`` (placeholder removed, yearless kept)."""
    return extract_release_year(drop_placeholder_genres(explode_genres(movies, delimiter), placeholder))


def split_head_tail(movies: DataFrame, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """``(movie_id, head, tail)``: the first token of the genre list and the rest.

    ``head`` is the whole list when it has no delimiter, and ``tail`` is NULL
    then; a NULL list gives NULL for both.
    """
    return movies.select("movie_id", head_token("genres", delimiter).alias("head"),
                         tail_after_first("genres", delimiter).alias("tail"))


def strip_title_brackets(movies: DataFrame) -> DataFrame:
    """``(movie_id, stripped)``: the title without braces and parentheses."""
    return movies.select("movie_id", strip_characters("title").alias("stripped"))


def movie_dimension(movies: DataFrame, links: DataFrame, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """One row per catalogue movie with release year, genre list and external ids.

    ``links`` is de-duplicated on ``movie_id`` before the left join, so a
    repeated links row can never multiply catalogue rows.
    """
    ids = links.groupBy("movie_id").agg(F.first("ext_id", ignorenulls=True).alias("ext_id"),
                                        F.first("alt_ext_id", ignorenulls=True).alias("alt_ext_id"))
    return (movies.join(ids, "movie_id", "left")
            .select("movie_id", "title", release_year("title").alias("movie_year"),
                    split_list("genres", delimiter).alias("genre_list"), "ext_id", "alt_ext_id"))
