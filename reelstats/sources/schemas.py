"""Declared schemas of the six raw tables and of the typed tables built from them.

Every field is nullable: the raw files declare no key or NOT NULL constraint,
so no job may assume one. Ratings keep one decimal place (half stars) and
genome relevance five; pass another type to the readers to widen them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_LIST = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("ext_id", T.LongType()),
    T.StructField("alt_ext_id", T.LongType()),
])

GENOME_TAGS = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

GENOME_SCORES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("relevance", T.DecimalType(6, 5)),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DecimalType(2, 1)),
    T.StructField("submit_time_epoch", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("submit_time_epoch", T.StringType()),
])

RAW_SCHEMAS = {
    "movie_list": MOVIE_LIST,
    "links": LINKS,
    "genome_tags": GENOME_TAGS,
    "genome_scores": GENOME_SCORES,
    "ratings": RATINGS,
    "tags": TAGS,
}

# Tables whose typed form gains a submit_time column derived from the epoch.
TIMED_TABLES = ("ratings", "tags")


def with_submit_time_schema(schema: T.StructType) -> T.StructType:
    """The schema of a timed table after its submit time has been filled."""
    return T.StructType(list(schema.fields) + [T.StructField("submit_time", T.TimestampNTZType())])
