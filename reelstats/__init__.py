"""Ratings and catalogue analytics on Spark.

The package turns raw movie-rating tables (a catalogue, external ids, a tag
genome, star ratings and free-text user tags) into typed tables, per-title
statistics, a popularity cohort and the cohort's genre and per-year reports.

Layout:

* ``sources``   - declared schemas, typed reads, stored tables, CSV export.
* ``functions`` - column expressions (epoch time, title year, text clean-up,
  exact means and two-place rounding).
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs of ``(spark, tables_dir)`` that read the tables and
  compose the operators into a named result.
* ``streaming`` - Structured Streaming versions of the ingest and rollups.
"""

from reelstats.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
