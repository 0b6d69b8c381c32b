"""Stored tables that a rerun replaces, version by version.

A table is a folder with one sub-folder per version. Writing adds a version;
the newest complete one is the table. So a result read earlier stays valid, and
a stop in the middle of a write leaves the table as it was. Versions are found
by listing the folder, without reading rows. Older versions are never deleted
here; remove them once nothing reads them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import resumed_dir

PREFIX = "version-"
# Spark leaves this file in a folder once all of it is written.
COMPLETE = "_SUCCESS"


def table_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the table ``name`` made from the tables of ``tables_dir`` is stored."""
    return f"{resumed_dir(spark, 'tables', tables_dir.rstrip('/'))}/{name}"


def _versions(spark: SparkSession, root: str, marker: str | None = None) -> list[int]:
    """Numbers of the versions at ``root``, or only of those that hold ``marker``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return [int(name.removeprefix(PREFIX)) for name in names if name.startswith(PREFIX)
            and (marker is None or files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{marker}")))]


def next_version(spark: SparkSession, root: str) -> str:
    """Folder for a new version, after all that were ever begun."""
    return f"{root}/{PREFIX}{max(_versions(spark, root), default=0) + 1:06d}"


def newest_version(spark: SparkSession, root: str, marker: str = COMPLETE) -> str | None:
    """Folder of the newest complete version, or None if there is none."""
    found = _versions(spark, root, marker)
    return f"{root}/{PREFIX}{max(found):06d}" if found else None


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the newest version of the table at ``root`` and read it back."""
    path = next_version(df.sparkSession, root)
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest complete version of the table at ``root``.

    A partitioned table should come with its ``schema``, since the folders don't
    tell the type of the partition columns.
    """
    path = newest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of a table at {root}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
