"""Headed CSV export that reads back to the same rows.

Fields are quoted only when they hold the delimiter, a quote or a line
break; embedded quotes are doubled; NULL is an empty unquoted field and
empty text is written as ``""``; outer blanks are kept. Spark writes a
folder of part files; reports are small enough to use ``single_file=True``,
large tables should keep their parallel parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.sources.tables import CSV_READ_OPTIONS, read_csv_table

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
}

# Reading an export back uses the raw-file dialect: an unquoted empty field
# is NULL and a quoted empty field ("") is empty text.
CSV_READBACK_OPTIONS = dict(CSV_READ_OPTIONS)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed UTF-8 CSV into the folder ``path`` (replacing it)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` back with ``schema``."""
    return read_csv_table(spark, path, schema=schema, options=CSV_READBACK_OPTIONS)
