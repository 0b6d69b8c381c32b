"""Typed reads of the raw tables and typed stores of the results.

Raw tables are read with their declared schema, never inferred. Parquet
files carry their own types and Spark refuses a file whose column types do
not match the declaration. Headed CSV (the catalogue's original export
format) is read as text and cast strictly: a value that does not fit its
declared type aborts the read instead of becoming NULL or being rounded.

Stored tables are folders of Parquet written with ``mode("overwrite")``, so a
rerun, or a rerun after a stop, replaces the table and never appends twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import epoch_text_to_utc
from reelstats.session import work_dir
from reelstats.sources.schemas import RAW_SCHEMAS

# CSV dialect of the raw files and exports: headed, quote doubling, and a
# null marker that never occurs so that "" (empty text) stays distinct from
# an absent field (NULL).
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# Tables without free text: no field holds a line break, so their files can be
# split between tasks.
ONE_LINE_TABLES = {"links", "genome_scores", "ratings"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema or RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def strict_cast(value: Column, dtype: T.DataType, name: str) -> Column:
    """Cast text to ``dtype``; NULL stays NULL and a value that does not fit aborts.

    Decimals must be representable without rounding: the value read at
    full precision has to equal the value at the declared precision.
    """
    if isinstance(dtype, T.StringType):
        return value
    parsed = value.try_cast(dtype)
    ok = parsed.isNotNull()
    if isinstance(dtype, T.DecimalType):
        ok = ok & (value.try_cast(T.DecimalType(38, 18)) == parsed)
    message = F.concat(F.lit(f"value does not fit {dtype.simpleString()} in column {name}: "), value)
    return (F.when(value.isNull(), F.lit(None).cast(dtype))
            .when(ok, parsed)
            .otherwise(F.raise_error(message).cast(dtype)))


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   schema: T.StructType | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV file (or folder) bound to ``schema`` by column position."""
    schema = schema or RAW_SCHEMAS[name]
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    options = options or CSV_READ_OPTIONS | {"multiLine": str(name not in ONE_LINE_TABLES).lower()}
    raw = spark.read.options(**options).schema(as_text).csv(path)
    return raw.select([strict_cast(F.col(f.name), f.dataType, f.name).alias(f.name)
                       for f in schema.fields])


def with_submit_time(df: DataFrame, epoch_col: str = "submit_time_epoch",
                     out_col: str = "submit_time") -> DataFrame:
    """Fill ``submit_time`` (UTC wall clock, TIMESTAMP_NTZ) from the epoch text.

    A NULL epoch gives a NULL time; text that is not an integer aborts.
    """
    return df.withColumn(out_col, epoch_text_to_utc(epoch_col))


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so re-running a slice is safe too.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`store_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder for this run and read back, so that
    whatever is derived from it several times computes it once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty stored table with ``schema`` (replacing any previous one)."""
    store_table(spark.createDataFrame([], schema), path)


def insert_by_position(spark: SparkSession, rows: DataFrame, target_path: str) -> None:
    """Append ``rows`` to the stored table at ``target_path``, binding columns
    by position (like ``INSERT INTO t SELECT ...``) and keeping duplicates."""
    target = spark.read.parquet(target_path).schema
    if len(rows.columns) != len(target.fields):
        raise ValueError(f"insert has {len(rows.columns)} columns, target has {len(target.fields)}")
    bound = rows.select([F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                         for src, field in zip(rows.columns, target.fields)])
    bound.write.mode("append").parquet(target_path)
