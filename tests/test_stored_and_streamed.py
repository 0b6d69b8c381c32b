"""Streams over part files, CSV loads and exact figures, on small made-up tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from conftest import data_dir
from reelstats.functions.time import epoch_is_integer
from reelstats.plans.ingest import column_profile, load_csv_tables
from reelstats.sources.csv import export_csv
from reelstats.sources.schemas import RAW_SCHEMAS
from reelstats.sources.tables import read_table


def test_csv_load_restores_values(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex}")
    for name in RAW_SCHEMAS:
        export_csv(read_table(spark, data_dir("odd"), name), f"{folder}/{name}.csv")
    profile = load_csv_tables(spark, folder).collect()
    assert len(profile) == 21
    for name in RAW_SCHEMAS:
        table = read_table(spark, data_dir("odd"), name)
        for column in table.columns:
            found = next(r for r in profile if (r.table, r.column) == (name, column))
            expected = table.agg(F.count(F.lit(1)), F.count_if(F.col(column).isNull()), F.countDistinct(column)).first()
            assert (found.rows, found.nulls, found.distinct_values) == tuple(expected)


def test_epoch_text_is_digits_to_its_end(spark):
    texts = spark.createDataFrame([("1" * 20,), ("-5",), ("123\n",), ("1.5",), ("",)], "t string")
    assert [r[0] for r in texts.select(epoch_is_integer("t")).collect()] == [True, True, False, False, False]


def test_columns_are_profiled_alone(spark):
    rows = spark.createDataFrame([(1, None), (2, "a"), (2, "bc")], "id long, name string")
    profile = column_profile(rows, "t")
    assert [tuple(r) for r in profile.collect()] == [("t", "id", 3, 0, 2, None), ("t", "name", 3, 1, 2, 3)]
    # several distinct counts at once would repeat each row for every column
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
