"""Different raters over any span of months, from one small summary per month.

A summary is a HyperLogLog sketch. Sketches merge without counting anyone
twice, so a span is answered from those of its months, never from the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_text_to_utc
from reelstats.sources.tables import store_table

# 2^13 registers: a relative standard error near 1 %, so 5 % is over four of them.
SKETCH_BITS = 13

SUMMARY = "raters binary, month string"


def summarise_months(ratings: DataFrame, path: str) -> None:
    """Store one summary of the raters of each UTC month that occurs in ``ratings``.

    The summaries of these months are replaced, those of all other months stay
    untouched. So hand over whole months: a new one, or one that got late rows.
    """
    month = F.date_format(epoch_text_to_utc("submit_time_epoch"), "yyyy-MM")
    monthly = (ratings.select("user_id", month.alias("month")).where(F.col("month").isNotNull())
               .groupBy("month").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("raters")))
    store_table(monthly.select("raters", "month"), path, ["month"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, ``raters`` by ``month``."""
    return spark.read.schema(SUMMARY).parquet(path)


def raters_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated number of raters for each pair of months with summaries.

    For every first month one window merges the following months one after the
    other, so each span costs a single merge.
    """
    months = summaries.agg(F.array_sort(F.collect_set("month"))).scalar()
    starts = summaries.withColumn("months", months).select(
        F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("first_month"),
        F.col("month").alias("last_month"), "raters")
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return starts.select("first_month", "last_month",
                         F.hll_sketch_estimate(F.hll_union_agg("raters").over(growing)).alias("raters"))
