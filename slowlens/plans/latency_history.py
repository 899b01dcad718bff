"""Latency history from stored summaries: one mergeable sketch per cluster and hour.

A summary is a KLL sketch of all durations. Its estimates of a percentile are
within 1 % of the rank, also after any number of merges, so the tail latency of any range
of whole hours comes from the small summary table without reading the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import time_bin, us_to_ms_2dp
from slowlens.schemas import LATENCY_SUMMARY
from slowlens.sources.tables import conform_log

HOUR_S = 3600
#: Size parameter of the sketches: rank errors are about 0.2 % (one standard deviation).
SKETCH_K = 1024
WEEK_HOURS = 168
PERCENTS = (95, 99)


def hourly_summaries(log: DataFrame) -> DataFrame:
    """Entries and a sketch of their durations per cluster and UTC hour; entries without a start time are left out."""
    rows = conform_log(log).where(F.unix_micros("TimeGenerated") != 0)
    return rows.groupBy("ClusterName", time_bin("TimeGenerated", HOUR_S).alias("hour")).agg(
        F.count(F.lit(1)).alias("Count"), F.kll_sketch_agg_bigint("Duration_us", F.lit(SKETCH_K)).alias("durations"))


def append_summaries(log: DataFrame, path: str) -> None:
    """Add the summaries of new log rows to the table at ``path``. An hour may have several; readers merge them."""
    hourly_summaries(log).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per cluster and hour."""
    stored = spark.read.schema(LATENCY_SUMMARY).parquet(path)
    return stored.groupBy("ClusterName", "hour").agg(
        F.sum("Count").alias("Count"), F.kll_merge_agg_bigint("durations").alias("durations"))


def _percentiles(sketch: Column, percents: Sequence[int]) -> list[Column]:
    return [us_to_ms_2dp(F.kll_sketch_get_quantile_bigint(sketch, F.lit(p / 100))).alias(f"P{p}Duration_ms") for p in percents]


def latency_between(summaries: DataFrame, start: dt.datetime, end: dt.datetime, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Entries and estimated percentiles per cluster in ``[start, end)``, both full hours."""
    inside = summaries.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    merged = inside.groupBy("ClusterName").agg(F.sum("Count").alias("Count"), F.kll_merge_agg_bigint("durations").alias("_all"))
    return merged.select("ClusterName", "Count", *_percentiles(F.col("_all"), percents))


def rolling_latency(summaries: DataFrame, hours: int = WEEK_HOURS, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """For each cluster and hour with entries, the ``hours`` up to its end: exact count and estimated percentiles.

    Time is cut into blocks of ``hours``. A trailing range is the end of one block and the start of the next, so two
    running merges per block and one more merge per row replace merging every hour of every range.
    """
    number = F.floor(F.unix_micros("hour") / F.lit(HOUR_S * 1_000_000)).cast("long")
    rows = summaries.withColumn("_hour", number).withColumn("_block", F.floor(F.col("_hour") / F.lit(hours)).cast("long"))
    block = Window.partitionBy("ClusterName", "_block")
    merged = F.kll_merge_agg_bigint("durations")
    rows = (rows.withColumn("_until", merged.over(block.orderBy(F.asc("_hour"))))
            .withColumn("_since", merged.over(block.orderBy(F.desc("_hour")))))
    trailing = Window.partitionBy("ClusterName").orderBy("_hour").rangeBetween(1 - hours, 0)
    rows = (rows.withColumn("_first", F.first(F.struct("_block", "_since")).over(trailing))
            .withColumn("Count", F.sum("Count").over(trailing)))
    both = F.when(F.col("_first._block") < F.col("_block"), F.kll_sketch_merge_bigint("_first._since", "_until")).otherwise(F.col("_until"))
    return rows.withColumn("_all", both).select(
        "ClusterName", F.timestamp_micros((F.col("_hour") + 1) * F.lit(HOUR_S * 1_000_000)).alias("range_end"), "Count",
        *_percentiles(F.col("_all"), percents))
