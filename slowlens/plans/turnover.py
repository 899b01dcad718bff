"""Turnover of commands: how many different full commands a cluster began, stopped or went on using.

Sets of commands are stored as theta sketches, one per cluster and day. Sketches
can be united, intersected and subtracted, so any two periods of whole days are
compared without reading the log again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.functions.columns import event_date
from slowlens.schemas import COMMAND_SETS
from slowlens.sources.tables import conform_log

#: Sketches keep up to 2^14 hashes: exact for fewer commands, else with a standard error below 0.8 % of both periods' commands.
SKETCH_LG = 14


def daily_command_sets(log: DataFrame) -> DataFrame:
    """A sketch of the different full commands per cluster and UTC day."""
    # Sketches ignore empty text, which is a command too.
    marked = F.concat(F.lit("="), F.col("Command"))
    return conform_log(log).groupBy("ClusterName", event_date().alias("event_date")).agg(
        F.theta_sketch_agg(marked, SKETCH_LG).alias("commands"))


def append_command_sets(log: DataFrame, path: str) -> None:
    """Add the sketches of new log rows to the table at ``path``. A day may have several; readers unite them."""
    daily_command_sets(log).write.mode("append").parquet(path)


def read_command_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMAND_SETS).parquet(path)


def command_turnover(sets: DataFrame, first_day: dt.date, change: dt.date, end: dt.date) -> DataFrame:
    """Per cluster, the estimated numbers of commands only in ``[first_day, change)``, only in ``[change, end)`` and in both."""
    def united(condition: Column) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("commands")), SKETCH_LG)

    day = F.col("event_date")
    periods = sets.where((day >= F.lit(first_day)) & (day < F.lit(end))).groupBy("ClusterName").agg(
        united(day < F.lit(change)).alias("_old"), united(day >= F.lit(change)).alias("_new"))
    return periods.select(
        "ClusterName",
        F.theta_sketch_estimate(F.theta_difference("_old", "_new")).alias("vanished"),
        F.theta_sketch_estimate(F.theta_difference("_new", "_old")).alias("appeared"),
        F.theta_sketch_estimate(F.theta_intersection("_old", "_new")).alias("stayed"),
    )


# DuckDB statement counting exactly what the report estimates for the weeks before and after 2026-02-23.
COMMAND_TURNOVER_SQL = """
WITH c AS (
  SELECT coalesce(ClusterName, '') AS ClusterName, Command,
         bool_or(TimeGenerated < TIMESTAMP '2026-02-23') AS old, bool_or(TimeGenerated >= TIMESTAMP '2026-02-23') AS new
  FROM slow_log WHERE TimeGenerated >= TIMESTAMP '2026-02-16' AND TimeGenerated < TIMESTAMP '2026-03-02' GROUP BY ALL)
SELECT ClusterName, count(*) FILTER (NOT new) AS vanished, count(*) FILTER (NOT old) AS appeared, count(*) FILTER (old AND new) AS stayed
FROM c GROUP BY ClusterName
"""
