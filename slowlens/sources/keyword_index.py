"""A stored index of the words in logged commands, so that a keyword search needn't scan the whole log.

A keyword without a space lies in a command exactly if one of the command's
words contains it. The index therefore names every cluster and day in which a search can
find something, and only their part of the log table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.functions.columns import event_date
from slowlens.operators.filters import command_contains
from slowlens.schemas import KEYWORD_INDEX
from slowlens.sources.log_table import rows_on_dates
from slowlens.sources.tables import conform_log

PLACE = ["ClusterName", "event_date"]


def keyword_index(log: DataFrame) -> DataFrame:
    """Per lower-case word, cluster and UTC day, the number of entries that have the word."""
    words = F.array_distinct(F.filter(F.split(F.lower("Command"), " ", -1), lambda w: w != ""))
    rows = conform_log(log).select(F.explode(words).alias("word"), "ClusterName", event_date().alias("event_date"))
    return rows.groupBy("word", *PLACE).agg(F.count(F.lit(1)).alias("entries"))


def append_index(log: DataFrame, path: str) -> None:
    """Index new log rows. Words are stored in order, so that files without a word are skipped by their statistics."""
    keyword_index(log).repartitionByRange("word").sortWithinPartitions("word").write.mode("append").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per word, cluster and day, however many runs indexed them."""
    stored = spark.read.schema(KEYWORD_INDEX).parquet(path)
    return stored.groupBy("word", *PLACE).agg(F.sum("entries").alias("entries"))


def places_with(index: DataFrame, keyword: str) -> DataFrame:
    """Clusters and days whose commands may contain a keyword: surely so if it has no space, else where its parts all occur."""
    places = None
    for part in filter(None, keyword.split(" ")):
        found = index.where(F.col("word").contains(part.lower())).select(*PLACE).distinct()
        places = found if places is None else places.join(found, PLACE, "left_semi")
    return index.select(*PLACE).distinct() if places is None else places


def search_log(table: DataFrame, index: DataFrame, keyword: str) -> DataFrame:
    """Rows of a log table (with ``event_date``) whose command contains ``keyword``, ignoring case.

    The same rows as a full scan gives; only days that the index names are opened. A keyword of nothing but
    spaces has no words, and the whole table is read for it.
    """
    if not keyword.strip(" "):
        return command_contains(table, keyword)
    places = places_with(index, keyword)
    days = [r[0] for r in places.select("event_date").distinct().collect()]
    named = F.coalesce("ClusterName", F.lit(""))
    rows = command_contains(rows_on_dates(table, days), keyword)
    return rows.join(places.withColumnRenamed("ClusterName", "_cluster").withColumnRenamed("event_date", "_day"),
                     (named == F.col("_cluster")) & (F.col("event_date") == F.col("_day")), "left_semi")


# DuckDB statement stating what the index of the whole log table holds.
KEYWORD_INDEX_SQL = """
WITH w AS (
  SELECT list_distinct(list_filter(string_split(lower(Command), ' '), lambda x: x <> '')) AS words,
         coalesce(ClusterName, '') AS ClusterName, CAST(TimeGenerated AS DATE) AS event_date
  FROM slow_log)
SELECT word, ClusterName, event_date, count(*) AS entries
FROM (SELECT unnest(words) AS word, ClusterName, event_date FROM w) GROUP BY ALL
"""
