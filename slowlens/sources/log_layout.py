"""A layout of the log table in which a report on one cluster and a few hours reads few files.

Within each day, rows lie along a Z-order curve over cluster and hour of day, so a
file covers a few clusters for a few hours: searching one cluster's history and one hour of the whole
fleet both skip most files. An index names the files of every cluster and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.functions.columns import event_date, time_bin
from slowlens.schemas import FILE_INDEX, LOG_COLUMNS, LOG_PARTITIONED
from slowlens.sources.log_table import prepare_parquet_writes

HOUR_S = 3600
#: Bits of each coordinate of the curve: 32 groups of clusters, and 24 hours.
CURVE_BITS = 5


def _curve_position() -> Column:
    """Hour of day and group of clusters with their bits interleaved."""
    group = F.pmod(F.xxhash64(F.coalesce("ClusterName", F.lit(""))), F.lit(1 << CURVE_BITS)).cast("int")
    position = F.lit(0)
    for bit in range(CURVE_BITS):
        for place, value in ((2 * bit, F.hour("TimeGenerated")), (2 * bit + 1, group)):
            position = position + F.shiftleft(F.shiftright(value, bit).bitwiseAND(F.lit(1)), place)
    return position


def write_clustered(log: DataFrame, path: str, files: int | None = None) -> None:
    """Write log rows, unchanged, to a new table partitioned by event date and ordered along the curve.

    ``files`` is their approximate number over all days; by default the session's number of shuffle partitions. Ranges
    end anywhere, also inside one cluster's hour, so a busy cluster is spread over as many files as it needs.
    """
    spark = log.sparkSession
    prepare_parquet_writes(spark)
    order = ["event_date", "_position", "ClusterName", "TimeGenerated", "Node", "SlowlogId"]
    rows = log.select(*LOG_COLUMNS).withColumn("event_date", event_date()).withColumn("_position", _curve_position())
    rows = rows.repartitionByRange(files or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    rows.sortWithinPartitions(*order).drop("_position").write.partitionBy("event_date").parquet(path)


def index_files(spark: SparkSession, path: str, index: str) -> None:
    """Write, for every cluster and hour of the table at ``path``, the files that hold its rows."""
    rows = spark.read.schema(LOG_PARTITIONED).parquet(path)
    keys = ["event_date", F.coalesce("ClusterName", F.lit("")).alias("ClusterName"), time_bin("TimeGenerated", HOUR_S).alias("hour")]
    files = rows.groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("entries"))
    files.repartitionByRange("ClusterName", "hour").sortWithinPartitions("ClusterName", "hour").write.parquet(index)


def read_file_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(FILE_INDEX).parquet(index)


def opened_share(index: DataFrame) -> DataFrame:
    """Per day: files, and the mean and largest share of them that a query for one cluster and hour opens."""
    files = index.groupBy("event_date").agg(F.count_distinct("file").alias("files"))
    opened = index.groupBy("event_date", "ClusterName", "hour").agg(F.count(F.lit(1)).alias("_n")).groupBy("event_date").agg(
        F.avg("_n").alias("_mean"), F.max("_n").alias("_most"))
    return files.join(opened, "event_date").select(
        "event_date", "files", (F.col("_mean") / F.col("files")).alias("mean_share"), (F.col("_most") / F.col("files")).alias("largest_share"))


def read_cluster_hours(spark: SparkSession, path: str, index: DataFrame, cluster: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One cluster's rows in ``[start, end)``, opening only the files that the index names."""
    since = time_bin(F.lit(start), HOUR_S)
    named = index.where((F.col("ClusterName") == cluster) & (F.col("hour") >= since) & (F.col("hour") < F.lit(end)))
    # At most the files of the hours asked for.
    files = [r[0] for r in named.select("file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], LOG_PARTITIONED).select(*LOG_COLUMNS)
    rows = spark.read.schema(LOG_PARTITIONED).option("basePath", path).parquet(*files)
    inside = (F.coalesce("ClusterName", F.lit("")) == cluster) & (F.col("TimeGenerated") >= F.lit(start)) & (F.col("TimeGenerated") < F.lit(end))
    return rows.where(inside).select(*LOG_COLUMNS)
