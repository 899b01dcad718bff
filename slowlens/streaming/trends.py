"""Live per-cluster trends over a stream of log rows.

Counts and mean durations per cluster in epoch-aligned event-time windows,
kept as streaming aggregation state. Rows may arrive days after their event
time and none may be dropped, so there is no watermark: the state holds one
small row per (cluster, window), which grows with the fleet and the time
span, not with the number of entries. Each micro-batch's updated windows are
appended with their batch id; a reader takes the newest value per window, so
a batch replayed after a failure writes identical rows and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowlens.functions.columns import mean_us_to_ms_2dp, time_bin
from slowlens.schemas import LOG
from slowlens.sources.tables import conform_log, stream_path

LIVE_GRAIN_S = 5 * 60
TREND_KEYS = ["ClusterName", "TimeGenerated"]


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log rows arriving as Parquet files, with the declared schema."""
    reader = spark.readStream.schema(LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_log(reader.parquet(stream_path(path)))


def live_counts(log: DataFrame, grain_s: int = LIVE_GRAIN_S) -> DataFrame:
    return log.groupBy("ClusterName", time_bin("TimeGenerated", grain_s).alias("TimeGenerated")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def live_mean_durations(log: DataFrame, grain_s: int = LIVE_GRAIN_S) -> DataFrame:
    agg = log.groupBy("ClusterName", time_bin("TimeGenerated", grain_s).alias("TimeGenerated")).agg(
        F.sum(F.col("Duration_us").cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("ClusterName", "TimeGenerated", mean_us_to_ms_2dp("_s", "_n").alias("AvgDuration_ms"))


def start_trend(
    trend: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Append each micro-batch's updated windows, tagged with the batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    w = trend.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_trend(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The newest value of every window written by ``start_trend``."""
    updates = spark.read.schema(f"{schema}, batch_id bigint").parquet(out_path)
    newest = Window.partitionBy(*TREND_KEYS).orderBy(F.desc("batch_id"))
    return (
        updates.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
    )
