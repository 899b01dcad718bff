"""The most frequent full commands of an endless stream of log rows, kept in bounded space.

The summary holds a fixed number of commands with a counter each. A micro-batch is
counted exactly, added to the summary, and the whole is cut back to the highest
counters, less the highest one left out. Each cut takes as much from every counter kept as
from the one left out, so no counter ever lags its command by more than the
rows seen divided by the number of counters, in whatever order rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slowlens.schemas import COMMAND_COUNTS
from slowlens.session import path_exists
from slowlens.streaming.cursor_state import batch_folder, published

#: Counters kept: a count is at most 0.01 % of all rows too low.
COUNTERS = 10_000
MOST_FREQUENT = 20


def cut_back(counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Add up counts by command and keep the highest ``counters``, each less the next one's.

    Counters that reach 0 stay while there is room, so a list can be filled even if all commands are equally frequent.
    """
    summed = counts.groupBy("Command").agg(F.sum("Count").alias("Count"))
    highest = summed.orderBy(F.desc("Count"), "Command").limit(counters + 1)
    # At most counters + 1 rows are left, so one task can hold them.
    ranked = Window.partitionBy(F.lit(0)).orderBy(F.desc("Count"), "Command")
    everything = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_out = F.coalesce(F.nth_value("Count", counters + 1).over(everything), F.lit(0))
    kept = highest.withColumn("_rank", F.row_number().over(ranked)).withColumn("_less", left_out).where(F.col("_rank") <= counters)
    return kept.select("Command", (F.col("Count") - F.col("_less")).alias("Count"))


def start_hot_commands(
    log: DataFrame, out_path: str, checkpoint: str, counters: int = COUNTERS, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Keep the summary of all rows so far; every micro-batch publishes a new one under ``out_path``.

    A batch that Spark repeats after a failure starts from the same summary as before, or is found complete, so each row
    counts once.
    """

    def step(rows: DataFrame, batch_id: int) -> None:
        spark, target = rows.sparkSession, batch_folder(out_path, batch_id)
        if path_exists(spark, target):
            return
        counts = rows.groupBy("Command").agg(F.count(F.lit(1)).alias("Count"))
        if batch_id:
            counts = counts.unionByName(spark.read.schema(COMMAND_COUNTS).parquet(batch_folder(out_path, batch_id - 1)))
        with published(spark, out_path, target) as staged:
            cut_back(counts, counters).write.parquet(staged)

    writer = log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def hot_commands(spark: SparkSession, out_path: str, most: int = MOST_FREQUENT) -> DataFrame:
    """The most frequent commands after the newest complete micro-batch, highest count first."""
    if not path_exists(spark, batch_folder(out_path, 0)):
        return spark.createDataFrame([], COMMAND_COUNTS)
    summaries = spark.read.schema(T.StructType([*COMMAND_COUNTS.fields, T.StructField("batch", T.LongType())])).parquet(out_path)
    newest = summaries.agg(F.max("batch")).first()[0]
    return summaries.where(F.col("batch") == newest).select("Command", "Count").orderBy(F.desc("Count"), "Command").limit(most)
