"""Alerts for shards that no longer answer, over a stream of landing snapshots.

The clock of the stream is the latest ``polled_at`` seen, so a replayed landing
gives the same alerts as a live one. An answer that lands late may show that a shard was not
silent after all; its alert is then withdrawn. Answers, clock and alerts of a
micro-batch are saved in one folder, as the cursor streams do, so a restart
neither repeats nor misses an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowlens.operators import cursor_rule as CR
from slowlens.operators.normalize import join_dimension
from slowlens.schemas import CURSOR, SILENCE
from slowlens.session import cut_lineage, path_exists
from slowlens.sources.registry import DEFAULT_POLL_INTERVAL_S, poll_intervals
from slowlens.streaming.cursor_state import batch_folder, in_landing_order, published

#: Poll intervals without an answer after which a shard counts as silent.
MISSED_POLLS = 3


def silence_changes(
    snapshots: DataFrame, intervals: DataFrame, saved: DataFrame | None = None, clock: int | None = None, missed: int = MISSED_POLLS
) -> tuple[DataFrame, DataFrame, int | None]:
    """Alerts raised and withdrawn by newly landed rows, the last answers after them, and the clock in microseconds.

    ``saved`` and ``clock`` are those of the rows before. A last answer is a cursor whose ``last_id`` is its time.
    """
    latest = snapshots.agg(F.max(F.unix_micros("polled_at"))).first()[0]
    now = max((t for t in (latest, clock) if t is not None), default=None)
    polls = snapshots.where("error IS NULL").groupBy(*CR.POLL).agg(
        F.unix_micros(F.min("polled_at")).alias("max_id"), F.min("landed_at").alias("_landed"))
    answers = cut_lineage(CR.with_previous_poll(in_landing_order(polls), saved), "answers")
    last = cut_lineage(CR.cursors_of_polls(answers, saved), "last-answers")

    # Each answer but a shard's last was followed by another; the last ones are held against the clock.
    followed = answers.where("last_id >= 0").select(*CR.SHARD, F.col("last_id").alias("_at"), F.col("max_id").alias("_next"),
                                                    F.col("is_first").alias("_saved"))
    fresh = answers.select(*CR.SHARD).distinct().withColumn("_fresh", F.lit(True))
    waiting = last.join(fresh, CR.SHARD, "left").select(*CR.SHARD, F.col("last_id").alias("_at"), F.lit(now).cast("long").alias("_next"),
                                                        F.col("_fresh").isNull().alias("_saved"))
    spans = join_dimension(followed.unionByName(waiting), intervals, "endpoint")
    limit = F.coalesce("poll_interval_s", F.lit(DEFAULT_POLL_INTERVAL_S)).cast("long") * missed * 1_000_000
    silent = F.col("_next") - F.col("_at") > limit
    known = F.col("_saved") & F.coalesce(F.lit(clock).cast("long") - F.col("_at") > limit, F.lit(False))
    changes = spans.where(silent != known).select(
        *CR.SHARD, F.timestamp_micros("_at").alias("last_answer_at"), F.timestamp_micros(F.col("_at") + limit).alias("alert_at"),
        silent.alias("raised"))
    return changes, last, now


def start_silence_alerts(
    snapshots: DataFrame,
    registry: DataFrame,
    out_path: str,
    checkpoint: str,
    missed: int = MISSED_POLLS,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Raise one alert when a shard has not answered for ``missed`` of its cluster's poll intervals."""
    intervals = poll_intervals(registry)

    def step(rows: DataFrame, batch_id: int) -> None:
        spark, target = rows.sparkSession, batch_folder(out_path, batch_id)
        if path_exists(spark, target):
            return
        saved = clock = None
        if batch_id:
            before = batch_folder(out_path, batch_id - 1)
            saved = spark.read.schema(CURSOR).parquet(f"{before}/cursors")
            clock = spark.read.schema("clock long").parquet(f"{before}/clock").first()[0]
        changes, last, now = silence_changes(rows, intervals, saved, clock, missed)
        with published(spark, out_path, target) as staged:
            changes.write.parquet(f"{staged}/alerts")
            last.coalesce(1).write.parquet(f"{staged}/cursors")
            spark.range(1).select(F.lit(now).cast("long").alias("clock")).coalesce(1).write.parquet(f"{staged}/clock")

    writer = snapshots.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def standing_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts raised so far and not withdrawn."""
    if not path_exists(spark, batch_folder(out_path, 0)):
        return spark.createDataFrame([], SILENCE).drop("raised")
    changes = spark.read.schema(SILENCE).parquet(f"{out_path.rstrip('/')}/batch=*/alerts")
    keys = [c for c in changes.columns if c != "raised"]
    return changes.groupBy(*keys).agg(F.sum(F.when(F.col("raised"), 1).otherwise(-1)).alias("_n")).where("_n > 0").select(*keys)
