"""Continuous ingestion with Structured Streaming.

Two chained queries, each with its own checkpoint:

1. landing snapshots -> cursor rule -> labels -> archive records, written as
   JSON lines (the archive is written first);
2. the archive's lines, checked as in batch -> log rows -> the log table,
   partitioned by event date.

Because the table query reads the archive, a failed or stopped table query
catches up from the archive when it restarts, and neither query drops a row
for its event time (there is no watermark on this path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowlens.functions.columns import event_date
from slowlens.operators import cursor_rule as CR
from slowlens.operators.normalize import archive_records, label_clusters
from slowlens.schemas import LOG_COLUMNS, SNAPSHOT
from slowlens.sources.archive import append_archive, archive_scan, records_to_log_rows
from slowlens.sources.log_table import prepare_parquet_writes
from slowlens.sources.tables import conform_log, stream_path
from slowlens.streaming.cursor_state import cursor_step, new_entries_of_batch


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing snapshot files as a stream, with the declared schema.

    A micro-batch takes all files that are there, and so puts them in landing
    order. Spark picks files by their modification time; limit them only where
    that time follows the landing order, or polls count as late.
    """
    reader = spark.readStream.schema(SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start_cursor_stream(snapshots, out_path, checkpoint, available_now, interval, write) -> StreamingQuery:
    w = snapshots.writeStream.foreachBatch(cursor_step(out_path, write)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def start_new_entries(
    snapshots: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Write the new entries of a snapshot stream; ``read_batches`` reads them as ``entries``."""

    def write(rows: DataFrame, polls: DataFrame, folder: str) -> None:
        new_entries_of_batch(rows, polls).write.parquet(f"{folder}/entries")

    return _start_cursor_stream(snapshots, out_path, checkpoint, available_now, interval, write)


def start_reset_alerts(
    snapshots: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Write one alert row per counter reset, as soon as its poll lands; read as ``resets``."""

    def write(rows: DataFrame, polls: DataFrame, folder: str) -> None:
        CR.resets_of_polls(polls).write.parquet(f"{folder}/resets")

    return _start_cursor_stream(snapshots, out_path, checkpoint, available_now, interval, write)


def start_archive(
    snapshots: DataFrame,
    registry: DataFrame,
    archive_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Snapshots -> new entries -> labelled archive records as JSON lines.

    The registry is a static table; its per-endpoint labels are joined to
    each micro-batch (broadcast when their measured size allows).
    """

    def write(rows: DataFrame, polls: DataFrame, folder: str) -> None:
        append_archive(archive_records(label_clusters(new_entries_of_batch(rows, polls), registry)), f"{folder}/archive")

    return _start_cursor_stream(snapshots, archive_path, checkpoint, available_now, interval, write)


def archive_files(archive_path: str) -> str:
    """The archive's JSON lines of all completed micro-batches."""
    return f"{archive_path.rstrip('/')}/batch=*/archive"


def _archive_stream(spark: SparkSession, archive_path: str) -> tuple[DataFrame, DataFrame]:
    lines = spark.readStream.text(archive_files(archive_path)).select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    return archive_scan(lines)


def start_table(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Valid archive lines -> nine log columns -> log table partitioned by event date."""
    prepare_parquet_writes(spark)
    records, _ = _archive_stream(spark, archive_path)
    rows = conform_log(records_to_log_rows(records, keep_position=False)).withColumn("event_date", event_date("TimeGenerated"))
    w = (
        rows.select(*LOG_COLUMNS, "event_date")
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(w, available_now, interval).outputMode("append").start(table_path)


def start_quarantine(
    spark: SparkSession,
    archive_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Set damaged archive lines aside with the file they are in."""
    _, damaged = _archive_stream(spark, archive_path)
    w = damaged.select("source_file", "line").writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).outputMode("append").start(quarantine_path)
