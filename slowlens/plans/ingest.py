"""Batch ingestion for the whole fleet: landed snapshots to archive, log table and cursors.

One run reads every landed snapshot, applies the cursor rule per shard
(resuming from the exporter pods' saved cursors), labels entries with their
cluster, and then:

1. appends archive records as JSON lines,
2. writes the advanced cursor table and the counter-reset report,
3. appends the log rows to the table partitioned by event date.

The new entries are materialised once in the shared checkpoint folder
(``cut_lineage``) so the three sinks do not each recompute the deduplication,
and a lost executor does not re-read the landing files. A failure of the table
write is reported and leaves the archive and cursors written; the table can
then be caught up from the archive (``archive_backfill``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlens.functions.columns import decode_command, mean_us_to_ms_2dp, us_to_ms_2dp, verb
from slowlens.functions.percentiles import group_stats
from slowlens.operators import cursor_rule as CR
from slowlens.operators.normalize import archive_records, label_clusters, log_rows_from_entries
from slowlens.schemas import ENTRY_COLUMNS
from slowlens.session import cut_lineage, path_exists
from slowlens.sources.archive import append_archive
from slowlens.sources.cursors import read_cursor_table, write_cursor_table
from slowlens.sources.log_table import append_log, prepare_parquet_writes


@dataclass
class IngestOutputs:
    """Where one batch run wrote, and what."""

    archive_path: str
    table_path: str
    cursor_path: str
    resets_path: str
    entries: DataFrame
    table_error: str | None = None

    def checked(self) -> IngestOutputs:
        """These outputs, or an error if the log table was not written; archive and cursors stay."""
        if self.table_error is not None:
            raise RuntimeError(f"the log table was not written, catch it up from {self.archive_path}: {self.table_error}")
        return self


def ingest_batch(
    snapshots: DataFrame,
    registry: DataFrame,
    seeds: DataFrame | None,
    archive_path: str,
    table_path: str,
    cursor_path: str,
    resets_path: str,
) -> IngestOutputs:
    """Run one batch ingestion; returns the paths and the labelled new entries."""
    prepare_parquet_writes(snapshots.sparkSession)
    # The annotated poll table is small (one row per poll) and feeds all three
    # outputs, so it is computed once and materialised.
    polls = cut_lineage(CR.with_previous_poll(CR.poll_stats(snapshots), seeds))
    new = CR.entries_of_polls(snapshots, polls, only_new=True).select(*ENTRY_COLUMNS)
    labelled = cut_lineage(label_clusters(new, registry))

    append_archive(archive_records(labelled), archive_path)

    write_cursor_table(CR.cursors_of_polls(polls, seeds), cursor_path)
    CR.resets_of_polls(polls).write.mode("append").parquet(resets_path)

    table_error = None
    try:
        append_log(log_rows_from_entries(labelled), table_path)
    except Exception as exc:  # the table catches up from the archive later
        table_error = f"{type(exc).__name__}: {exc}"
    return IngestOutputs(archive_path, table_path, cursor_path, resets_path, labelled, table_error)


def ingest_new(snapshots: DataFrame, registry: DataFrame, root: str) -> IngestOutputs:
    """Ingest what landed since the last run on ``root``, which holds the cursors, archive and log table.

    Polls that an earlier run took are dropped before any row is shuffled, so
    a run costs what is new. A repeated run adds nothing.
    """
    spark, cursor_path = snapshots.sparkSession, f"{root.rstrip('/')}/cursors"
    saved = cut_lineage(read_cursor_table(spark, cursor_path), "cursors") if path_exists(spark, cursor_path) else None
    if saved is not None:
        taken = saved.select(*CR.SHARD, F.col("last_poll_seq").alias("_taken"))
        snapshots = snapshots.join(taken, CR.SHARD, "left").where("_taken IS NULL OR poll_seq > _taken").drop("_taken")
    paths = [f"{root.rstrip('/')}/{name}" for name in ("archive", "table", "cursors", "resets")]
    return ingest_batch(snapshots, registry, saved, *paths)


def snapshot_top_commands(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent verbs among new entries, straight from the landed snapshots.

    No time filter; a missing duration counts as 0 and the command is decoded
    as UTF-8 before the verb is taken.
    """
    new = CR.new_entries(snapshots, payload=["command", "duration"])
    rows = new.select(
        verb(decode_command("command")).alias("Cmd"),
        F.coalesce(F.col("duration"), F.lit(0)).cast("long").alias("Duration_us"),
    )
    stats = group_stats(rows, ["Cmd"], "Duration_us", [95])
    return (
        stats.select(
            "Cmd",
            F.col("n").cast("long").alias("Count"),
            mean_us_to_ms_2dp("sum_value", "n").alias("AvgDuration_ms"),
            us_to_ms_2dp("p95").alias("P95Duration_ms"),
            us_to_ms_2dp("max_value").alias("MaxDuration_ms"),
        )
        .orderBy(F.desc("Count"), F.asc("Cmd"))
        .limit(k)
    )
