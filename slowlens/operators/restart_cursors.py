"""Saved cursors in force at each poll, and what a restart just before it would cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowlens.operators import cursor_rule as CR
from slowlens.operators.as_of import as_of_join
from slowlens.sources.cursors import located_copies, saved_cursor


def cursors_in_force(polls: DataFrame, state: DataFrame, registry: DataFrame) -> DataFrame:
    """Per poll, the cursor that an exporter starting at ``polled_at`` would load: ``saved_at`` and ``saved_id``.

    ``polls`` has ``endpoint, node, poll_seq, polled_at``. Of each state file, the newest copy up to that time counts,
    even if it is damaged or lacks the shard; of several files with a cursor for the shard, the one saved last. Polls
    without a cursor are left out.
    """
    copies = located_copies(state, registry)
    files = copies.select("endpoint", "state_path").distinct()
    seen = as_of_join(polls.select(*CR.POLL, "polled_at").join(files, "endpoint"), copies, ["state_path"], "polled_at", "saved_at")
    cursor = F.when(F.col("found.endpoint") == F.col("endpoint"), saved_cursor(F.col("found.state"), F.col("node")))
    loaded = seen.select(*CR.POLL, F.struct(F.col("found.saved_at").alias("saved_at"), cursor.alias("saved_id")).alias("_c"))
    best = loaded.where(F.col("_c.saved_id").isNotNull()).groupBy(*CR.POLL).agg(F.max("_c").alias("_c"))
    return best.select(*CR.POLL, "_c.*")


def _exported(rows: Column, max_id: Column, cursor: Column) -> Column:
    return F.when(max_id < cursor, F.size(rows)).otherwise(F.size(F.filter(rows, lambda r: r["id"] > cursor)))


def restart_repeats(snapshots: DataFrame, state: DataFrame, registry: DataFrame) -> DataFrame:
    """For each non-empty poll, the saved cursor in force and what a restart just before it would repeat or skip.

    Without a restart, the cursor is the highest id of the shard's previous non-empty poll (the saved one for the
    first). ``repeated`` are the entries exported only after a restart, ``skipped`` those exported only without one. A poll
    without a saved cursor has ``last_id`` -1.
    """
    ok = snapshots.where("error IS NULL AND id IS NOT NULL")
    stats = ok.groupBy(*CR.POLL).agg(F.max("id").alias("max_id"), F.min("polled_at").alias("polled_at"))
    polls = CR.with_previous_poll(stats).join(cursors_in_force(stats, state, registry), CR.POLL, "left")
    saved = F.coalesce("saved_id", F.lit(-1)).cast("long")
    polls = polls.withColumn("saved_id", saved).withColumn("last_id", F.when(F.col("is_first"), saved).otherwise(F.col("last_id")))
    rows = CR.rows_by_poll(snapshots, ["id"]).join(polls, CR.POLL)
    for name, cursor in (("_going_on", "last_id"), ("_restarted", "saved_id")):
        rows = rows.withColumn(name, _exported(F.col("rows"), F.col("max_id"), F.col(cursor)))
    # Under either cursor the newest entries are exported, so the smaller set lies in the larger one.
    more = (F.col("_restarted") - F.col("_going_on")).cast("long")
    return rows.select(*CR.POLL, "saved_at", F.col("saved_id").alias("last_id"), F.greatest(more, F.lit(0)).cast("long").alias("repeated"),
                       F.greatest(-more, F.lit(0)).cast("long").alias("skipped"))
