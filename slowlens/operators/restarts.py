"""What server restarts and late polls cost: entries never emitted, and entries never seen.

Both work on snapshots that also carry the server's own log length and start
time. The poll table is small (one row per poll); entries only meet it in
equi-joins on the poll, so no task holds a shard's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlens.operators.cursor_rule import POLL, SHARD, poll_stats, successful, with_previous_poll

#: Stands for an unknown server start, so that two unknown ones are equal in a join.
_NO_START = -(1 << 63)


def recover_skipped(snapshots: DataFrame) -> DataFrame:
    """Entries that some poll holds but the cursor rule emits in none.

    This happens when a server restarts and its new counter passes the old
    cursor before the next poll. Ids start again with the server, so an entry is
    known by its shard, server start and id. Each comes once, from the earliest
    poll that holds it. Only keys are shuffled to find them; the few that are
    found then fetch their values.
    """
    start = F.coalesce(F.unix_micros("server_started_at"), F.lit(_NO_START))
    rows = successful(snapshots).where("id IS NOT NULL").withColumn("_start", start)
    cursors = with_previous_poll(poll_stats(snapshots)).select(*POLL, "last_id", "is_reset")
    skipped = (
        rows.select(*POLL, "_start", "id")
        .join(cursors, POLL)
        .groupBy(*SHARD, "_start", "id")
        .agg(F.max(F.col("is_reset") | (F.col("id") > F.col("last_id"))).alias("_emitted"), F.min("poll_seq").alias("poll_seq"))
        .where("NOT _emitted")
        .drop("_emitted")
    )
    found = rows.join(skipped, [*POLL, "_start", "id"], "left_semi")
    return found.select(
        *SHARD, "server_started_at", "id", "poll_seq", "polled_at", "start_time", "duration", "command", "client_addr", "client_name"
    ).distinct()


def loss_causes(snapshots: DataFrame) -> DataFrame:
    """Polls that came too late for some entries, and where those were lost.

    ``lost`` counts the ids between the one due and the poll's lowest. The server
    still held ``cut_by_batch`` of them, so a larger batch would have returned
    them; ``dropped_by_server`` had already left its log.
    """
    ok = successful(snapshots).where("id IS NOT NULL")
    polls = ok.groupBy(*POLL).agg(
        F.max("id").alias("max_id"),
        F.min("id").alias("min_id"),
        # A poll holds one reply of the server, so its ids are few.
        F.size(F.collect_set("id")).alias("_returned"),
        F.max("log_length").alias("_held"),
        F.max("server_started_at").alias("_started"),
    )
    before = polls.select(*SHARD, F.col("poll_seq").alias("prev_poll_seq"), F.col("_started").alias("_started_before"))
    judged = with_previous_poll(polls).join(before, [*SHARD, "prev_poll_seq"])
    restarted = ~F.col("_started").eqNullSafe(F.col("_started_before"))
    due = F.when(restarted, F.lit(0)).otherwise(F.col("last_id") + 1)
    still_held = F.greatest(F.coalesce(F.col("_held") - F.col("_returned"), F.lit(0)), F.lit(0))
    judged = judged.withColumn("restarted", restarted).withColumn("lost", F.col("min_id") - due).where("lost > 0")
    cut = F.least("lost", still_held).cast("long")
    return judged.select(*POLL, "restarted", "lost", cut.alias("cut_by_batch"), (F.col("lost") - cut).alias("dropped_by_server"))


# DuckDB statements stating what both return.
_ENTRIES = """
e AS (SELECT DISTINCT * FROM upgrade_snapshots WHERE error IS NULL AND id IS NOT NULL),
p AS (
  SELECT endpoint, node, poll_seq, max(id) AS m, min(id) AS mn, count(*) AS n, max(log_length) AS held,
         max(server_started_at) AS started
  FROM e GROUP BY ALL
)"""

RECOVER_SKIPPED_SQL = f"""
WITH {_ENTRIES},
c AS (SELECT *, coalesce(lag(m) OVER (PARTITION BY endpoint, node ORDER BY poll_seq), -1) AS c FROM p),
j AS (SELECT e.*, c.m < c.c OR e.id > c.c AS emitted FROM e JOIN c USING (endpoint, node, poll_seq))
SELECT endpoint, node, server_started_at, id, poll_seq, polled_at, start_time, duration, command, client_addr, client_name
FROM j
QUALIFY row_number() OVER (PARTITION BY endpoint, node, server_started_at, id ORDER BY poll_seq) = 1
    AND NOT bool_or(emitted) OVER (PARTITION BY endpoint, node, server_started_at, id)
"""

LOSS_CAUSES_SQL = f"""
WITH {_ENTRIES},
b AS (
  SELECT *, lag(m) OVER w AS before, started IS DISTINCT FROM lag(started) OVER w AS restarted
  FROM p WINDOW w AS (PARTITION BY endpoint, node ORDER BY poll_seq)
),
l AS (SELECT *, mn - CASE WHEN restarted THEN 0 ELSE before + 1 END AS lost FROM b WHERE before IS NOT NULL),
s AS (SELECT *, least(lost, greatest(coalesce(held - n, 0), 0)) AS cut FROM l WHERE lost > 0)
SELECT endpoint, node, poll_seq, restarted, lost, cut AS cut_by_batch, lost - cut AS dropped_by_server FROM s
"""
