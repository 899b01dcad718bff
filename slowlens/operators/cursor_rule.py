"""The cursor rule: which entries of overlapping poll snapshots are new.

A poll of a shard returns the shard's newest entries, so successive polls
overlap. Per shard (endpoint, node), take the non-empty polls in ``poll_seq``
order; ``m`` is a poll's highest id and ``c`` the ``m`` of the shard's previous
non-empty poll (or the saved cursor, or -1, for the first). A row is new when
``m < c`` (the counter was reset, so the whole poll is new) or ``id > c``.
Because the cursor after any non-empty poll equals that poll's ``m``, no
recursion is needed: ``c`` is a ``lag`` over the shard's polls.

Plan shape, chosen for a fleet where one shard may hold a third of all rows:

* Poll statistics (``max``/``min`` id) are partial aggregates over the raw
  rows, so copies and hot shards are reduced before any shuffle.
* The ``lag`` runs on the small poll table, in two levels: within blocks of
  ``polls_per_block`` consecutive poll numbers, then across the last poll of
  each block. No single task ever holds a whole shard's history.
* Entries meet their poll's ``(m, c)`` in one equi-join on
  ``(endpoint, node, poll_seq)``; a poll is bounded in size, so that shuffle
  has no hot key. Adaptive execution may turn it into a broadcast join when
  the poll table turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.schemas import ENTRY_COLUMNS

SHARD = ["endpoint", "node"]
POLL = ["endpoint", "node", "poll_seq"]
POLLS_PER_BLOCK = 1024


def distinct_rows(snapshots: DataFrame) -> DataFrame:
    """One copy of each landed row: files landed twice collapse.

    A full-row ``distinct`` is a hash aggregate with map-side partial
    aggregation, so even a file landed many times costs one row per map task
    in the shuffle.
    """
    return snapshots.distinct()


def successful(rows: DataFrame) -> DataFrame:
    """Rows of polls that did not fail (a failed poll's row carries no entry)."""
    return rows.where(F.col("error").isNull())


def entries(snapshots: DataFrame) -> DataFrame:
    """Distinct entries of successful polls, with the raw entry columns."""
    return successful(distinct_rows(snapshots)).where(F.col("id").isNotNull()).select(*ENTRY_COLUMNS)


def poll_stats(snapshots: DataFrame) -> DataFrame:
    """One row per non-empty, non-failed poll: ``max_id`` and ``min_id``.

    Copies do not change a maximum or minimum, so this reads the raw rows
    directly, with partial aggregation before the shuffle.
    """
    ok = snapshots.where(F.col("error").isNull() & F.col("id").isNotNull())
    return ok.groupBy(*POLL).agg(F.max("id").alias("max_id"), F.min("id").alias("min_id"))


def with_previous_poll(
    polls: DataFrame,
    seeds: DataFrame | None = None,
    polls_per_block: int = POLLS_PER_BLOCK,
) -> DataFrame:
    """Add each poll's cursor ``last_id`` (``c``) and ``prev_poll_seq``.

    ``polls`` has ``endpoint, node, poll_seq, max_id`` (and may carry more).
    ``seeds`` optionally gives saved cursors ``endpoint, node, last_id,
    last_poll_seq``: a shard's first poll then starts from the saved
    ``last_id`` instead of -1, and polls at or before ``last_poll_seq`` were
    already consumed and are dropped. ``prev_poll_seq`` is null for a shard's
    first poll, ``is_first`` marks it, and ``is_reset`` marks ``m < c``.
    """
    p = polls
    if seeds is not None:
        s = seeds.select(
            *SHARD,
            F.col("last_id").alias("_seed_id"),
            F.coalesce(F.col("last_poll_seq"), F.lit(-1)).alias("_seed_seq"),
        )
        p = p.join(s, SHARD, "left").where(F.col("_seed_seq").isNull() | (F.col("poll_seq") > F.col("_seed_seq")))
    else:
        p = p.withColumn("_seed_id", F.lit(None).cast("long"))

    block = F.floor(F.col("poll_seq") / F.lit(polls_per_block)).cast("long")
    p = p.withColumn("_block", block)
    in_block = Window.partitionBy(*SHARD, "_block").orderBy("poll_seq")
    p = p.withColumn("_prev_max", F.lag("max_id").over(in_block)).withColumn(
        "_prev_seq", F.lag("poll_seq").over(in_block)
    )
    # Last poll of every block, carried into the next non-empty block.
    blocks = p.groupBy(*SHARD, "_block").agg(
        F.max_by("max_id", "poll_seq").alias("_block_max"), F.max("poll_seq").alias("_block_seq")
    )
    across = Window.partitionBy(*SHARD).orderBy("_block")
    carry = blocks.select(
        *SHARD,
        "_block",
        F.lag("_block_max").over(across).alias("_carry_max"),
        F.lag("_block_seq").over(across).alias("_carry_seq"),
    )
    p = p.join(carry, [*SHARD, "_block"], "left")
    prev_seq = F.coalesce(F.col("_prev_seq"), F.col("_carry_seq"))
    last_id = F.coalesce(F.col("_prev_max"), F.col("_carry_max"), F.col("_seed_id"), F.lit(-1)).cast("long")
    out = p.withColumn("prev_poll_seq", prev_seq).withColumn("last_id", last_id)
    out = out.withColumn("is_first", F.col("prev_poll_seq").isNull()).withColumn(
        "is_reset", F.col("max_id") < F.col("last_id")
    )
    return out.drop("_block", "_prev_max", "_prev_seq", "_carry_max", "_carry_seq", "_seed_id", "_seed_seq")


PAYLOAD = [c for c in ENTRY_COLUMNS if c not in POLL]


def rows_by_poll(snapshots: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """``endpoint, node, poll_seq, rows``: each successful poll's distinct entries.

    ``collect_set`` is a partial aggregate, so copies collapse in the map
    tasks, and the single shuffle lands the rows already partitioned by poll
    for the join with the cursor table. A poll holds at most one reply of the
    server's slow log, so every set is small. ``payload`` picks the entry
    columns to carry (``id`` always comes along; ids are distinct within a
    poll, so a narrower payload dedupes the same way).
    """
    cols = PAYLOAD if payload is None else ["id", *[c for c in payload if c != "id"]]
    ok = snapshots.where(F.col("error").isNull() & F.col("id").isNotNull())
    return ok.groupBy(*POLL).agg(F.collect_set(F.struct(*cols)).alias("rows"))


def entries_of_polls(
    snapshots: DataFrame,
    polls: DataFrame,
    only_new: bool = False,
    payload: list[str] | None = None,
) -> DataFrame:
    """Explode each poll's distinct entries next to its row of ``polls``.

    ``polls`` is the output of ``with_previous_poll``. With ``only_new``,
    entries the cursor rule drops are removed before the explode.
    """
    cols = PAYLOAD if payload is None else ["id", *[c for c in payload if c != "id"]]
    joined = rows_by_poll(snapshots, cols).join(polls, POLL, "inner")
    rows = F.col("rows")
    if only_new:
        rows = F.filter(rows, lambda r: F.col("is_reset") | (r["id"] > F.col("last_id")))
    exploded = joined.select("*", F.explode(rows).alias("_r")).drop("rows")
    extra = [c for c in polls.columns if c not in POLL]
    return exploded.select(*POLL, *[F.col(f"_r.{c}").alias(c) for c in cols], *extra)


def annotated_entries(
    snapshots: DataFrame,
    seeds: DataFrame | None = None,
    polls_per_block: int = POLLS_PER_BLOCK,
    only_new: bool = False,
    payload: list[str] | None = None,
) -> DataFrame:
    """Distinct entries with their poll's ``max_id``, ``min_id``, ``last_id``,
    ``prev_poll_seq``, ``is_first`` and ``is_reset``.

    With ``payload``, only the poll key, ``id`` and those entry columns travel.
    """
    polls = with_previous_poll(poll_stats(snapshots), seeds, polls_per_block)
    annotated = entries_of_polls(snapshots, polls, only_new, payload)
    lead = ENTRY_COLUMNS if payload is None else [*POLL, "id", *[c for c in payload if c != "id"]]
    return annotated.select(*lead, *[c for c in polls.columns if c not in POLL])


def new_entries(
    snapshots: DataFrame,
    seeds: DataFrame | None = None,
    polls_per_block: int = POLLS_PER_BLOCK,
    payload: list[str] | None = None,
) -> DataFrame:
    """Each entry once (or again after a counter reset).

    Raw columns unchanged; with ``payload``, only the poll key, ``id`` and
    those columns.
    """
    polls = with_previous_poll(poll_stats(snapshots), seeds, polls_per_block)
    out = entries_of_polls(snapshots, polls, only_new=True, payload=payload)
    if payload is None:
        return out.select(*ENTRY_COLUMNS)
    return out.select(*POLL, "id", *[c for c in payload if c != "id"])


def resets_of_polls(polls: DataFrame) -> DataFrame:
    """Counter-reset rows of an annotated poll table."""
    return polls.where(F.col("is_reset")).select(*POLL, "max_id", "last_id")


def counter_resets(snapshots: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Polls whose highest id fell below the shard's cursor (the counter was reset)."""
    return resets_of_polls(with_previous_poll(poll_stats(snapshots), seeds))


def capture_loss(snapshots: DataFrame) -> DataFrame:
    """Polls that start above ``c + 1``: the ids in between were never seen."""
    polls = with_previous_poll(poll_stats(snapshots))
    lost = (~F.col("is_first")) & (~F.col("is_reset")) & (F.col("min_id") > F.col("last_id") + 1)
    return polls.where(lost).select(
        *POLL,
        "last_id",
        "min_id",
        (F.col("min_id") - F.col("last_id") - 1).alias("lost"),
    )


def missed_resets(snapshots: DataFrame) -> DataFrame:
    """Resets the rule misses: the new counter already passed the old cursor.

    A non-reset poll is flagged when an id it shares with the shard's previous
    non-empty poll has a different (non-null) start time there, meaning the
    entry under that id is a different one. ``skipped`` counts the poll's rows
    at or below the cursor, which the rule drops.

    Each entry meets the same id of the previous poll in an equi-join keyed by
    (shard, previous poll, id): keys are bounded by one poll, so an id that
    recurs after every restart never becomes a hot key, and the comparison
    stays in generated code.
    """
    polls = with_previous_poll(poll_stats(snapshots))
    judged = polls.where(~F.col("is_first") & ~F.col("is_reset"))
    current = entries_of_polls(snapshots, judged, payload=["start_time"]).select(
        *POLL, "id", "start_time", "last_id", "max_id", "prev_poll_seq"
    )
    previous = entries_of_polls(snapshots, polls, payload=["start_time"]).select(
        *SHARD, F.col("poll_seq").alias("prev_poll_seq"), "id", F.col("start_time").alias("_prev_start")
    )
    paired = current.join(previous, [*SHARD, "prev_poll_seq", "id"], "left")
    changed = (
        F.col("start_time").isNotNull()
        & F.col("_prev_start").isNotNull()
        & (F.col("start_time") != F.col("_prev_start"))
    )
    per_poll = paired.groupBy(*POLL).agg(
        F.max("last_id").alias("last_id"),
        F.max("max_id").alias("max_id"),
        F.max(changed.cast("int")).alias("_changed"),
        F.sum((F.col("id") <= F.col("last_id")).cast("long")).alias("skipped"),
    )
    return per_poll.where(F.col("_changed") == 1).select(*POLL, "last_id", "max_id", "skipped")


def advance_cursors(snapshots: DataFrame, imported: DataFrame | None = None) -> DataFrame:
    """Each shard's cursor after all landed polls.

    A shard with non-empty polls takes the highest id of its highest-numbered
    one (lower than before after a reset); a shard that is idle, failed or
    gone keeps its imported cursor. Partial aggregation keeps a hot shard from
    landing in one task.
    """
    return cursors_of_polls(poll_stats(snapshots), imported)


def cursors_of_polls(polls: DataFrame, imported: DataFrame | None = None) -> DataFrame:
    """Advanced cursors from a poll table (``endpoint, node, poll_seq, max_id``)."""
    latest = polls.groupBy(*SHARD).agg(
        F.max_by("max_id", "poll_seq").alias("last_id"), F.max("poll_seq").alias("last_poll_seq")
    )
    if imported is None:
        return latest
    kept = imported.select(
        *SHARD, "last_id", F.coalesce("last_poll_seq", F.lit(-1)).cast("long").alias("last_poll_seq")
    )
    both = latest.withColumn("_rank", F.lit(1)).unionByName(kept.withColumn("_rank", F.lit(0)))
    best = both.groupBy(*SHARD).agg(
        F.max_by(F.struct("last_id", "last_poll_seq"), F.struct("_rank", "last_poll_seq")).alias("_c")
    )
    return best.select(*SHARD, F.col("_c.last_id").alias("last_id"), F.col("_c.last_poll_seq").alias("last_poll_seq"))


# DuckDB statements stating what the cursor-rule queries return, over views
# named after the tables, with no saved cursors.
_CURSOR_POLLS = """
d AS (SELECT DISTINCT * FROM slowlog_snapshots),
e AS (SELECT * FROM d WHERE error IS NULL AND id IS NOT NULL),
p AS (SELECT endpoint, node, poll_seq, max(id) AS m, min(id) AS mn FROM e GROUP BY ALL),
c AS (
  SELECT *, coalesce(lag(m) OVER (PARTITION BY endpoint, node ORDER BY poll_seq), -1) AS c,
         lag(poll_seq) OVER (PARTITION BY endpoint, node ORDER BY poll_seq) AS prev
  FROM p
)"""

NEW_ENTRIES_SQL = f"""
WITH {_CURSOR_POLLS}
SELECT e.endpoint, e.node, e.poll_seq, e.polled_at, e.id, e.start_time, e.duration, e.command,
       e.client_addr, e.client_name
FROM e JOIN c USING (endpoint, node, poll_seq)
WHERE c.m < c.c OR e.id > c.c
"""

COUNTER_RESETS_SQL = f"""
WITH {_CURSOR_POLLS}
SELECT endpoint, node, poll_seq, m AS max_id, c AS last_id FROM c WHERE m < c
"""

CAPTURE_LOSS_SQL = f"""
WITH {_CURSOR_POLLS}
SELECT endpoint, node, poll_seq, c AS last_id, mn AS min_id, mn - c - 1 AS lost
FROM c WHERE prev IS NOT NULL AND m >= c AND mn > c + 1
"""

MISSED_RESETS_SQL = f"""
WITH {_CURSOR_POLLS},
changed AS (
  SELECT DISTINCT cur.endpoint, cur.node, cur.poll_seq
  FROM e cur
  JOIN c ON c.endpoint = cur.endpoint AND c.node = cur.node AND c.poll_seq = cur.poll_seq
  JOIN e prv ON prv.endpoint = cur.endpoint AND prv.node = cur.node AND prv.poll_seq = c.prev AND prv.id = cur.id
  WHERE c.prev IS NOT NULL AND c.m >= c.c
    AND cur.start_time IS NOT NULL AND prv.start_time IS NOT NULL AND cur.start_time <> prv.start_time
)
SELECT c.endpoint, c.node, c.poll_seq, any_value(c.c) AS last_id, any_value(c.m) AS max_id,
       count(*) FILTER (WHERE e.id <= c.c) AS skipped
FROM c JOIN changed USING (endpoint, node, poll_seq)
JOIN e USING (endpoint, node, poll_seq)
GROUP BY c.endpoint, c.node, c.poll_seq
"""
