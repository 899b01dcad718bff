"""Poll-level views of the landed snapshots: scans, failures, caps and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import digest
from slowlens.operators.cursor_rule import POLL, SHARD, distinct_rows, new_entries, rows_by_poll, successful
from slowlens.schemas import ENTRY_COLUMNS

DEFAULT_BATCH_SIZE = 128


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Every distinct landed row; failed polls, nulls and bad bytes stay as they are."""
    return distinct_rows(snapshots)


def skip_failed_polls(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of polls that did not fail.

    A failed shard poll removes only that shard's row for that poll, and a
    failed shard discovery (node ``''``) only its own row, so the other
    shards of the same cluster poll go on.
    """
    return successful(distinct_rows(snapshots)).select(*ENTRY_COLUMNS)


def newest_per_poll(snapshots: DataFrame, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """At most the ``n`` highest ids of each poll, as a poll of that size returns them.

    Each poll's distinct rows are gathered once (copies collapse map-side),
    sorted by id descending inside the row and cut to ``n``; a poll is small,
    so nothing grows with the data.
    """
    polls = rows_by_poll(snapshots)
    by_id = F.transform(F.col("rows"), lambda r: F.struct(r["id"].alias("k"), r.alias("r")))
    kept = F.transform(F.slice(F.sort_array(by_id, asc=False), 1, n), lambda x: x["r"])
    exploded = polls.select(*POLL, F.explode(kept).alias("_r"))
    payload = [c for c in ENTRY_COLUMNS if c not in POLL]
    return exploded.select(*POLL, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*ENTRY_COLUMNS)


def poll_summary(snapshots: DataFrame) -> DataFrame:
    """One line per landed poll of each shard, failed ones included.

    Commands, clients and the other columns that no line shows only matter for telling copies of a row from other
    rows, so a digest stands for them in the shuffle.
    """
    shown = [*POLL, "polled_at", "landed_at", "id", "error"]
    rows = distinct_rows(snapshots.select(*shown, *digest(*[c for c in snapshots.columns if c not in shown])))
    # The greatest of texts is found by sorting. Grouped by error first, only a line or two per poll are sorted.
    by_error = rows.groupBy(*POLL, "error").agg(
        F.min("polled_at").alias("polled_at"),
        F.min("landed_at").alias("landed_at"),
        F.count("id").alias("entries"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return by_error.groupBy(*POLL).agg(
        F.min("polled_at").alias("polled_at"),
        F.min("landed_at").alias("landed_at"),
        F.sum("entries").alias("entries"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.max("error").alias("error"),
    )


def failed_polls(snapshots: DataFrame) -> DataFrame:
    """Per shard: how often polling failed, first and last time, latest error."""
    failed = distinct_rows(snapshots).where(F.col("error").isNotNull())
    return failed.groupBy(*SHARD).agg(
        F.count_distinct("poll_seq").alias("failed_polls"),
        F.min("polled_at").alias("first_failed_at"),
        F.max("polled_at").alias("last_failed_at"),
        F.max_by("error", "poll_seq").alias("last_error"),
    )


def merge_shards(new_rows: DataFrame) -> DataFrame:
    """Number one cluster poll's new entries across shards by time, id, node.

    Takes the output of ``new_entries``; ``merge_rank`` starts at 1 within each
    ``(endpoint, poll_seq)``. There is no order across polls.
    """
    w = Window.partitionBy("endpoint", "poll_seq").orderBy(
        F.coalesce(F.col("start_time"), F.lit(0)), F.col("id"), F.col("node")
    )
    return new_rows.select(
        "endpoint",
        "poll_seq",
        F.row_number().over(w).cast("int").alias("merge_rank"),
        "node",
        "id",
        "start_time",
    )


def merged_new_entries(snapshots: DataFrame) -> DataFrame:
    """New entries of every cluster poll, numbered across shards by time."""
    return merge_shards(new_entries(snapshots, payload=["start_time"]))


def unregistered_endpoints(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Polled endpoints that no deployment lists, with landed volume and time span.

    Failed polls count too. Registry entries with an empty host match nothing.
    """
    known = registry.where((F.col("redis_host") != "") & F.col("endpoint").isNotNull()).select("endpoint").distinct()
    per_endpoint = distinct_rows(snapshots).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    return per_endpoint.join(known, "endpoint", "left_anti")


# DuckDB statements stating what the poll-level queries return.
SNAPSHOT_SCAN_SQL = "SELECT DISTINCT * FROM slowlog_snapshots"

SKIP_FAILED_POLLS_SQL = """
SELECT DISTINCT endpoint, node, poll_seq, polled_at, id, start_time, duration, command, client_addr, client_name
FROM (SELECT DISTINCT * FROM slowlog_snapshots) WHERE error IS NULL
"""

NEWEST_PER_POLL_SQL = """
SELECT endpoint, node, poll_seq, polled_at, id, start_time, duration, command, client_addr, client_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint, node, poll_seq ORDER BY id DESC) AS rn
  FROM (SELECT DISTINCT * FROM slowlog_snapshots) WHERE error IS NULL AND id IS NOT NULL
) WHERE rn <= 128
"""

POLL_SUMMARY_SQL = """
SELECT endpoint, node, poll_seq, min(polled_at) AS polled_at, min(landed_at) AS landed_at,
       count(id) AS entries, min(id) AS min_id, max(id) AS max_id,
       bool_or(error IS NOT NULL) AS failed, max(error) AS error
FROM (SELECT DISTINCT * FROM slowlog_snapshots)
GROUP BY endpoint, node, poll_seq
"""

FAILED_POLLS_SQL = """
SELECT endpoint, node, count(DISTINCT poll_seq) AS failed_polls, min(polled_at) AS first_failed_at,
       max(polled_at) AS last_failed_at, arg_max(error, poll_seq) AS last_error
FROM (SELECT DISTINCT * FROM slowlog_snapshots) WHERE error IS NOT NULL
GROUP BY endpoint, node
"""

MERGE_SHARDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM slowlog_snapshots),
e AS (SELECT * FROM d WHERE error IS NULL AND id IS NOT NULL),
p AS (SELECT endpoint, node, poll_seq, max(id) AS m FROM e GROUP BY ALL),
c AS (SELECT *, coalesce(lag(m) OVER (PARTITION BY endpoint, node ORDER BY poll_seq), -1) AS c FROM p),
n AS (SELECT e.* FROM e JOIN c USING (endpoint, node, poll_seq) WHERE c.m < c.c OR e.id > c.c)
SELECT endpoint, poll_seq,
       CAST(row_number() OVER (PARTITION BY endpoint, poll_seq ORDER BY coalesce(start_time, 0), id, node) AS INTEGER)
         AS merge_rank,
       node, id, start_time
FROM n
"""
