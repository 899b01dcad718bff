"""Storms: runs of slow commands on one shard that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import MICROS_PER_SECOND, verb
from slowlens.sources.log_table import compact_log

SHARD = ["RedisHost", "Node"]
#: Shard histories are ordered in blocks of this length, then block by block.
BLOCK_S = 3600


def with_run_start(rows: DataFrame, within: list[str], first: str, last: str, gap: int) -> DataFrame:
    """Add ``_run``, the start of the run that a row belongs to among the rows equal in ``within``.

    A row lasts from ``first`` to ``last``, and a run opens more than ``gap`` after all that began earlier.
    """
    in_order = Window.partitionBy(*within).orderBy(first)
    before = F.max(last).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("_opens", F.when(before.isNull() | (F.col(first) - before > gap), F.col(first)))
    return opened.withColumn("_run", F.max("_opens").over(in_order)).drop("_opens")


def slow_storms(log: DataFrame, gap_s: int = 10, least_entries: int = 10, block_s: int = BLOCK_S) -> DataFrame:
    """Longest runs of at least ``least_entries`` entries, each at most ``gap_s`` after the one before.

    Repeated deliveries count once, and entries without a start time (1970-01-01)
    are left out. Runs are first found within blocks of time, so a busy shard's
    history is spread over its blocks. Entries with too few others around them
    for a storm are dropped there. Runs that reach the edge of a block are then
    linked across blocks, so a storm may cross any of them.
    """
    gap, block = gap_s * MICROS_PER_SECOND, block_s * MICROS_PER_SECOND
    entries = compact_log(log, [*SHARD, F.unix_micros("TimeGenerated").alias("_at"), verb().alias("_verb"), "Duration_us"])
    entries = entries.where((F.col("_at") != 0) & F.col("RedisHost").isNotNull())
    entries = entries.withColumn("_block", F.col("_at") - F.pmod("_at", F.lit(block)))
    runs = with_run_start(entries, [*SHARD, "_block"], "_at", "_at", gap)

    def near_edge(time: str, reach: int) -> Column:
        return (F.col(time) < F.col("_block") + reach) | (F.col(time) >= F.col("_block") + (block - reach))

    # An entry of a storm has at least half of the others before it or at least half behind it, none far away.
    half = least_entries // 2
    in_order = Window.partitionBy(*SHARD, "_block").orderBy("_at")
    crowded = (F.col("_at") - F.lag("_at", half).over(in_order) <= half * gap) | (F.lead("_at", half).over(in_order) - F.col("_at") <= half * gap)
    runs = runs.withColumn("_crowded", crowded).where(F.col("_crowded") | near_edge("_at", half * gap))

    # What can't go on in another block is a group of its own here, so a shard with many storms isn't ordered in one task.
    alone = F.when(~(near_edge("_run", gap) | near_edge("_at", gap)), F.col("_run"))
    parts = runs.groupBy(*SHARD, alone.alias("_alone"), F.col("_run").alias("_start"), "_verb").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Duration_us").alias("_sum"), F.max("Duration_us").alias("_max"), F.max("_at").alias("_end")
    )
    linked = with_run_start(parts, [*SHARD, "_alone"], "_start", "_end", gap)
    per_verb = linked.groupBy(*SHARD, F.col("_run").alias("_storm"), "_verb").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_max").alias("_max"), F.max("_end").alias("_end")
    )
    found = per_verb.groupBy(*SHARD, "_storm").agg(
        F.max("_end").alias("_end"),
        F.sum("_n").alias("entries"),
        (F.sum("_sum") / F.lit(1000.0)).alias("total_ms"),
        (F.max("_max") / F.lit(1000.0)).alias("max_ms"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("_verb").alias("verb"))).alias("_top"),
    )
    return found.where(F.col("entries") >= least_entries).select(
        *SHARD,
        F.timestamp_micros("_storm").alias("started_at"),
        F.timestamp_micros("_end").alias("ended_at"),
        "entries",
        "total_ms",
        "max_ms",
        F.col("_top.verb").alias("top_cmd"),
        (-F.col("_top.n")).alias("top_cmd_entries"),
    )


# DuckDB statement stating what the report returns with its default parameters.
SLOW_STORMS_SQL = """
WITH e AS (
  SELECT DISTINCT TimeGenerated, SlowlogId, Duration_us, Duration_ms, Command, RedisHost,
         coalesce(ClusterName, '') AS ClusterName, coalesce(Node, '') AS Node
  FROM slow_log WHERE epoch_us(TimeGenerated) <> 0
),
g AS (
  SELECT *, coalesce(TimeGenerated - lag(TimeGenerated) OVER w > INTERVAL 10 SECOND, true) AS opens
  FROM e WINDOW w AS (PARTITION BY RedisHost, Node ORDER BY TimeGenerated)
),
s AS (
  SELECT *, max(CASE WHEN opens THEN TimeGenerated END) OVER (PARTITION BY RedisHost, Node ORDER BY TimeGenerated) AS started_at
  FROM g
),
v AS (
  SELECT RedisHost, Node, started_at, split_part(Command, ' ', 1) AS verb, count(*) AS n
  FROM s GROUP BY ALL
),
t AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY RedisHost, Node, started_at ORDER BY n DESC, verb) = 1
)
SELECT RedisHost, Node, started_at, max(s.TimeGenerated) AS ended_at, count(*) AS entries,
       CAST(sum(s.Duration_us) AS BIGINT) / 1000 AS total_ms, max(s.Duration_us) / 1000 AS max_ms,
       any_value(t.verb) AS top_cmd, any_value(t.n) AS top_cmd_entries
FROM s JOIN t USING (RedisHost, Node, started_at)
GROUP BY RedisHost, Node, started_at
HAVING count(*) >= 10
"""
