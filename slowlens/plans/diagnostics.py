"""Diagnostic reports over the log table, beyond the dashboard.

* ``hourly_tail_latency``: per cluster and hour, volume and exact P95/P99,
  for tracking tail latency over the whole history.
* ``key_prefix_hotspots``: which keyspaces (the first argument's namespace,
  the text before its first ':') make which commands slow.
* ``shard_imbalance``: per sharded cluster, how much of the slow-log volume
  its busiest shard carries, to spot hot shards.
* ``latency_regressions``: hours whose P95 is far above the cluster's own
  recent hours, for alerting.
* ``verb_shift``: how each cluster's command mix moved between the last two
  whole days of data.
* ``client_hotspots``: which callers (client name and host) the new entries of
  the landed snapshots come from, per endpoint.

All are aggregations over the conformed log with partial aggregation; the
percentiles use the two-level exact ranking of ``functions.percentiles``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import mean_us_to_ms_2dp, time_bin, us_to_ms_2dp, verb
from slowlens.functions.percentiles import group_stats
from slowlens.operators.cursor_rule import new_entries
from slowlens.operators.filters import Filters, day_end_after_newest, time_range

HOUR_S = 3600
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _filtered(log: DataFrame, filters: Filters | None) -> DataFrame:
    return log if filters is None else filters.apply(log)


def key_prefix(command=None):
    """Namespace of the first argument: its text before the first ':' ('' if none)."""
    c = F.col("Command") if command is None else command
    rest = F.when(F.instr(c, " ") > 0, F.substring_index(F.substring(c, F.instr(c, " ") + 1, 1 << 30), " ", 1))
    arg = F.coalesce(rest, F.lit(""))
    return F.when(F.instr(arg, ":") > 0, F.substring_index(arg, ":", 1)).otherwise(F.lit(""))


def hourly_tail_latency(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per cluster and UTC hour: entries and exact nearest-rank P95 and P99.

    Entries with a missing start time (the epoch) are left out.
    """
    f = _filtered(log, filters).where(F.col("TimeGenerated") != F.lit(EPOCH))
    f = f.withColumn("Hour", time_bin("TimeGenerated", HOUR_S))
    stats = group_stats(f, ["ClusterName", "Hour"], "Duration_us", [95, 99])
    return stats.select(
        "ClusterName",
        "Hour",
        F.col("n").cast("long").alias("Count"),
        us_to_ms_2dp("p95").alias("P95Duration_ms"),
        us_to_ms_2dp("p99").alias("P99Duration_ms"),
    )


def key_prefix_hotspots(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per (verb, key prefix): entries, mean and maximum duration; busiest first."""
    f = _filtered(log, filters)
    return (
        f.groupBy(verb().alias("Cmd"), key_prefix().alias("KeyPrefix"))
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.sum(F.col("Duration_us").cast("decimal(38,0)")).alias("_s"),
            F.max("Duration_us").alias("_m"),
        )
        .select(
            "Cmd",
            "KeyPrefix",
            "Count",
            mean_us_to_ms_2dp("_s", "Count").alias("AvgDuration_ms"),
            us_to_ms_2dp("_m").alias("MaxDuration_ms"),
        )
        .orderBy(F.desc("Count"), F.asc("Cmd"), F.asc("KeyPrefix"))
    )


def _ratio_half_up(num, den, places: int):
    """num / den rounded half-up to ``places`` decimals, in integer arithmetic."""
    scale = 10**places
    q = F.floor((num.cast("decimal(38,0)") * (2 * scale) + den) / (den.cast("decimal(38,0)") * 2))
    return (q.cast("decimal(38,0)") / F.lit(scale)).cast("double")


def shard_imbalance(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per sharded cluster: shards seen, entries, the busiest shard and its share.

    ``Imbalance`` is the busiest shard's entries over an even share
    (1.00 means perfectly even). Ties for busiest go to the smaller node name.
    """
    f = _filtered(log, filters).where(F.col("Node") != "")
    per_shard = f.groupBy("ClusterName", "Node").agg(F.count(F.lit(1)).alias("_n"))
    per_cluster = per_shard.groupBy("ClusterName").agg(
        F.count(F.lit(1)).alias("Shards"),
        F.sum("_n").alias("Entries"),
        F.min_by("Node", F.struct((-F.col("_n")).alias("a"), F.col("Node").alias("b"))).alias("BusiestNode"),
        F.max("_n").alias("BusiestEntries"),
    )
    return per_cluster.select(
        "ClusterName",
        "Shards",
        "Entries",
        "BusiestNode",
        "BusiestEntries",
        _ratio_half_up(F.col("BusiestEntries"), F.col("Entries"), 4).alias("BusiestShare"),
        _ratio_half_up(F.col("BusiestEntries") * F.col("Shards"), F.col("Entries"), 2).alias("Imbalance"),
    ).orderBy(F.desc("Imbalance"), F.asc("ClusterName"))


def latency_regressions(
    log: DataFrame, trailing_hours: int = 24, min_history: int = 6, factor: int = 2
) -> DataFrame:
    """Cluster hours whose P95 exceeds ``factor`` times the trailing median.

    The trailing median is the interpolated median of the P95 of the
    cluster's previous ``trailing_hours`` hours that have entries; an hour is
    judged only with at least ``min_history`` of them. Comparisons are made
    in integer microseconds and the median is reported in milliseconds,
    rounded half-up. A cluster's hours are few (one row per hour of history),
    so the window per cluster is small.
    """
    f = log.where(F.col("TimeGenerated") != F.lit(EPOCH)).withColumn("Hour", time_bin("TimeGenerated", HOUR_S))
    hourly = group_stats(f, ["ClusterName", "Hour"], "Duration_us", [95]).select(
        "ClusterName", "Hour", F.col("n").cast("long").alias("Count"), F.col("p95").alias("_p95_us")
    )
    w = Window.partitionBy("ClusterName").orderBy("Hour").rowsBetween(-trailing_hours, -1)
    judged = hourly.withColumn("_med_us", F.percentile(F.col("_p95_us"), 0.5).over(w)).withColumn(
        "_history", F.count(F.lit(1)).over(w)
    )
    flagged = judged.where(
        (F.col("_history") >= min_history) & (F.col("_p95_us") > F.col("_med_us") * factor)
    )
    # The median of integers is a multiple of 0.5, so 2 * median is exact.
    median_ms = (F.floor((F.col("_med_us") * 2 + 10) / 20) / 100).cast("double")
    return flagged.select(
        "ClusterName",
        "Hour",
        "Count",
        us_to_ms_2dp("_p95_us").alias("P95Duration_ms"),
        median_ms.alias("TrailingMedianP95_ms"),
    ).orderBy("ClusterName", "Hour")


def verb_shift(log: DataFrame) -> DataFrame:
    """Per cluster and verb: entries and share on the last two whole days of data.

    ``Shift`` is the change of share in percentage points (two decimals,
    half-up). The two days are found once and bound as literals, so a
    partitioned table reads only their partitions; then one grouping with
    conditional counts and a per-cluster window for the day totals (a
    cluster has few verbs).
    """
    end = day_end_after_newest(log)
    last_day = (end - dt.timedelta(days=1)).date()
    prev_day = last_day - dt.timedelta(days=1)
    recent = time_range(log, end - dt.timedelta(days=2), end)
    day = F.to_date("TimeGenerated")
    counts = recent.groupBy("ClusterName", verb().alias("Cmd")).agg(
        F.sum((day == F.lit(prev_day)).cast("long")).alias("PrevCount"),
        F.sum((day == F.lit(last_day)).cast("long")).alias("LastCount"),
    )
    per_cluster = Window.partitionBy("ClusterName")
    counts = counts.withColumn("_prev_total", F.sum("PrevCount").over(per_cluster)).withColumn(
        "_last_total", F.sum("LastCount").over(per_cluster)
    )
    prev_bp = F.when(F.col("_prev_total") > 0, _ratio_half_up(F.col("PrevCount") * 100, F.col("_prev_total"), 2))
    last_bp = F.when(F.col("_last_total") > 0, _ratio_half_up(F.col("LastCount") * 100, F.col("_last_total"), 2))
    return counts.select(
        "ClusterName",
        "Cmd",
        "PrevCount",
        "LastCount",
        prev_bp.alias("PrevShare_pct"),
        last_bp.alias("LastShare_pct"),
        F.round(F.coalesce(last_bp, F.lit(0.0)) - F.coalesce(prev_bp, F.lit(0.0)), 2).alias("Shift_pct"),
    )


def client_hotspots(snapshots: DataFrame) -> DataFrame:
    """Per endpoint, client name and client host: new entries and their durations.

    New entries come from the cursor rule over the landed snapshots. The
    client host is the caller address without its port (ephemeral per
    connection); a missing name or address counts as ''. A missing duration
    counts as 0. Busiest first.
    """
    new = new_entries(snapshots, payload=["duration", "client_addr", "client_name"])
    addr = F.coalesce(F.col("client_addr"), F.lit(""))
    host = F.when(addr.contains(":"), F.regexp_extract(addr, r"^(.*):[^:]*$", 1)).otherwise(addr)
    rows = new.select(
        "endpoint",
        F.coalesce(F.col("client_name"), F.lit("")).alias("ClientName"),
        host.alias("ClientHost"),
        F.coalesce(F.col("duration"), F.lit(0)).alias("_us"),
    )
    return (
        rows.groupBy("endpoint", "ClientName", "ClientHost")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.sum(F.col("_us").cast("decimal(38,0)")).alias("_s"),
            F.max("_us").alias("_m"),
        )
        .select(
            "endpoint",
            "ClientName",
            "ClientHost",
            "Count",
            mean_us_to_ms_2dp("_s", "Count").alias("AvgDuration_ms"),
            us_to_ms_2dp("_m").alias("MaxDuration_ms"),
        )
        .orderBy(F.desc("Count"), "endpoint", "ClientName", "ClientHost")
    )


HOURLY_TAIL_LATENCY_SQL = """
WITH f AS (
  SELECT coalesce(ClusterName, '') AS ClusterName,
         to_timestamp((epoch_us(TimeGenerated) // 3600000000) * 3600) AS Hour, Duration_us
  FROM slow_log WHERE TimeGenerated <> to_timestamp(0)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ClusterName, Hour ORDER BY Duration_us) AS rn,
         count(*) OVER (PARTITION BY ClusterName, Hour) AS n
  FROM f
)
SELECT ClusterName, Hour, count(*) AS Count,
       ((max(Duration_us) FILTER (WHERE rn = (95 * n + 99) // 100) + 5) // 10) / 100 AS P95Duration_ms,
       ((max(Duration_us) FILTER (WHERE rn = (99 * n + 99) // 100) + 5) // 10) / 100 AS P99Duration_ms
FROM r GROUP BY ClusterName, Hour
"""

KEY_PREFIX_HOTSPOTS_SQL = """
WITH bounds AS (
  SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400) AS end_ts FROM slow_log
),
f AS (
  SELECT split_part(Command, ' ', 1) AS Cmd,
         CASE WHEN position(':' IN split_part(Command, ' ', 2)) > 0
              THEN split_part(split_part(Command, ' ', 2), ':', 1) ELSE '' END AS KeyPrefix,
         Duration_us
  FROM slow_log, bounds
  WHERE TimeGenerated >= end_ts - INTERVAL 24 HOUR AND TimeGenerated < end_ts
)
SELECT Cmd, KeyPrefix, count(*) AS Count,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms,
       ((max(Duration_us) + 5) // 10) / 100 AS MaxDuration_ms
FROM f GROUP BY Cmd, KeyPrefix
ORDER BY Count DESC, Cmd, KeyPrefix
"""

SHARD_IMBALANCE_SQL = """
WITH bounds AS (
  SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400) AS end_ts FROM slow_log
),
s AS (
  SELECT coalesce(ClusterName, '') AS ClusterName, Node, count(*) AS n
  FROM slow_log, bounds
  WHERE TimeGenerated >= end_ts - INTERVAL 24 HOUR AND TimeGenerated < end_ts AND Node <> ''
  GROUP BY 1, 2
)
SELECT ClusterName, count(*) AS Shards, sum(n) AS Entries, arg_min(Node, (-n, Node)) AS BusiestNode,
       max(n) AS BusiestEntries,
       ((2 * 10000 * max(n) + sum(n)) // (2 * sum(n))) / 10000 AS BusiestShare,
       ((2 * 100 * max(n) * count(*) + sum(n)) // (2 * sum(n))) / 100 AS Imbalance
FROM s GROUP BY ClusterName
ORDER BY Imbalance DESC, ClusterName
"""

LATENCY_REGRESSIONS_SQL = """
WITH f AS (
  SELECT coalesce(ClusterName, '') AS ClusterName,
         to_timestamp((epoch_us(TimeGenerated) // 3600000000) * 3600) AS Hour, Duration_us
  FROM slow_log WHERE TimeGenerated <> to_timestamp(0)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ClusterName, Hour ORDER BY Duration_us) AS rn,
         count(*) OVER (PARTITION BY ClusterName, Hour) AS n
  FROM f
),
hourly AS (
  SELECT ClusterName, Hour, count(*) AS Count,
         max(Duration_us) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_us
  FROM r GROUP BY ClusterName, Hour
),
judged AS (
  SELECT *, quantile_cont(p95_us, 0.5) OVER w AS med_us, count(*) OVER w AS history
  FROM hourly
  WINDOW w AS (PARTITION BY ClusterName ORDER BY Hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT ClusterName, Hour, Count, ((p95_us + 5) // 10) / 100 AS P95Duration_ms,
       floor((med_us * 2 + 10) / 20) / 100 AS TrailingMedianP95_ms
FROM judged WHERE history >= 6 AND p95_us > med_us * 2
ORDER BY ClusterName, Hour
"""

VERB_SHIFT_SQL = """
WITH last AS (
  SELECT max(epoch_us(TimeGenerated)) // 86400000000 AS d FROM slow_log WHERE TimeGenerated <> to_timestamp(0)
),
c AS (
  SELECT coalesce(ClusterName, '') AS ClusterName, split_part(Command, ' ', 1) AS Cmd,
         count(*) FILTER (WHERE epoch_us(TimeGenerated) // 86400000000 = last.d - 1) AS PrevCount,
         count(*) FILTER (WHERE epoch_us(TimeGenerated) // 86400000000 = last.d) AS LastCount
  FROM slow_log, last
  WHERE epoch_us(TimeGenerated) // 86400000000 IN (last.d, last.d - 1)
  GROUP BY 1, 2
),
t AS (
  SELECT *, sum(PrevCount) OVER (PARTITION BY ClusterName) AS pt, sum(LastCount) OVER (PARTITION BY ClusterName) AS lt
  FROM c
),
s AS (
  SELECT ClusterName, Cmd, PrevCount, LastCount,
         CASE WHEN pt > 0 THEN ((2 * 100 * 100 * PrevCount + pt) // (2 * pt)) / 100 END AS PrevShare_pct,
         CASE WHEN lt > 0 THEN ((2 * 100 * 100 * LastCount + lt) // (2 * lt)) / 100 END AS LastShare_pct
  FROM t
)
SELECT *, round(coalesce(LastShare_pct, 0.0) - coalesce(PrevShare_pct, 0.0), 2) AS Shift_pct FROM s
"""

CLIENT_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM slowlog_snapshots),
e AS (SELECT * FROM d WHERE error IS NULL AND id IS NOT NULL),
p AS (SELECT endpoint, node, poll_seq, max(id) AS m FROM e GROUP BY ALL),
c AS (SELECT *, coalesce(lag(m) OVER (PARTITION BY endpoint, node ORDER BY poll_seq), -1) AS c FROM p),
n AS (SELECT e.* FROM e JOIN c USING (endpoint, node, poll_seq) WHERE c.m < c.c OR e.id > c.c),
r AS (
  SELECT endpoint, coalesce(client_name, '') AS ClientName,
         CASE WHEN contains(coalesce(client_addr, ''), ':')
              THEN regexp_extract(client_addr, '^(.*):[^:]*$', 1) ELSE coalesce(client_addr, '') END AS ClientHost,
         coalesce(duration, 0) AS us
  FROM n
)
SELECT endpoint, ClientName, ClientHost, count(*) AS Count,
       ((sum(us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms,
       ((max(us) + 5) // 10) / 100 AS MaxDuration_ms
FROM r GROUP BY ALL
ORDER BY Count DESC, endpoint, ClientName, ClientHost
"""
