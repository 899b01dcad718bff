"""Dashboard reports over the shared log table.

Every report takes a conformed log (``sources.tables.conform_log``) and a
``Filters`` and returns a DataFrame; nothing is collected. Aggregations use
map-side partial aggregation; exact percentiles go through the value histogram
of ``functions.percentiles`` so a hot cluster never sits in one task's memory.
Durations are reported in milliseconds rounded half-up to two places, computed
from integer microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import (
    duration_bucket,
    mean_us_to_ms_2dp,
    time_bin,
    us_to_ms_2dp,
    verb,
)
from slowlens.functions.percentiles import COUNT, group_stats
from slowlens.operators.filters import Filters, as_utc

TREND_GRAIN_S = 30 * 60
INGESTION_GRAIN_S = 5 * 60
# Relative error setting of percentile_approx in the approximate reports:
# 1/10000 of the group's rows, well inside one percent of the rank.
APPROX_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01


def _filtered(log: DataFrame, filters: Filters | None) -> DataFrame:
    return log if filters is None else filters.apply(log)


def default_grain(filters: Filters | None) -> int:
    """Bin width by range length, as the dashboard picks it automatically."""
    if filters is None or filters.start is None or filters.end is None:
        return TREND_GRAIN_S
    span = filters.end - filters.start
    for limit, grain in (
        (dt.timedelta(hours=1), 60),
        (dt.timedelta(hours=4), 5 * 60),
        (dt.timedelta(hours=12), 15 * 60),
        (dt.timedelta(hours=24), 30 * 60),
        (dt.timedelta(hours=48), 60 * 60),
        (dt.timedelta(days=7), 6 * 60 * 60),
    ):
        if span <= limit:
            return grain
    return 24 * 60 * 60


def _two_dp_text(c):
    return c.cast("decimal(20,2)").cast("string")


def overview_kpis(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Five headline figures as (Metric, Value) text rows.

    Duration statistics come from one aggregate; distinct clusters and verbs
    are counted together on the few pairs of both. With no rows the counts are
    '0' and the durations null.
    """
    f = _filtered(log, filters)
    stats = group_stats(f, [], "Duration_us", [99])
    durations = stats.select(
        F.stack(
            F.lit(3),
            F.lit("Total Queries"),
            F.coalesce(F.col("n"), F.lit(0)).cast("string"),
            F.lit("Avg Duration (ms)"),
            _two_dp_text(mean_us_to_ms_2dp("sum_value", "n")),
            F.lit("P99 Duration (ms)"),
            _two_dp_text(us_to_ms_2dp("p99")),
        ).alias("Metric", "Value")
    )
    pairs = f.select("ClusterName", verb().alias("Cmd")).distinct()
    # A struct is never null, so a missing verb counts as one.
    counts = pairs.agg(
        F.count_distinct(F.struct("ClusterName")).alias("clusters"), F.count_distinct(F.struct("Cmd")).alias("verbs")
    ).select(
        F.stack(
            F.lit(2),
            F.lit("Active Clusters"),
            F.col("clusters").cast("string"),
            F.lit("Unique Commands"),
            F.col("verbs").cast("string"),
        ).alias("Metric", "Value")
    )
    return durations.unionByName(counts)


def overview_kpis_approx(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Headline figures in one row, with sketch-based distinct counts and P99.

    A single aggregation (one shuffle of fixed-size sketches), for long ranges.
    """
    f = _filtered(log, filters)
    return f.agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.approx_count_distinct("ClusterName", APPROX_RSD).alias("active_clusters"),
        mean_us_to_ms_2dp(F.sum(F.col("Duration_us").cast("decimal(38,0)")), F.count(F.lit(1))).alias(
            "avg_duration_ms"
        ),
        us_to_ms_2dp(F.percentile_approx("Duration_us", 0.99, APPROX_ACCURACY)).alias("p99_duration_ms"),
        F.approx_count_distinct(verb(), APPROX_RSD).alias("unique_commands"),
    )


def _verb_counts(f: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct verbs per group: dedupe (keys, verb) first, then count."""
    return (
        f.select(*keys, verb().alias("Cmd"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("UniqueCommands"))
    )


def cluster_comparison(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per cluster: volume, mean/P95/P99/max duration and distinct verbs."""
    f = _filtered(log, filters)
    stats = group_stats(f, ["ClusterName"], "Duration_us", [95, 99])
    out = stats.join(_verb_counts(f, ["ClusterName"]), "ClusterName", "left").select(
        "ClusterName",
        F.col("n").cast("long").alias("Count"),
        mean_us_to_ms_2dp("sum_value", "n").alias("AvgDuration_ms"),
        us_to_ms_2dp("p95").alias("P95Duration_ms"),
        us_to_ms_2dp("p99").alias("P99Duration_ms"),
        us_to_ms_2dp("max_value").alias("MaxDuration_ms"),
        F.coalesce(F.col("UniqueCommands"), F.lit(0)).cast("long").alias("UniqueCommands"),
    )
    return out.orderBy(F.desc("Count"), F.asc("ClusterName"))


def cluster_comparison_approx(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Per cluster volume and latency; percentiles and distinct verbs from sketches."""
    f = _filtered(log, filters)
    out = f.groupBy("ClusterName").agg(
        F.count(F.lit(1)).alias("Count"),
        mean_us_to_ms_2dp(F.sum(F.col("Duration_us").cast("decimal(38,0)")), F.count(F.lit(1))).alias(
            "AvgDuration_ms"
        ),
        F.percentile_approx("Duration_us", [0.95, 0.99], APPROX_ACCURACY).alias("_p"),
        us_to_ms_2dp(F.max("Duration_us")).alias("MaxDuration_ms"),
        F.approx_count_distinct(verb(), APPROX_RSD).alias("UniqueCommands"),
    )
    return out.select(
        "ClusterName",
        "Count",
        "AvgDuration_ms",
        us_to_ms_2dp(F.col("_p")[0]).alias("P95Duration_ms"),
        us_to_ms_2dp(F.col("_p")[1]).alias("P99Duration_ms"),
        "MaxDuration_ms",
        "UniqueCommands",
    ).orderBy(F.desc("Count"), F.asc("ClusterName"))


def cluster_counts(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    f = _filtered(log, filters)
    return (
        f.groupBy("ClusterName")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.desc("Count"), F.asc("ClusterName"))
    )


def count_trend(log: DataFrame, filters: Filters | None = None, grain_s: int | None = None) -> DataFrame:
    """Rows per cluster and epoch-aligned time bin; empty bins are absent."""
    f = _filtered(log, filters)
    g = grain_s or default_grain(filters)
    return f.groupBy("ClusterName", time_bin("TimeGenerated", g).alias("TimeGenerated")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def duration_trend(log: DataFrame, filters: Filters | None = None, grain_s: int | None = None) -> DataFrame:
    """Mean duration per cluster and epoch-aligned time bin."""
    f = _filtered(log, filters)
    g = grain_s or default_grain(filters)
    return (
        f.groupBy("ClusterName", time_bin("TimeGenerated", g).alias("TimeGenerated"))
        .agg(
            F.sum(F.col("Duration_us").cast("decimal(38,0)")).alias("_s"),
            F.count(F.lit(1)).alias("_n"),
        )
        .select("ClusterName", "TimeGenerated", mean_us_to_ms_2dp("_s", "_n").alias("AvgDuration_ms"))
    )


def top_commands(log: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    """The k most frequent verbs (not the slowest) with mean, P95 and max duration."""
    f = _filtered(log, filters).withColumn("Cmd", verb())
    stats = group_stats(f, ["Cmd"], "Duration_us", [95])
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


def top_commands_approx(log: DataFrame, filters: Filters | None = None, k: int = 20) -> DataFrame:
    """Top verbs with exact counts, mean and max, and a sketch-based P95."""
    f = _filtered(log, filters)
    return (
        f.groupBy(verb().alias("Cmd"))
        .agg(
            F.count(F.lit(1)).alias("Count"),
            mean_us_to_ms_2dp(F.sum(F.col("Duration_us").cast("decimal(38,0)")), F.count(F.lit(1))).alias(
                "AvgDuration_ms"
            ),
            us_to_ms_2dp(F.percentile_approx("Duration_us", 0.95, APPROX_ACCURACY)).alias("P95Duration_ms"),
            us_to_ms_2dp(F.max("Duration_us")).alias("MaxDuration_ms"),
        )
        .orderBy(F.desc("Count"), F.asc("Cmd"))
        .limit(k)
    )


def command_distribution(log: DataFrame, filters: Filters | None = None, k: int = 10) -> DataFrame:
    f = _filtered(log, filters)
    return (
        f.groupBy(verb().alias("Cmd"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.desc("Count"), F.asc("Cmd"))
        .limit(k)
    )


def cluster_commands(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Every (cluster, verb) pair with count, mean and max; no limit."""
    f = _filtered(log, filters)
    return (
        f.groupBy("ClusterName", verb().alias("Cmd"))
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.sum(F.col("Duration_us").cast("decimal(38,0)")).alias("_s"),
            F.max("Duration_us").alias("_m"),
        )
        .select(
            "ClusterName",
            "Cmd",
            "Count",
            mean_us_to_ms_2dp("_s", "Count").alias("AvgDuration_ms"),
            us_to_ms_2dp("_m").alias("MaxDuration_ms"),
        )
        .orderBy(F.asc("ClusterName"), F.desc("Count"), F.asc("Cmd"))
    )


def duration_histogram(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    f = _filtered(log, filters)
    return (
        f.groupBy(duration_bucket().alias("DurationBucket"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy("DurationBucket")
    )


def cluster_duration_histogram(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    f = _filtered(log, filters)
    return (
        f.groupBy(duration_bucket().alias("DurationBucket"), "ClusterName")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy("DurationBucket", "ClusterName")
    )


def shard_distribution(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Volume and mean duration per shard of sharded clusters (Node not '')."""
    f = _filtered(log, filters).where(F.col("Node") != "")
    return (
        f.groupBy("ClusterName", "Node")
        .agg(
            F.count(F.lit(1)).alias("Count"),
            F.sum(F.col("Duration_us").cast("decimal(38,0)")).alias("_s"),
        )
        .select("ClusterName", "Node", "Count", mean_us_to_ms_2dp("_s", "Count").alias("AvgDuration_ms"))
        .orderBy(F.asc("ClusterName"), F.desc("Count"), F.asc("Node"))
    )


DETAIL_COLUMNS = ["TimeGenerated", "ClusterName", "Duration_ms", "Command", "RedisHost", "Node", "SlowlogId"]


def slow_query_details(log: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Every matching entry, slowest first; callers chain ``where``/``limit``.

    Ties may come in any order; time, host, shard and id break them so that
    the range-partitioned sort spreads many entries of one duration over
    several tasks instead of one.
    """
    f = _filtered(log, filters)
    return f.select(*DETAIL_COLUMNS).orderBy(
        F.desc("Duration_ms"), F.asc("TimeGenerated"), F.asc("RedisHost"), F.asc("Node"), F.asc("SlowlogId")
    )


def cluster_names(log: DataFrame) -> DataFrame:
    """Every cluster name ever seen, for the cluster picker."""
    return log.select("ClusterName").distinct().orderBy("ClusterName")


def ingestion_check(log: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rows per cluster in 5-minute bins strictly after ``as_of - lookback``."""
    since = as_utc(as_of) - lookback
    f = log.where(F.col("TimeGenerated") > F.lit(since))
    if "event_date" in log.columns:
        f = f.where(F.col("event_date") >= F.lit(since.date()))
    return f.groupBy("ClusterName", time_bin("TimeGenerated", INGESTION_GRAIN_S).alias("TimeGenerated")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def slowest_entries(log: DataFrame, k: int = 100) -> DataFrame:
    """The k slowest entries of the whole table, ranked 1..k (top-k, no full sort)."""
    order = [
        F.desc("Duration_us"),
        F.asc("TimeGenerated"),
        F.asc("RedisHost"),
        F.asc("Node"),
        F.asc("SlowlogId"),
        F.asc("ExportedAt"),
        F.asc("ClusterName"),
        F.asc("Command"),
    ]
    top = log.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *DETAIL_COLUMNS).orderBy("rank")


def export_lag(log: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per cluster: entries, median/P95/max delay from start to export, late entries.

    Entries with a missing start time (1970-01-01) are left out.
    """
    lagged = log.where(F.col("TimeGenerated") != F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))).select(
        "ClusterName", (F.unix_micros("ExportedAt") - F.unix_micros("TimeGenerated")).alias("lag_us")
    )
    late = F.sum(F.when(F.col("lag_us") > late_after_s * 1_000_000, F.col(COUNT)).otherwise(0))
    stats = group_stats(lagged, ["ClusterName"], "lag_us", [50, 95], extra={"late": late})
    return stats.select(
        "ClusterName",
        F.col("n").cast("long").alias("entries"),
        (F.col("p50") / 1e6).alias("p50_lag_s"),
        (F.col("p95") / 1e6).alias("p95_lag_s"),
        (F.col("max_value") / 1e6).alias("max_lag_s"),
        F.col("late").cast("long").alias("late_entries"),
    )


# DuckDB statements that state what the reports return, over views named after
# the tables. The default range is the last whole UTC day of data: 24 hours
# ending at the first midnight after the newest entry.
_DEFAULT_RANGE = """
bounds AS (
  SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400) AS end_ts
  FROM slow_log
),
f AS (
  SELECT l.TimeGenerated, l.SlowlogId, l.Duration_us, l.Duration_ms, l.Command, l.RedisHost,
         coalesce(l.ClusterName, '') AS ClusterName, coalesce(l.Node, '') AS Node, l.ExportedAt,
         split_part(l.Command, ' ', 1) AS Cmd
  FROM slow_log l, bounds b
  WHERE l.TimeGenerated >= b.end_ts - INTERVAL 24 HOUR AND l.TimeGenerated < b.end_ts
)"""

OVERVIEW_KPIS_SQL = f"""
WITH {_DEFAULT_RANGE},
r AS (SELECT Duration_us, row_number() OVER (ORDER BY Duration_us) AS rn, count(*) OVER () AS n FROM f)
SELECT 'Total Queries' AS Metric, CAST((SELECT count(*) FROM f) AS VARCHAR) AS Value
UNION ALL SELECT 'Active Clusters', CAST((SELECT count(DISTINCT ClusterName) FROM f) AS VARCHAR)
UNION ALL SELECT 'Avg Duration (ms)',
  CAST(CAST((SELECT (sum(Duration_us) + 5 * count(*)) // (10 * count(*)) FROM f) / 100 AS DECIMAL(20,2)) AS VARCHAR)
UNION ALL SELECT 'P99 Duration (ms)',
  CAST(CAST((SELECT (max(Duration_us) FILTER (WHERE rn = (99 * n + 99) // 100) + 5) // 10 FROM r) / 100
       AS DECIMAL(20,2)) AS VARCHAR)
UNION ALL SELECT 'Unique Commands', CAST((SELECT count(DISTINCT Cmd) FROM f) AS VARCHAR)
"""

CLUSTER_COMPARISON_SQL = f"""
WITH {_DEFAULT_RANGE},
r AS (
  SELECT ClusterName, Duration_us,
         row_number() OVER (PARTITION BY ClusterName ORDER BY Duration_us) AS rn,
         count(*) OVER (PARTITION BY ClusterName) AS n
  FROM f
),
p AS (
  SELECT ClusterName,
         max(Duration_us) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95,
         max(Duration_us) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
  FROM r GROUP BY ClusterName
)
SELECT f.ClusterName, count(*) AS Count,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms,
       ((any_value(p.p95) + 5) // 10) / 100 AS P95Duration_ms,
       ((any_value(p.p99) + 5) // 10) / 100 AS P99Duration_ms,
       ((max(Duration_us) + 5) // 10) / 100 AS MaxDuration_ms,
       count(DISTINCT Cmd) AS UniqueCommands
FROM f JOIN p USING (ClusterName)
GROUP BY f.ClusterName
ORDER BY Count DESC, ClusterName
"""

CLUSTER_COUNTS_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT ClusterName, count(*) AS Count FROM f GROUP BY ClusterName ORDER BY Count DESC, ClusterName
"""

COUNT_TREND_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT ClusterName, to_timestamp((epoch_us(TimeGenerated) // 1800000000) * 1800) AS TimeGenerated,
       count(*) AS Count
FROM f GROUP BY ALL
"""

DURATION_TREND_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT ClusterName, to_timestamp((epoch_us(TimeGenerated) // 1800000000) * 1800) AS TimeGenerated,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms
FROM f GROUP BY ALL
"""

TOP_COMMANDS_SQL = f"""
WITH {_DEFAULT_RANGE},
r AS (
  SELECT Cmd, Duration_us,
         row_number() OVER (PARTITION BY Cmd ORDER BY Duration_us) AS rn,
         count(*) OVER (PARTITION BY Cmd) AS n
  FROM f
)
SELECT Cmd, count(*) AS Count,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms,
       ((max(Duration_us) FILTER (WHERE rn = (95 * n + 99) // 100) + 5) // 10) / 100 AS P95Duration_ms,
       ((max(Duration_us) + 5) // 10) / 100 AS MaxDuration_ms
FROM r GROUP BY Cmd
ORDER BY Count DESC, Cmd
LIMIT 20
"""

COMMAND_DISTRIBUTION_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT Cmd, count(*) AS Count FROM f GROUP BY Cmd ORDER BY Count DESC, Cmd LIMIT 10
"""

CLUSTER_COMMANDS_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT ClusterName, Cmd, count(*) AS Count,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms,
       ((max(Duration_us) + 5) // 10) / 100 AS MaxDuration_ms
FROM f GROUP BY ClusterName, Cmd
ORDER BY ClusterName, Count DESC, Cmd
"""

_BUCKET = """CASE WHEN Duration_ms < 10 THEN '1: < 10ms' WHEN Duration_ms < 50 THEN '2: 10-50ms'
  WHEN Duration_ms < 100 THEN '3: 50-100ms' WHEN Duration_ms < 500 THEN '4: 100-500ms'
  WHEN Duration_ms < 1000 THEN '5: 500ms-1s' ELSE '6: > 1s' END"""

DURATION_HISTOGRAM_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT {_BUCKET} AS DurationBucket, count(*) AS Count FROM f GROUP BY 1 ORDER BY 1
"""

CLUSTER_DURATION_HISTOGRAM_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT {_BUCKET} AS DurationBucket, ClusterName, count(*) AS Count FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

SHARD_DISTRIBUTION_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT ClusterName, Node, count(*) AS Count,
       ((sum(Duration_us) + 5 * count(*)) // (10 * count(*))) / 100 AS AvgDuration_ms
FROM f WHERE Node <> '' GROUP BY ClusterName, Node
ORDER BY ClusterName, Count DESC, Node
"""

SLOW_QUERY_DETAILS_SQL = f"""
WITH {_DEFAULT_RANGE}
SELECT TimeGenerated, ClusterName, Duration_ms, Command, RedisHost, Node, SlowlogId
FROM f ORDER BY Duration_ms DESC
"""

CLUSTER_NAMES_SQL = """
SELECT DISTINCT coalesce(ClusterName, '') AS ClusterName FROM slow_log ORDER BY ClusterName
"""

INGESTION_CHECK_SQL = """
WITH bounds AS (
  SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400) AS as_of
  FROM slow_log
)
SELECT coalesce(ClusterName, '') AS ClusterName,
       to_timestamp((epoch_us(TimeGenerated) // 300000000) * 300) AS TimeGenerated,
       count(*) AS Count
FROM slow_log, bounds
WHERE TimeGenerated > as_of - INTERVAL 1 HOUR
GROUP BY ALL
"""

SLOWEST_ENTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Duration_us DESC, TimeGenerated, RedisHost, Node, SlowlogId, ExportedAt,
                                        coalesce(ClusterName, ''), Command) AS INTEGER) AS rank,
       TimeGenerated, coalesce(ClusterName, '') AS ClusterName, Duration_ms, Command, RedisHost, Node, SlowlogId
FROM slow_log
ORDER BY rank
LIMIT 100
"""

EXPORT_LAG_SQL = """
WITH l AS (
  SELECT coalesce(ClusterName, '') AS ClusterName, epoch_us(ExportedAt) - epoch_us(TimeGenerated) AS lag_us
  FROM slow_log WHERE TimeGenerated <> to_timestamp(0)
),
r AS (
  SELECT ClusterName, lag_us,
         row_number() OVER (PARTITION BY ClusterName ORDER BY lag_us) AS rn,
         count(*) OVER (PARTITION BY ClusterName) AS n
  FROM l
)
SELECT ClusterName, count(*) AS entries,
       max(lag_us) FILTER (WHERE rn = (50 * n + 99) // 100) / 1e6 AS p50_lag_s,
       max(lag_us) FILTER (WHERE rn = (95 * n + 99) // 100) / 1e6 AS p95_lag_s,
       max(lag_us) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag_us > 600000000) AS late_entries
FROM r GROUP BY ClusterName
"""
