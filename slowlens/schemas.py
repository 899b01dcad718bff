"""Declared schemas of every table the library reads or writes.

Nothing is ever inferred: sources are read with these schemas so that a
missing or drifting column fails loudly (or is filled explicitly) instead of
silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per entry per poll reply, as landed by the collector.
SNAPSHOT = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("poll_seq", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("command", T.BinaryType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Raw entry columns carried unchanged through deduplication and the cursor rule.
ENTRY_COLUMNS = [
    "endpoint",
    "node",
    "poll_seq",
    "polled_at",
    "id",
    "start_time",
    "duration",
    "command",
    "client_addr",
    "client_name",
]

# The shared log table the reports read: exactly these nine columns.
LOG = T.StructType(
    [
        T.StructField("TimeGenerated", T.TimestampType()),
        T.StructField("SlowlogId", T.LongType()),
        T.StructField("Duration_us", T.LongType()),
        T.StructField("Duration_ms", T.DoubleType()),
        T.StructField("Command", T.StringType()),
        T.StructField("RedisHost", T.StringType()),
        T.StructField("ClusterName", T.StringType()),
        T.StructField("Node", T.StringType()),
        T.StructField("ExportedAt", T.TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG.fields]

# On disk the log table also carries its partition column.
LOG_PARTITIONED = T.StructType(LOG.fields + [T.StructField("event_date", T.DateType())])

# One archive record, as written to and read from the JSON-lines archive.
ARCHIVE_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("duration_us", T.LongType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("command", T.StringType()),
        T.StructField("redis_host", T.StringType()),
        T.StructField("cluster_name", T.StringType()),
        T.StructField("exported_at", T.StringType()),
        T.StructField("node", T.StringType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_RECORD.fields]

# Archive files read as text, one row per line.
ARCHIVE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Deployment cluster lists: a JSON array per deployment.
CLUSTER_CONFIGS = T.StructType(
    [
        T.StructField("deployment", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("clusters_json", T.StringType()),
    ]
)

# Saved cursor files of the exporter pods.
EXPORTER_STATE = T.StructType(
    [
        T.StructField("state_path", T.StringType()),
        T.StructField("deployment", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Flattened cursors: one row per shard ('' for a single endpoint).
CURSOR = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("last_poll_seq", T.LongType()),
    ]
)

# One row per cluster entry of a deployment, settings coerced and defaulted.
REGISTRY = T.StructType(
    [
        T.StructField("deployment", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("redis_host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("cluster_name", T.StringType()),
        T.StructField("policy", T.StringType()),
        T.StructField("sharded", T.BooleanType()),
        T.StructField("ssl_verify", T.BooleanType()),
        T.StructField("poll_interval_s", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("has_access_key", T.BooleanType()),
    ]
)

# Counter-reset report rows.
RESET = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("poll_seq", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)

# A change in the alerts of silent shards: raised, or withdrawn after a late answer.
SILENCE = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("last_answer_at", T.TimestampType()),
        T.StructField("alert_at", T.TimestampType()),
        T.StructField("raised", T.BooleanType()),
    ]
)

# Stored latency summaries: a mergeable sketch of durations per cluster and hour.
LATENCY_SUMMARY = T.StructType(
    [
        T.StructField("ClusterName", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("Count", T.LongType()),
        T.StructField("durations", T.BinaryType()),
    ]
)

# Stored keyword index: entries per word, cluster and day.
KEYWORD_INDEX = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("ClusterName", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("entries", T.LongType()),
    ]
)

# Stored sets of commands: a sketch per cluster and day.
COMMAND_SETS = T.StructType(
    [
        T.StructField("ClusterName", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("commands", T.BinaryType()),
    ]
)

# Counters of the most frequent full commands.
COMMAND_COUNTS = T.StructType([T.StructField("Command", T.StringType()), T.StructField("Count", T.LongType())])

# Which files of the clustered log table hold rows of a cluster and hour.
FILE_INDEX = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("ClusterName", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("file", T.StringType()),
        T.StructField("entries", T.LongType()),
    ]
)

# Snapshots that also carry the server's own log length and start time.
UPGRADE_SNAPSHOT = T.StructType(
    SNAPSHOT.fields
    + [T.StructField("log_length", T.LongType()), T.StructField("server_started_at", T.TimestampType())]
)

TABLE_SCHEMAS = {
    "slowlog_snapshots": SNAPSHOT,
    "upgrade_snapshots": UPGRADE_SNAPSHOT,
    "slow_log": LOG,
    "archive_lines": ARCHIVE_LINES,
    "cluster_configs": CLUSTER_CONFIGS,
    "exporter_state": EXPORTER_STATE,
}
