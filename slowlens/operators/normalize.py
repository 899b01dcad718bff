"""Labelling and normalization: raw entries to archive records and log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowlens.functions.columns import decode_command, epoch_seconds_to_ts, iso_micros, iso_seconds
from slowlens.operators.cursor_rule import distinct_rows, successful
from slowlens.sources.registry import endpoint_labels

# Largest dimension table broadcast to every task; beyond it a shuffle join is used.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join a fact table with a small dimension, broadcasting only below a row bound.

    The dimension's size is measured (a small job over a small table) before
    it is broadcast; a larger one takes an ordinary shuffle join.
    """
    if dim.count() <= BROADCAST_MAX_ROWS:
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)


def _host_of(endpoint: Column) -> Column:
    """Text before the last ':' of an endpoint (all of it when there is none)."""
    return F.when(endpoint.contains(":"), F.regexp_extract(endpoint, r"^(.*):[^:]*$", 1)).otherwise(endpoint)


def label_clusters(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``redis_host`` and ``cluster_name`` from the registry entry of each endpoint.

    An endpoint no deployment lists is labelled with its own host for both.
    """
    labels = endpoint_labels(registry).select(
        "endpoint", F.col("redis_host").alias("_lh"), F.col("cluster_name").alias("_ln")
    )
    joined = join_dimension(rows, labels, "endpoint", "left")
    found = F.col("_lh").isNotNull()
    host = F.when(found, F.col("_lh")).otherwise(_host_of(F.col("endpoint")))
    name = F.when(found, F.col("_ln")).otherwise(_host_of(F.col("endpoint")))
    return joined.withColumn("redis_host", host).withColumn("cluster_name", name).drop("_lh", "_ln")


def labelled_rows(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct rows of successful polls, labelled with host and cluster name."""
    rows = successful(distinct_rows(snapshots))
    return label_clusters(rows, registry).select("endpoint", "node", "poll_seq", "id", "redis_host", "cluster_name")


def archive_records(labelled: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Labelled entries to archive records, optionally led by ``keys`` columns.

    ISO UTC times (``exported_at`` keeps microseconds unless they are zero),
    milliseconds, the command decoded as UTF-8 with one U+FFFD per bad
    sequence, and ``node`` null for a single endpoint so that the key is left
    out of the JSON line.
    """
    duration_us = F.coalesce(F.col("duration"), F.lit(0)).cast("long")
    return labelled.select(
        *keys,
        F.col("id").cast("long").alias("id"),
        iso_seconds(epoch_seconds_to_ts("start_time")).alias("timestamp"),
        duration_us.alias("duration_us"),
        (duration_us / F.lit(1000.0)).alias("duration_ms"),
        decode_command("command").alias("command"),
        F.col("redis_host"),
        F.col("cluster_name"),
        iso_micros("polled_at").alias("exported_at"),
        F.when(F.col("node") == "", F.lit(None).cast("string")).otherwise(F.col("node")).alias("node"),
    )


def normalize_entries(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Every successful distinct row as an archive record, led by endpoint and poll."""
    rows = label_clusters(successful(distinct_rows(snapshots)), registry)
    return archive_records(rows, keys=("endpoint", "poll_seq"))


def log_rows_from_entries(labelled: DataFrame) -> DataFrame:
    """Labelled entries straight to the nine log columns (the archive's values, typed)."""
    duration_us = F.coalesce(F.col("duration"), F.lit(0)).cast("long")
    return labelled.select(
        epoch_seconds_to_ts("start_time").alias("TimeGenerated"),
        F.col("id").cast("long").alias("SlowlogId"),
        duration_us.alias("Duration_us"),
        (duration_us / F.lit(1000.0)).alias("Duration_ms"),
        decode_command("command").alias("Command"),
        F.col("redis_host").alias("RedisHost"),
        F.col("cluster_name").alias("ClusterName"),
        F.coalesce(F.col("node"), F.lit("")).alias("Node"),
        F.col("polled_at").alias("ExportedAt"),
    )
