"""Cursor tables: import the exporter pods' saved state files and write them back.

A state file holds ``{"last_id": n}`` for a single endpoint or
``{"nodes": {"host:port": n, ...}}`` for a sharded cluster. The pod's ordinal
is the position of its cluster in the deployment's cluster list, which gives
the endpoint. Flattened, a cursor is ``(endpoint, node, last_id,
last_poll_seq)`` with node ``''`` for a single endpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlens.functions.columns import one_json_value
from slowlens.schemas import CURSOR

VERSIONED_CURSOR = T.StructType(CURSOR.fields + [T.StructField("version", T.LongType())])

STATE_BODY = "struct<last_id: bigint, nodes: map<string, bigint>>"


def latest_state_copies(state: DataFrame) -> DataFrame:
    """For each state file, only the copy saved last (even if it is damaged)."""
    best = state.groupBy("state_path").agg(
        F.max_by(F.struct("deployment", "ordinal", "saved_at", "body"), "saved_at").alias("_s")
    )
    return best.select("state_path", "_s.*")


def located_copies(state: DataFrame, registry: DataFrame) -> DataFrame:
    """Copies of state files as ``endpoint, state_path, saved_at, state``; a body in neither shape has a null state.

    Copies of pods whose ordinal has no cluster entry, or one with an empty host, are left out.
    """
    pods = registry.where((F.col("redis_host") != "") & F.col("endpoint").isNotNull()).select("deployment", "ordinal", "endpoint")
    parsed = F.from_json(one_json_value("body"), STATE_BODY).alias("state")
    return state.select("deployment", "ordinal", "state_path", "saved_at", parsed).join(pods, ["deployment", "ordinal"]).select(
        "endpoint", "state_path", "saved_at", "state")


def saved_cursor(state: Column, node: Column) -> Column:
    """A shard's cursor in a parsed state body, or null."""
    return F.when(state["nodes"].isNotNull(), F.element_at(state["nodes"], node)).when(node == "", state["last_id"])


def import_cursors(state: DataFrame, registry: DataFrame) -> DataFrame:
    """Cursor rows from the latest copy of every state file.

    Bodies in neither shape (empty, cut short, not JSON, wrong types) give no
    rows; so do pods whose ordinal has no cluster entry or an empty host. When
    two files give the same (endpoint, node), the later save wins.
    ``last_poll_seq`` is -1: imported cursors predate every landed poll.
    """
    parsed = located_copies(latest_state_copies(state), registry)
    nodes = F.when(F.col("state.nodes").isNull(), F.array(F.lit(""))).otherwise(F.map_keys("state.nodes"))
    located = parsed.select("endpoint", "saved_at", "state", F.explode(nodes).alias("node"))
    located = located.withColumn("last_id", saved_cursor(F.col("state"), F.col("node"))).where(F.col("last_id").isNotNull())
    best = located.groupBy("endpoint", "node").agg(F.max_by("last_id", "saved_at").alias("last_id"))
    return best.select("endpoint", "node", "last_id", F.lit(-1).cast("long").alias("last_poll_seq"))


def _json_string(c):
    """A string as a JSON string literal, quoted and escaped by the JSON writer."""
    text = F.to_json(F.array(c))
    return F.substring(text, F.lit(2), F.length(text) - 2)


def cursor_documents(cursors: DataFrame) -> DataFrame:
    """One state document per endpoint, in the shape the exporter reads.

    ``{"last_id": n}`` when the endpoint's only node is ``''``, otherwise
    ``{"nodes": {...}}`` over its non-empty nodes in ascending order. JSON text
    uses ``', '`` and ``': '`` as separators. A cluster has at most a few
    hundred shards, so one endpoint's cursors fit in one row.
    """
    grouped = cursors.groupBy("endpoint").agg(
        F.sort_array(F.collect_list(F.struct("node", "last_id"))).alias("_c")
    )
    shards = F.filter(F.col("_c"), lambda x: x["node"] != "")
    pairs = F.transform(
        shards,
        lambda x: F.concat(
            _json_string(x["node"]),
            F.lit(": "),
            x["last_id"].cast("string"),
        ),
    )
    single_id = F.filter(F.col("_c"), lambda x: x["node"] == "")[0]["last_id"]
    body = F.when(
        F.size(shards) == 0,
        F.concat(F.lit('{"last_id": '), single_id.cast("string"), F.lit("}")),
    ).otherwise(F.concat(F.lit('{"nodes": {'), F.array_join(pairs, ", "), F.lit("}}")))
    return grouped.select("endpoint", body.alias("body"))


def write_cursor_table(cursors: DataFrame, root: str, version: int | None = None) -> int:
    """Append a new version of the cursor table under ``root``; return the version.

    Versions are ``version=`` partitions added by an append, so nothing is
    ever deleted and a failed write leaves the previous version in force.
    Readers take the newest version (``read_cursor_table``).
    """
    v = int(time.time() * 1_000_000) if version is None else int(version)
    out = cursors.select([F.col(f.name).cast(f.dataType) for f in CURSOR.fields]).withColumn(
        "version", F.lit(v).cast("long")
    )
    out.write.mode("append").partitionBy("version").parquet(root)
    return v


def read_cursor_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a cursor table, as one row per (endpoint, node)."""
    versions = spark.read.schema(VERSIONED_CURSOR).parquet(root)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).select(*[f.name for f in CURSOR.fields])
