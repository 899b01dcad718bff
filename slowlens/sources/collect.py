"""Poll every cluster's slow log and land the replies as snapshot rows.

Two distributed steps over the registry:

1. **Discover.** One task per slice of clusters finds the shards to poll:
   every primary when the policy is exactly ``oss``, otherwise the endpoint
   itself (node ``''``). A failed discovery lands one row with ``error`` set
   and node ``''``.
2. **Fetch.** The shard list is spread over tasks by (endpoint, node); each
   task reads its shards' newest ``batch_size`` entries. A failed shard lands
   one row with ``error`` set; the other shards go on.

The network client is the caller's: ``connect(settings)`` receives one
registry row as a dict (host, port, TLS setting and any extra columns the
caller adds, such as credentials looked up per cluster) and returns an object
with ``primaries() -> list[str]`` (``host:port`` of each primary) and
``slowlog(node, count) -> list[dict]`` (entries newest first, each with
``id``, ``start_time``, ``duration``, ``command`` and optionally
``client_addr`` and ``client_name``). Land the result before using it: a
retried task polls again.
"""

from __future__ import annotations

import sys
import datetime as dt
import json
import math
from collections.abc import Callable, Collection, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlens.schemas import SNAPSHOT

# Functions of this module run in Python workers; ship them by value so the
# workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDED_POLICY = "oss"

SHARDS = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("settings", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
    ]
)


class SlowlogClient(Protocol):
    def primaries(self) -> list[str]: ...

    def slowlog(self, node: str | None, count: int) -> list[dict]: ...


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _plain(v: Any) -> Any:
    """A pandas/numpy cell as a plain JSON value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _settings_json(row: dict) -> str:
    return json.dumps({k: _plain(v) for k, v in row.items()})


def _discover(connect: Callable[[dict], SlowlogClient], discovery_settings: Collection[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            out = []
            for row in pdf.to_dict("records"):
                row = json.loads(_settings_json(row))
                settings = json.dumps({k: v for k, v in row.items() if k not in discovery_settings})
                if row.get("policy") != SHARDED_POLICY:
                    out.append((row["endpoint"], "", row["batch_size"], settings, None, None))
                    continue
                try:
                    nodes = list(connect(row).primaries())
                except Exception as exc:  # a failed discovery lands as one error row
                    out.append((row["endpoint"], "", row["batch_size"], settings, f"{exc}", _now()))
                    continue
                out.extend((row["endpoint"], n, row["batch_size"], settings, None, None) for n in nodes)
            yield pd.DataFrame(out, columns=[f.name for f in SHARDS.fields])

    return run


def _entry_row(endpoint: str, node: str, seq: int, polled_at: dt.datetime, e: dict) -> tuple:
    cmd = e.get("command")
    if isinstance(cmd, (list, tuple)):
        cmd = b" ".join(c if isinstance(c, bytes) else str(c).encode() for c in cmd)
    elif isinstance(cmd, str):
        cmd = cmd.encode()
    return (
        endpoint,
        node,
        seq,
        polled_at,
        None,
        e.get("id"),
        e.get("start_time"),
        e.get("duration"),
        cmd,
        e.get("client_addr"),
        e.get("client_name"),
        None,
    )


def _failed_row(endpoint: str, node: str, seq: int, polled_at, error: str) -> tuple:
    """One snapshot row for a failed poll: entry fields null, ``error`` set."""
    return (endpoint, node, seq, polled_at, None, None, None, None, None, None, None, error)


def _fetch(connect: Callable[[dict], SlowlogClient], poll_seq: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients: dict[tuple, Any] = {}
        for pdf in frames:
            out = []
            for row in pdf.to_dict("records"):
                endpoint, node = row["endpoint"], row["node"]
                if row["error"] is not None:
                    out.append(_failed_row(endpoint, node, poll_seq, row["polled_at"], row["error"]))
                    continue
                polled_at = _now()
                try:
                    own = row.get("shard")
                    client = clients.get((endpoint, own))
                    if client is None:
                        client = clients[endpoint, own] = connect(json.loads(row["settings"]) | {"shard": own})
                    entries = client.slowlog(node or None, int(row["batch_size"]))
                except Exception as exc:  # one failed shard lands as one error row
                    out.append(_failed_row(endpoint, node, poll_seq, polled_at, f"{exc}"))
                    continue
                out.extend(_entry_row(endpoint, node, poll_seq, polled_at, e) for e in entries)
            yield pd.DataFrame(out, columns=[f.name for f in SNAPSHOT.fields])

    return run


def collect(
    registry: DataFrame,
    connect: Callable[[dict], SlowlogClient],
    poll_seq: int,
    shard_partitions: int | None = None,
    shard_settings: DataFrame | None = None,
    discovery_settings: Collection[str] = (),
) -> DataFrame:
    """One poll of every valid registry entry, as snapshot rows.

    ``registry`` is the output of ``cluster_registry`` (entries with a
    ``problem`` should be filtered out first) plus any extra columns
    ``connect`` needs. An endpoint that several entries name is polled once, with the
    settings of the least deployment and then ordinal. ``shard_settings``, one
    row of ``endpoint``, ``node`` and a text ``shard``, holds what only one
    shard's client needs (as ``shard`` among its settings). The registry columns
    named in ``discovery_settings`` are given to the client that lists the
    shards, but not repeated for each shard. ``landed_at`` is left null for the
    landing step to set.
    """
    n = shard_partitions or registry.sparkSession.sparkContext.defaultParallelism
    # Spread before discovery: the registry is small and often comes as one partition.
    clusters = registry.where(F.col("endpoint").isNotNull() & (F.col("redis_host") != "")).repartition(n, "endpoint")
    chosen = F.min_by(F.struct(*registry.columns), F.struct("deployment", "ordinal")).alias("_chosen")
    clusters = clusters.groupBy("endpoint").agg(chosen).select("_chosen.*")
    clusters = clusters.withColumn("batch_size", F.coalesce(F.col("batch_size"), F.lit(128)))
    shards = clusters.mapInPandas(_discover(connect, frozenset(discovery_settings)), SHARDS)
    if shard_settings is not None:
        shards = shards.join(shard_settings.select("endpoint", "node", "shard"), ["endpoint", "node"], "left")
    spread = shards.repartition(n, "endpoint", "node")
    return spread.mapInPandas(_fetch(connect, poll_seq), SNAPSHOT)


def land(snapshots: DataFrame, path: str, landed_at: dt.datetime | None = None) -> None:
    """Append one poll's rows to the landing folder, stamped with the landing time."""
    when = landed_at or _now()
    snapshots.withColumn("landed_at", F.lit(when).cast("timestamp")).write.mode("append").parquet(path)
