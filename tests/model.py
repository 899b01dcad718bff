"""Plain-Python models of the ingestion rules, used to check the Spark jobs.

They loop over rows one at a time, the way a single exporter process would,
so they are slow but easy to trust.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ENTRY = ["endpoint", "node", "poll_seq", "polled_at", "id", "start_time", "duration", "command", "client_addr", "client_name"]


def load(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(r.items())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def polls_by_shard(rows: list[dict]) -> dict:
    """shard -> poll_seq -> rows, for successful rows with an id."""
    shards: dict = defaultdict(lambda: defaultdict(list))
    for r in distinct(rows):
        if r["error"] is None and r["id"] is not None:
            shards[(r["endpoint"], r["node"])][r["poll_seq"]].append(r)
    return shards


def cursor_rule(rows: list[dict], seeds: dict | None = None):
    """Sequential cursor rule. Returns (new rows, resets, final cursors)."""
    seeds = seeds or {}
    new, resets, final = [], [], {}
    for shard, polls in polls_by_shard(rows).items():
        c = seeds.get(shard, -1)
        last_seq = None
        for seq in sorted(polls):
            batch = polls[seq]
            m = max(r["id"] for r in batch)
            if m < c:
                resets.append((shard[0], shard[1], seq, m, c))
                new.extend(batch)
            else:
                new.extend(r for r in batch if r["id"] > c)
            c = m
            last_seq = seq
        final[shard] = (c, last_seq)
    return new, resets, final


def _int_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def registry(configs: list[dict]) -> list[dict]:
    out = []
    for c in configs:
        try:
            items = json.loads(c["clusters_json"])
        except (ValueError, TypeError):
            continue
        if not isinstance(items, list):
            continue
        for i, it in enumerate(items):
            it = it if isinstance(it, dict) else {}
            host = it.get("CACHE_HOST") or ""
            host = host if isinstance(host, str) else json.dumps(host)
            port = _int_text(it["CACHE_PORT"]) if "CACHE_PORT" in it else 10000
            name = it["CACHE_CLUSTER_NAME"] if "CACHE_CLUSTER_NAME" in it else host
            policy = it.get("CACHE_CLUSTER_POLICY", "enterprise")
            ssl = it.get("CACHE_SSL_VERIFY", True)
            ssl_text = json.dumps(ssl) if not isinstance(ssl, str) else ssl
            out.append(
                {
                    "deployment": c["deployment"],
                    "ordinal": i,
                    "endpoint": f"{host}:{port}" if port is not None else None,
                    "redis_host": host,
                    "port": port,
                    "cluster_name": name,
                    "policy": policy,
                    "sharded": policy == "oss",
                    "ssl_verify": ssl_text.lower() != "false",
                    "poll_interval_s": _int_text(it["POLL_INTERVAL_SECONDS"]) if "POLL_INTERVAL_SECONDS" in it else 60,
                    "batch_size": _int_text(it["SLOWLOG_BATCH_SIZE"]) if "SLOWLOG_BATCH_SIZE" in it else 128,
                    "has_access_key": bool(it.get("CACHE_ACCESS_KEY")),
                }
            )
    return out


def labels(reg: list[dict]) -> dict:
    best = {}
    for r in sorted(reg, key=lambda r: (r["deployment"], r["ordinal"])):
        if r["redis_host"] and r["endpoint"] and r["endpoint"] not in best:
            best[r["endpoint"]] = (r["redis_host"], r["cluster_name"])
    return best


def label_of(endpoint: str, lab: dict) -> tuple[str, str]:
    if endpoint in lab:
        return lab[endpoint]
    host = endpoint.rsplit(":", 1)[0] if ":" in endpoint else endpoint
    return host, host


def imported_cursors(state: list[dict], reg: list[dict]) -> dict:
    latest = {}
    for s in state:
        cur = latest.get(s["state_path"])
        if cur is None or s["saved_at"] > cur["saved_at"]:
            latest[s["state_path"]] = s
    pods = {(r["deployment"], r["ordinal"]): r["endpoint"] for r in reg if r["redis_host"] and r["endpoint"]}
    found: dict = {}
    for s in latest.values():
        ep = pods.get((s["deployment"], s["ordinal"]))
        if ep is None:
            continue
        try:
            body = json.loads(s["body"])
        except (ValueError, TypeError):
            continue
        pairs = []
        def is_int(v):
            return isinstance(v, int) and not isinstance(v, bool)

        if isinstance(body, dict) and isinstance(body.get("nodes"), dict):
            # A map with any non-integer cursor is not of the shape: nothing.
            nodes = body["nodes"]
            pairs = list(nodes.items()) if all(is_int(v) for v in nodes.values()) else []
        elif isinstance(body, dict) and isinstance(body.get("last_id"), int) and not isinstance(body.get("last_id"), bool):
            pairs = [("", body["last_id"])]
        for node, n in pairs:
            key = (ep, node)
            if key not in found or s["saved_at"] > found[key][1]:
                found[key] = (n, s["saved_at"])
    return {k: v[0] for k, v in found.items()}


def iso_seconds(epoch: int) -> str:
    return dt.datetime.fromtimestamp(epoch, UTC).isoformat()


def archive_record(r: dict, lab: dict) -> dict:
    host, name = label_of(r["endpoint"], lab)
    us = r["duration"] or 0
    cmd = r["command"]
    return {
        "id": r["id"],
        "timestamp": iso_seconds(r["start_time"] or 0),
        "duration_us": us,
        "duration_ms": us / 1000,
        "command": cmd.decode("utf-8", "replace") if cmd is not None else "",
        "redis_host": host,
        "cluster_name": name,
        "exported_at": r["polled_at"].astimezone(UTC).isoformat(),
        "node": r["node"] or None,
    }


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$")


def valid_archive_line(line: str):
    """The parsed object when the line is a valid archive record, else None."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for k in ("id", "duration_us"):
        if not isinstance(obj.get(k), int) or isinstance(obj.get(k), bool):
            return None
    for k in ("timestamp", "command", "redis_host", "cluster_name", "exported_at"):
        if not isinstance(obj.get(k), str):
            return None
    dm = obj.get("duration_ms")
    if not isinstance(dm, (int, float)) or isinstance(dm, bool):
        return None
    if "node" in obj and not isinstance(obj["node"], str):
        return None
    if not ISO.match(obj["timestamp"]) or not ISO.match(obj["exported_at"]):
        return None
    return obj


def parse_iso(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def stream_rule(rows: list[dict]):
    """The streaming cursor rule: polls in landing order, late polls add nothing.

    Returns (emitted rows, reset alerts).
    """
    emitted, alerts = [], []
    for shard, polls in polls_by_shard(rows).items():
        order = sorted(polls, key=lambda seq: (min(r["landed_at"] for r in polls[seq]), seq))
        c, last = -1, None
        for seq in order:
            if last is not None and seq <= last:
                continue
            batch = polls[seq]
            m = max(r["id"] for r in batch)
            if m < c:
                alerts.append((shard[0], shard[1], seq, m, c))
                emitted.extend(batch)
            else:
                emitted.extend(r for r in batch if r["id"] > c)
            c, last = m, seq
    return emitted, alerts
