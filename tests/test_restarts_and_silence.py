"""Saved cursors in force, as-of joins, silent shards, and JSON texts with something behind them."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slowlens import jobs
from slowlens.operators.as_of import as_of_join
from slowlens.schemas import ARCHIVE_LINES, CLUSTER_CONFIGS, EXPORTER_STATE, SILENCE, SNAPSHOT
from slowlens.session import fresh_dir
from slowlens.sources.archive import archive_scan
from slowlens.sources.cursors import import_cursors
from slowlens.sources.registry import cluster_registry
from slowlens.streaming import ingest as SI
from slowlens.streaming import silence as SL

import model

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)


@pytest.mark.parametrize("block_s", [1, 60, 10**7])
def test_as_of_join_equals_looking_every_row_up(spark, block_s):
    rng = random.Random(block_s)
    after = lambda: START + dt.timedelta(seconds=rng.randrange(600))
    left = [(rng.choice("abc"), after(), i) for i in range(150)]
    right = [(rng.choice("ab"), at, i) for i, at in enumerate(rng.sample([START + dt.timedelta(seconds=s) for s in range(600)], 40))]
    got = as_of_join(spark.createDataFrame(left, "k string, at timestamp, i long"), spark.createDataFrame(right, "k string, known timestamp, j long"),
                     ["k"], "at", "known", block_s)
    want = {i: max(((known, j) for key, known, j in right if key == k and known <= at), default=(None, None))[1] for k, at, i in left}
    assert {r.i: r.found and r.found.j for r in got.collect()} == want and got.columns == ["k", "at", "i", "found"]


def repeats(tables):
    """Each poll against the cursors loaded from the state files that were there at its time."""
    reg, state = model.registry(model.load(tables, "cluster_configs")), model.load(tables, "exporter_state")
    pods = {(r["deployment"], r["ordinal"]): r["endpoint"] for r in reg if r["redis_host"] and r["endpoint"]}
    files = {}
    for copy in state:
        files.setdefault(pods.get((copy["deployment"], copy["ordinal"])), []).append(copy)
    out = []
    for (endpoint, node), polls in model.polls_by_shard(model.load(tables, "slowlog_snapshots")).items():
        before = None
        for seq in sorted(polls):
            ids = {r["id"] for r in polls[seq]}
            known = [c for c in files.get(endpoint, []) if c["saved_at"] <= min(r["polled_at"] for r in polls[seq])]
            saved = model.imported_cursors(known, reg).get((endpoint, node), -1)
            exported = [ids if max(ids) < x else {i for i in ids if i > x} for x in (saved if before is None else before, saved)]
            out.append((endpoint, node, seq, saved, len(exported[1] - exported[0]), len(exported[0] - exported[1])))
            before = max(ids)
    return sorted(out)


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_restart_repeats_equal_loading_the_files_at_each_poll(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    got = jobs.restart_repeats(spark, tables).collect()
    assert sorted((r.endpoint, r.node, r.poll_seq, r.last_id, r.repeated, r.skipped) for r in got) == repeats(tables)
    assert all((r.saved_at is None) == (r.last_id == -1) for r in got) and any(r.repeated for r in got)


def silences(rows, intervals):
    """Alerts over all landed rows, one shard and one answer after the other."""
    end, polls = max(r["polled_at"] for r in rows), {}
    for r in rows:
        if r["error"] is None:
            polls.setdefault((r["endpoint"], r["node"]), {}).setdefault(r["poll_seq"], []).append((r["landed_at"], r["polled_at"]))
    alerts = []
    for (endpoint, node), answers in polls.items():
        taken = []
        for landed, seq, polled in sorted((min(a)[0], seq, min(p for _, p in a)) for seq, a in answers.items()):
            if not taken or seq > taken[-1][0]:
                taken.append((seq, polled))
        limit = dt.timedelta(seconds=3 * intervals.get(endpoint, 60))
        for (_, at), following in zip(taken, [*[p for _, p in taken[1:]], end], strict=True):
            if following - at > limit:
                alerts.append((endpoint, node, at.replace(tzinfo=None), (at + limit).replace(tzinfo=None)))
    return sorted(alerts)


def intervals_of(tables):
    found = {}
    for r in sorted(model.registry(model.load(tables, "cluster_configs")), key=lambda r: (r["deployment"], r["ordinal"])):
        if r["endpoint"] and r["redis_host"]:
            found.setdefault(r["endpoint"], r["poll_interval_s"] if r["poll_interval_s"] is not None else 60)
    return found


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_silent_shards_equal_a_walk_through_all_answers(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    want = silences(model.load(tables, "slowlog_snapshots"), intervals_of(tables))
    assert sorted(tuple(r) for r in jobs.silent_shards(spark, tables).collect()) == want and want


def test_silence_alerts_across_restarts_and_a_late_answer(spark):
    """Each file is read by a new start of the query. The alert for poll 1 is withdrawn when poll 2 lands late."""
    minute = lambda m: START + dt.timedelta(minutes=m)
    files = [
        [("a:1", "", 1, 0, 0), ("b:1", "", 1, 0, 0)], [("b:1", "", 5, 4, 4)], [("b:1", "", 6, 5, 5)], [("a:1", "", 2, 2, 6), ("b:1", "", 7, 6, 6)],
    ]
    landing, out, chk = tempfile.mkdtemp(prefix="silence-"), fresh_dir(spark, "silence"), fresh_dir(spark, "silence-checkpoint")
    registry = cluster_registry(spark.createDataFrame([], CLUSTER_CONFIGS))
    names, seen, counts = [f.name for f in SNAPSHOT.fields], [], []
    for i, file in enumerate(files):
        rows = [dict(dict.fromkeys(names), endpoint=e, node=n, poll_seq=seq, polled_at=minute(polled), landed_at=minute(landed), id=seq)
                for e, n, seq, polled, landed in file]
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
            (f.name, {"string": pa.string(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC"), "binary": pa.binary()}[f.dataType.simpleString()])
            for f in SNAPSHOT.fields])), os.path.join(landing, f"{i}.parquet"))
        SL.start_silence_alerts(SI.snapshot_stream(spark, landing), registry, out, chk).awaitTermination()
        seen.append(sorted((r.endpoint, r.last_answer_at.minute, r.alert_at.minute) for r in SL.standing_alerts(spark, out).collect()))
        counts.append(spark.read.schema(SILENCE).parquet(f"{out}/batch=*/alerts").count())
    assert seen == [[], [("a:1", 0, 3), ("b:1", 0, 3)], [("a:1", 0, 3), ("b:1", 0, 3)], [("a:1", 2, 5), ("b:1", 0, 3)]]
    assert counts == [0, 2, 2, 4]


RECORD = {"id": 7, "timestamp": "2026-03-02T00:00:00+00:00", "duration_us": 5, "duration_ms": 0.005, "command": "GET k", "redis_host": "h",
          "cluster_name": "c", "exported_at": "2026-03-02T00:01:00+00:00"}
#: Made-up damage: what follows a JSON text, or what is missing from it.
BEHIND = ["{text}{text}", "{text},{text}", "{text} x", "{text}] x", "{text}}} x", "{text}//", "{text}null"]


def test_joined_and_cut_archive_lines_are_quarantined(spark):
    line = json.dumps(RECORD)
    good = [line, f"  {line}\t", line[:-1] + ', "other": 1, "other": 2}']
    bad = [b.format(text=line) for b in BEHIND] + [line[:-1], line[1:]]
    jobs.use_utc(spark)
    records, damaged = archive_scan(spark.createDataFrame([("f", i, text) for i, text in enumerate(good + bad)], ARCHIVE_LINES))
    assert sorted(r.line_no for r in records.collect()) == [0, 1, 2]
    assert sorted(r.line_no for r in damaged.collect()) == list(range(3, 3 + len(bad)))


def test_joined_and_cut_registries_and_cursors_give_no_rows(spark):
    jobs.use_utc(spark)
    clusters = '[{"CACHE_HOST": "h", "CACHE_PORT": 1}]'
    texts = [clusters, f" {clusters}\n"] + [b.format(text=clusters) for b in BEHIND] + [clusters[:-1], '{"CACHE_HOST": "h"}']
    configs = spark.createDataFrame([(f"d{i}", START, text) for i, text in enumerate(texts)], CLUSTER_CONFIGS)
    registry = cluster_registry(configs)
    assert sorted(r.deployment for r in registry.collect()) == ["d0", "d1"]
    for body in ('{"last_id": 5}', '{"nodes": {"": 5}}'):
        state = lambda text: spark.createDataFrame([("p", "d0", 0, START, text)], EXPORTER_STATE)
        assert [r.last_id for r in import_cursors(state(f"{body} "), registry).collect()] == [5]
        for text in [b.format(text=body) for b in BEHIND] + [body[:-1]]:
            assert import_cursors(state(text), registry).isEmpty(), text
