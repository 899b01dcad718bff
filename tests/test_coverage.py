"""The audit of entry ids against a plain count of every id."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slowlens import jobs
from slowlens.plans import coverage as CV
from slowlens.schemas import LOG

import model

UTC = dt.timezone.utc


def covered(table, archived, landed):
    """Each id of each life looked up one by one. Entries are (host, node, id, time, duration, export time)."""
    merged: dict = {}
    for store, rows in ((0, table), (1, archived)):
        for r in rows:
            first, held = merged.get(r[:5], (r[5], set()))
            merged[r[:5]] = (min(first, r[5]), held | {store})
    entries = [(k[:2], at, k[2], held) for k, (at, held) in merged.items()] + [(r[:2], r[5], r[2], {2}) for r in landed]
    shards = defaultdict(lambda: defaultdict(list))
    for shard, at, i, held in entries:
        shards[shard][at].append((i, held))
    out = []
    for shard, batches in shards.items():
        lives, before = [defaultdict(set)], None
        for at in sorted(batches):
            top = max(i for i, _ in batches[at])
            if before is not None and top < before:
                lives.append(defaultdict(set))
            before = top
            for i, held in batches[at]:
                lives[-1][i] |= held
        for life, ids in enumerate(lives):
            for i in range(0 if life else min(ids), max(ids) + 1):
                flags = tuple(store in ids.get(i, ()) for store in range(3))
                if out and out[-1][:3] == (*shard, life) and out[-1][5:] == flags and out[-1][4] == i - 1:
                    out[-1] = (*out[-1][:4], i, *flags)
                else:
                    out.append((*shard, life, i, i, *flags))
    return sorted(out)


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_coverage_of_the_tables(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    table = [(r["RedisHost"], r["Node"], r["SlowlogId"], r["TimeGenerated"].replace(tzinfo=UTC), r["Duration_us"], r["ExportedAt"].replace(tzinfo=UTC))
             for r in model.load(tables, "slow_log")]
    records = [model.valid_archive_line(r["line"]) for r in model.load(tables, "archive_lines")]
    archived = [(r["redis_host"], r.get("node", ""), r["id"], model.parse_iso(r["timestamp"]), r["duration_us"], model.parse_iso(r["exported_at"]))
                for r in records if r]
    names = model.labels(model.registry(model.load(tables, "cluster_configs")))
    new, _, _ = model.cursor_rule(model.load(tables, "slowlog_snapshots"))
    landed = [(model.label_of(r["endpoint"], names)[0], r["node"], r["id"], None, None, r["polled_at"].replace(tzinfo=UTC)) for r in new]
    expected = covered(table, archived, landed)
    assert any(not any(r[5:]) for r in expected)
    assert sorted(tuple(r) for r in jobs.id_coverage(spark, tables).collect()) == expected


@pytest.mark.parametrize("per_block", [1, 7, 1 << 16])
def test_coverage_does_not_depend_on_blocks(spark, per_block):
    rng, start = random.Random(per_block), dt.datetime(2026, 3, 1, 20, tzinfo=UTC)
    stores = [[], [], []]
    for node in ("a:1", "b:1"):
        top = 40
        for poll in range(40):
            # Now and then the server restarts, also right at midnight.
            top = rng.randrange(12) if rng.random() < 0.2 else top + rng.randrange(9)
            at = start + dt.timedelta(minutes=15 * poll)
            for i in range(max(0, top - 4), top + 1):
                for store in rng.sample(range(3), rng.randrange(3)):
                    stores[store].append(("h", node, i, at - dt.timedelta(seconds=i), 5, at + dt.timedelta(minutes=15 * rng.randrange(2))))
    frames = [spark.createDataFrame([(t, i, us, us / 1000, "GET k", h, "c", n, at) for h, n, i, t, us, at in rows], LOG) for rows in stores]
    assert sorted(tuple(r) for r in CV.id_coverage(*frames, per_block=per_block).collect()) == covered(*stores)


def test_coverage_of_nothing(spark):
    none = spark.createDataFrame([], LOG)
    assert CV.id_coverage(none, none, none).isEmpty()


def test_coverage_of_rows_with_nulls(spark):
    """Null ids of a life form one range of their own; rows without a host or an export time count nowhere."""
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    later = at + dt.timedelta(hours=1)
    given = [[("h", None, at), ("h", None, later), ("h", 3, at), ("h", 4, at), ("h", 4, later), ("h", 1, later), (None, 1, at), ("h", 9, None)],
             [("h", None, later), ("h", 4, at), ("g", None, at), ("g", 7, at)],
             [("h", None, at), ("h", 6, at), ("h", 6, at), ("h", 2, later)]]
    frames = [spark.createDataFrame([(at, i, 5, 0.005, "GET k", host, "c", "n", exported) for host, i, exported in rows], LOG) for rows in given]
    assert {(r.RedisHost, *tuple(r)[2:]) for r in CV.id_coverage(*frames).collect()} == {
        ("g", 0, 7, 7, False, True, False), ("h", 0, None, None, True, True, True), ("h", 0, 3, 3, True, False, False),
        ("h", 0, 4, 4, True, True, False), ("h", 0, 5, 5, False, False, False), ("h", 0, 6, 6, False, False, True),
        ("h", 1, 0, 0, False, False, False), ("h", 1, 1, 1, True, False, False), ("h", 1, 2, 2, False, False, True)}


@pytest.fixture
def fixed_plans(spark):
    """Plans that show before they run which shuffles they share."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_batches_are_shuffled_once(spark, sf_tiny, fixed_plans):
    entries = jobs.log_of(spark, sf_tiny).select(*CV.SHARD, "ExportedAt", F.col("SlowlogId").alias("id"))
    plan = CV.counter_lives(entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_ids_are_shuffled_once(spark, sf_tiny, fixed_plans):
    plan = jobs.id_coverage(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    # Once lives are known, the ids are shuffled by block, and then only their ranges by life.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*life#", plan)) == 2


def test_rows_of_an_id_may_spill(spark, sf_tiny, fixed_plans):
    """Frames that slide along with the rows are kept on the heap, so an id that occurs very often would fill it."""
    plan = jobs.id_coverage(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    frames = set(re.findall(r"specifiedwindowframe\((\w+, [^,]+, [^)]+\)?)\)", plan))
    assert frames and not [f for f in frames if f.startswith("RangeFrame") and "unboundedpreceding" not in f]
