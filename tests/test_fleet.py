"""Restarts, late polls, storms, presets and fleet health, against DuckDB statements and hand-built rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from slowlens import jobs
from slowlens.operators import restarts as RS
from slowlens.plans import storms as SS
from slowlens.schemas import LOG, UPGRADE_SNAPSHOT
from slowlens.session import fresh_dir
from slowlens.sources import log_table as LT

from compare import assert_same, duck, spark_rows

UTC = dt.timezone.utc


def polls(spark, *given):
    """Snapshot rows of one shard from (poll, ids, log length, server start)."""
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("h:1", "", seq, at, at, i, 5, 7, b"GET k", None, None, None, held, started)
            for seq, ids, held, started in given for i in ids]
    return spark.createDataFrame(rows, UPGRADE_SNAPSHOT)


def test_restart_between_polls(spark):
    first, second = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, 2, tzinfo=UTC)
    landed = polls(spark, (1, [0, 1, 2], 3, first), (2, [1, 2, 3, 4], 6, second), (3, [4, 9], 4, second))
    skipped = {(r.id, r.poll_seq, r.server_started_at.day) for r in RS.recover_skipped(landed).collect()}
    assert skipped == {(1, 2, 2), (2, 2, 2)}
    # Poll 2 should start at 0 after the restart; poll 3 starts at or below what is due.
    assert [tuple(r)[2:] for r in RS.loss_causes(landed).collect()] == [(2, True, 1, 1, 0)]


def test_loss_is_split_by_what_the_server_still_held(spark):
    landed = polls(spark, (1, [0], 1, None), (2, [9, 10], 5, None), (3, [20], None, None))
    got = {r.poll_seq: tuple(r)[3:] for r in RS.loss_causes(landed).collect()}
    assert got == {2: (False, 8, 3, 5), 3: (False, 9, 0, 9)}


@pytest.mark.parametrize("block_s", [1, 7, 3600, 10**6])
def test_storms_do_not_depend_on_blocks(spark, block_s):
    start = dt.datetime(2026, 3, 1, 23, 59, 0, tzinfo=UTC)
    # One storm over midnight, a pause of 11 s, and a storm too short to report.
    seconds = [10 * i for i in range(12)] + [121, 122]
    rows = [(start + dt.timedelta(seconds=s), i, 1500, 1.5, "GET k" if i % 2 else "SET k", "h", "c", "", start)
            for i, s in enumerate(seconds)]
    (storm,) = SS.slow_storms(spark.createDataFrame(rows + rows[:3], LOG), block_s=block_s).collect()
    assert (storm.entries, storm.total_ms, storm.max_ms, storm.top_cmd, storm.top_cmd_entries) == (12, 18.0, 1.5, "GET", 6)
    assert (storm.ended_at - storm.started_at).total_seconds() == 110


def storms_one_by_one(rows, gap_s=10, least=10):
    """Storms of log rows found by walking over each shard's distinct entries in order of time."""
    shards = defaultdict(list)
    for at, _, us, _, command, host, _, node in sorted({r[:8] for r in rows if r[5] is not None}, key=lambda r: r[0]):
        runs = shards[host, node]
        if not runs or (at - runs[-1][-1][0]).total_seconds() > gap_s:
            runs.append([])
        runs[-1].append((at, us, command.split(" ")[0]))
    found = []
    for shard, runs in shards.items():
        for run in (r for r in runs if len(r) >= least):
            n, top = min((-k, v) for v, k in Counter(v for _, _, v in run).items())
            us = [us for _, us, _ in run]
            found.append((*shard, run[0][0], run[-1][0], len(run), sum(us) / 1000, max(us) / 1000, top, -n))
    return sorted(found)


@pytest.mark.parametrize("block_s, least", [(1, 10), (45, 3), (300, 10), (3600, 10), (3600, 1)])
def test_storms_equal_a_walk_over_the_entries(spark, block_s, least):
    rng, start, rows = random.Random(block_s), dt.datetime(2026, 3, 1, 22, 50, tzinfo=UTC), []
    for host, node in (("h", "a"), ("h", "b"), ("i", ""), (None, "a")):
        at = start
        for i in range(400):
            at += dt.timedelta(seconds=rng.choice([0, 0, 3, 9, 10, 10, 10, 11 if rng.random() < 0.3 else 2, 300 if rng.random() < 0.2 else 1]))
            us = rng.randrange(1, 9000)
            row = (at, i % 50, us, us / 1000, rng.choice(["GET k", "GET l", "SET k", "DEL", " x"]), host, "c", node)
            # Some entries are delivered again, at another time.
            rows += [(*row, start + dt.timedelta(days=d)) for d in range(rng.choice([1, 1, 1, 3]))]
    expected = storms_one_by_one(rows, least=least)
    assert len(expected) > 5
    got = SS.slow_storms(spark.createDataFrame(rows, LOG), least_entries=least, block_s=block_s).collect()
    assert sorted((r[0], r[1], *[t.replace(tzinfo=UTC) for t in r[2:4]], *r[4:]) for r in got) == expected


def test_storms_read_the_log_once_and_leave_commands_where_they_are(spark, sf_tiny):
    plan = jobs.slow_storms(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert not any("Command#" in line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line)


def test_compacting_for_a_few_columns_keeps_the_groups(spark, odd):
    log = jobs.log_of(spark, odd)
    few = ["RedisHost", "Duration_us", "ExportedAt"]
    assert spark_rows(LT.compact_log(log, few[:2]).orderBy(*few)) == spark_rows(LT.compact_log(log).select(*few).orderBy(*few))


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_fleet_health_agrees_with_the_single_reports(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    health = {r.endpoint: r for r in jobs.fleet_health(spark, tables).collect()}

    def per_endpoint(df, value="count(*)"):
        return {r[0]: r[1] for r in df.groupBy("endpoint").agg({"*": "count"} if value == "count(*)" else {value: "sum"}).collect()}

    def held(name):
        return {e: r[name] for e, r in health.items() if r[name]}

    assert held("new_entries") == per_endpoint(jobs.new_entries(spark, tables))
    assert held("resets") == per_endpoint(jobs.counter_resets(spark, tables))
    assert held("lost_entries") == per_endpoint(jobs.capture_loss(spark, tables), "lost")
    assert held("failed_polls") == per_endpoint(jobs.failed_polls(spark, tables), "failed_polls")
    strangers = {r.endpoint for r in jobs.unregistered_endpoints(spark, tables).collect()}
    assert {e for e, r in health.items() if not r.registered} == strangers
    shards = duck(tables).execute(
        "SELECT endpoint, count(DISTINCT node) FROM slowlog_snapshots WHERE error IS NULL GROUP BY 1").fetchall()
    assert held("shards") == dict(shards)


def test_cycle_reports_what_it_merged(spark, sf_tiny):
    table = fresh_dir(spark, "test-log-table")
    LT.append_log(jobs.log_of(spark, sf_tiny), table)
    first = {r.ClusterName: r for r in jobs.merge_and_report(spark, sf_tiny, table).collect()}
    again = {r.ClusterName: r for r in jobs.merge_and_report(spark, sf_tiny, table).collect()}
    assert sum(r.NewCount for r in first.values()) > 0
    assert all(r.NewCount == 0 for r in again.values())
    assert {n: r.asDict() | {"NewCount": 0} for n, r in first.items()} == {n: r.asDict() for n, r in again.items()}
    assert len(spark_rows(jobs.ingest_to_report(spark, sf_tiny))) == len(first)
