"""Turnover of commands, the most frequent commands of a stream, and the clustered layout of the log table."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from slowlens import jobs
from slowlens.plans import turnover as TO
from slowlens.schemas import COMMAND_COUNTS, LOG
from slowlens.session import fresh_dir
from slowlens.sources import log_layout as LL
from slowlens.sources import log_table as LT
from slowlens.sources.tables import read_log
from slowlens.streaming import hot_commands as HC
from slowlens.streaming import trends as ST

import model
from compare import duck

UTC = dt.timezone.utc


def log_rows(spark, rows):
    """Log rows from (time, command, cluster)."""
    return spark.createDataFrame([(at, i, 5, 0.005, command, "h", cluster, "", at) for i, (at, command, cluster) in enumerate(rows)], LOG)


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_turnover_is_near_the_exact_numbers(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    exact = {r[0]: r[1:] for r in duck(tables).execute(TO.COMMAND_TURNOVER_SQL).fetchall()}
    got = {r[0]: r[1:] for r in jobs.command_turnover(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for cluster, numbers in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * sum(numbers)) for a, b in zip(got[cluster], numbers)), cluster


def test_turnover_of_hand_built_weeks(spark):
    days = [dt.datetime(2026, 2, day, tzinfo=UTC) for day in (15, 16, 22, 23, 28)]
    rows = [(days[0], "too old", "a"), (days[1], "", "a"), (days[2], "GET k", "a"), (days[3], "GET k", "a"), (days[4], "get k", "a"),
            (days[4], "GET k ", "a"), (days[1], "GET k", None), (days[4], "GET k", "new")]
    # More commands than a sketch holds one by one.
    rows += [(days[1 + (i % 3 > 0)], f"GET {i}", "big") for i in range(30_000)] + [(days[3], f"GET {i}", "big") for i in range(20_000, 60_000)]
    path = fresh_dir(spark, "command-sets")
    for part in (rows[:6], rows[6:]):
        TO.append_command_sets(log_rows(spark, part), path)
    found = TO.command_turnover(TO.read_command_sets(spark, path), dt.date(2026, 2, 16), dt.date(2026, 2, 23), dt.date(2026, 3, 2))
    got = {r[0]: r[1:] for r in found.collect()}
    big = got.pop("big")
    assert got == {"a": (1, 2, 1), "": (1, 0, 0), "new": (0, 1, 0)}
    assert all(abs(a - b) <= 3000 for a, b in zip(big, (20_000, 30_000, 10_000)))


def check_hot(got, exact, counters, most=20):
    """At most ``most`` commands, each count and each omission within the bound of the summary."""
    allowed = sum(exact.values()) / counters
    assert len(got) == min(most, len(exact))
    assert all(abs(n - exact[c]) <= allowed for c, n in got.items())
    assert max((n for c, n in exact.items() if c not in got), default=0) <= min(exact[c] for c in got) + allowed


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_hot_commands_of_the_log(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    got = {r.Command: r.Count for r in jobs.stream_hot_commands(spark, tables).collect()}
    check_hot(got, Counter(r["Command"] for r in model.load(tables, "slow_log")), 2000)


def test_hot_commands_over_restarts_and_many_batches(spark, sf_tiny):
    landing, out, chk = tempfile.mkdtemp(prefix="log-files-"), fresh_dir(spark, "hot"), fresh_dir(spark, "hot-checkpoint")
    assert HC.hot_commands(spark, out).isEmpty()
    log = pq.read_table(os.path.join(sf_tiny, "slow_log.parquet"))
    step, exact = -(-log.num_rows // 5), Counter()
    for i in range(5):
        part = log.slice(i * step, step)
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        exact.update(part["Command"].to_pylist())
        # Each run is a restart from the same checkpoint.
        HC.start_hot_commands(ST.log_stream(spark, landing, 1), out, chk, counters=100).awaitTermination()
        check_hot({r.Command: r.Count for r in HC.hot_commands(spark, out).collect()}, exact, 100)
    assert spark.read.schema(COMMAND_COUNTS).parquet(out).groupBy("batch").count().where("count > 100").isEmpty()


def test_summary_holds_its_bound_on_skewed_and_flat_counts(spark):
    rng = random.Random(3)
    for draw in (lambda: int(rng.paretovariate(0.8)), lambda: rng.randrange(10**6)):
        summary, exact = spark.createDataFrame([], COMMAND_COUNTS), Counter()
        for _ in range(4):
            batch = Counter(f"GET {draw()}" for _ in range(3000))
            exact += batch
            summary = HC.cut_back(summary.unionByName(spark.createDataFrame(list(batch.items()), COMMAND_COUNTS)), 50)
            summary = spark.createDataFrame(summary.collect(), COMMAND_COUNTS)
        got = {r.Command: r.Count for r in summary.orderBy("Count", ascending=False).limit(20).collect()}
        check_hot(got, exact, 50)


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_clustered_log_keeps_every_row(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    log, found = read_log(spark, tables), jobs.log_clustering(spark, tables)
    assert found.columns == log.columns
    assert found.exceptAll(log).isEmpty() and log.exceptAll(found).isEmpty()


def test_a_clusters_hour_lies_in_few_files(spark, sf_small):
    path, files = fresh_dir(spark, "clustered"), fresh_dir(spark, "files")
    log = read_log(spark, sf_small)
    LL.write_clustered(log, path, files=150)
    LL.index_files(spark, path, files)
    index = LL.read_file_index(spark, files)
    shares = [r for r in LL.opened_share(index).collect() if r.files >= 8]
    assert len(shares) >= 7
    assert all(r.mean_share <= 0.2 and r.largest_share <= 0.5 for r in shares)

    start = dt.datetime(2026, 2, 25, 9, 30, tzinfo=UTC)
    end = start + dt.timedelta(hours=2)
    busiest = log.where("ClusterName IS NOT NULL").groupBy("ClusterName").count().orderBy("count", ascending=False).first()[0]
    part = LL.read_cluster_hours(spark, path, index, busiest, start, end)
    whole = log.where(log.ClusterName == busiest).where((log.TimeGenerated >= start) & (log.TimeGenerated < end))
    assert not whole.isEmpty() and part.exceptAll(whole).isEmpty() and whole.exceptAll(part).isEmpty()
    day = LT.read_log_table(spark, path).where("event_date = '2026-02-25'")
    assert len(part.inputFiles()) <= len(day.inputFiles()) / 2
    assert LL.read_cluster_hours(spark, path, index, "no such cluster", start, end).isEmpty()
