"""Command templates, stored latency summaries and the keyword index."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from slowlens import jobs
from slowlens.operators.filters import command_contains
from slowlens.plans import latency_history as LH
from slowlens.schemas import LOG
from slowlens.session import fresh_dir
from slowlens.sources import keyword_index as KI
from slowlens.sources import log_table as LT

import model
from compare import assert_same, duck

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def log_rows(spark, rows):
    """Log rows from (time, duration, command, cluster)."""
    return spark.createDataFrame([(at, i, us, us / 1000, command, "h", cluster, "", at) for i, (at, us, command, cluster) in enumerate(rows)], LOG)


def allowed(values, percent):
    """Durations within 1 % of the rank of a percentile, in ms to two places."""
    values, n = sorted(values), len(values)
    rank = -(-percent * n // 100)
    low, high = max(1, -(-(100 * rank - n) // 100)), min(n, (100 * rank + n) // 100)
    return (values[low - 1] + 5) // 10 / 100, (values[high - 1] + 5) // 10 / 100


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_rolling_latency_is_within_one_percent_of_the_rank(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    hours = defaultdict(list)
    for r in model.load(tables, "slow_log"):
        at = r["TimeGenerated"].replace(tzinfo=UTC)
        if at != EPOCH:
            hours[r["ClusterName"] or "", int(at.timestamp()) // 3600].append(r["Duration_us"])
    got = jobs.rolling_latency(spark, tables).collect()
    assert len(got) == len(hours)
    for r in random.Random(4).sample(got, 400):
        end = int(r.range_end.replace(tzinfo=UTC).timestamp()) // 3600
        values = [v for hour in range(end - 168, end) for v in hours.get((r.ClusterName, hour), ())]
        assert r.Count == len(values) > 0
        for percent, value in ((95, r.P95Duration_ms), (99, r.P99Duration_ms)):
            low, high = allowed(values, percent)
            assert low <= value <= high


def test_summaries_of_several_runs_answer_any_range(spark):
    start, rng = dt.datetime(2026, 3, 1, tzinfo=UTC), random.Random(7)
    rows = [(start + dt.timedelta(minutes=rng.randrange(60 * 50)), rng.randrange(10**6), "GET k", rng.choice(["a", "b", None])) for _ in range(3000)]
    path = fresh_dir(spark, "summaries")
    for part in (rows[:1000], rows[1000:], [(EPOCH, 1, "GET k", "a")]):
        LH.append_summaries(log_rows(spark, part), path)
    first, last = start + dt.timedelta(hours=5), start + dt.timedelta(hours=31)
    got = {r.ClusterName: r for r in LH.latency_between(LH.read_summaries(spark, path), first, last, [50, 95]).collect()}
    for cluster in ("a", "b", ""):
        values = [us for at, us, _, name in rows if first <= at < last and (name or "") == cluster]
        assert got[cluster].Count == len(values)
        assert allowed(values, 50)[0] <= got[cluster].P50Duration_ms <= allowed(values, 50)[1]


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_keyword_index_matches_sql(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    assert_same(jobs.keyword_index(spark, tables), duck(tables), KI.KEYWORD_INDEX_SQL)


def test_search_finds_what_a_full_scan_finds_and_opens_only_named_days(spark, odd):
    path, index = fresh_dir(spark, "log-table"), fresh_dir(spark, "keyword-index")
    log = jobs.log_of(spark, odd)
    LT.append_log(log, path)
    KI.append_index(log.where("SlowlogId % 2 = 0"), index)
    KI.append_index(log.where("SlowlogId % 2 = 1"), index)
    table, words = LT.read_log_table(spark, path), KI.read_index(spark, index)
    rare = log.groupBy("Command").count().orderBy("count", "Command").first().Command
    for keyword in ("USER:", "ser:1", "get session", rare, " ", "  ", "", "no such word", "É"):
        found = KI.search_log(table, words, keyword)
        full = command_contains(table, keyword)
        assert found.exceptAll(full).isEmpty() and full.exceptAll(found).isEmpty(), keyword
    plan = KI.search_log(table, words, "ser:1")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)
    assert KI.search_log(table, words, "no such word").isEmpty()
