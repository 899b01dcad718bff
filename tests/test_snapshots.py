"""Snapshot and cursor-rule queries against DuckDB statements and a sequential model."""

import datetime as dt

import pytest

from slowlens import jobs
from slowlens.operators import cursor_rule as CR
from slowlens.operators import polls as PL
from slowlens.schemas import SNAPSHOT

import model
from compare import assert_same, duck

SQL = {
    "snapshot_scan": PL.SNAPSHOT_SCAN_SQL,
    "skip_failed_polls": PL.SKIP_FAILED_POLLS_SQL,
    "newest_per_poll": PL.NEWEST_PER_POLL_SQL,
    "poll_summary": PL.POLL_SUMMARY_SQL,
    "failed_polls": PL.FAILED_POLLS_SQL,
    "merge_shards": PL.MERGE_SHARDS_SQL,
    "new_entries": CR.NEW_ENTRIES_SQL,
    "counter_resets": CR.COUNTER_RESETS_SQL,
    "capture_loss": CR.CAPTURE_LOSS_SQL,
    "missed_resets": CR.MISSED_RESETS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_snapshot_query_matches_sql(spark, request, name, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), SQL[name])


def test_poll_summary_counts_rows_that_differ_anywhere(spark):
    """Copies count once; rows of one id that differ in any column, or hold a value in another one, count each."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    row = ("h:1", None, 1, at, at, 7, 5, 5, b"GET k", "x", None, None)
    others = [(*row[:9], None, "x", None), (*row[:9], None, None, None), (*row[:9], "", None, None), (*row[:8], None, "x", None, None),
              (*row[:6], None, 5, *row[8:]), (*row[:6], 5, None, *row[8:])]
    idless = [(*row[:5], None, None, None, None, None, None, e) for e in ("lost", "timeout", "timeout")]
    landed = spark.createDataFrame([row, row, *others, *others[:3], *idless], SNAPSHOT)
    (got,) = PL.poll_summary(landed).collect()
    assert (got.node, got.entries, got.min_id, got.max_id, got.failed, got.error) == (None, 7, 7, 7, True, "timeout")
    assert PL.poll_summary(landed.limit(0)).isEmpty()


def test_poll_summary_does_not_shuffle_commands(spark, sf_tiny):
    plan = jobs.poll_summary(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line]
    # The aggregate next to the scan reads the commands to hash them; nothing passes them on.
    assert grouped and not any(text in line for line in grouped for text in ("command#", "client_addr#", "client_name#"))


def _keys(rows):
    return sorted((r["endpoint"], r["node"], r["poll_seq"], r["id"]) for r in rows)


@pytest.mark.parametrize("tables_fixture", ["sf_tiny", "odd"])
def test_new_entries_equal_sequential_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    new, resets, _ = model.cursor_rule(model.load(tables, "slowlog_snapshots"))
    got = [r.asDict() for r in jobs.new_entries(spark, tables).collect()]
    assert _keys(got) == _keys(new)
    got_resets = sorted(tuple(r) for r in jobs.counter_resets(spark, tables).collect())
    assert got_resets == sorted(resets)


def test_small_blocks_give_the_same_answer(spark, odd):
    """The two-level lag must not depend on the block width."""
    snaps = jobs.snapshots_of(spark, odd)
    wide = CR.new_entries(snaps)
    narrow = CR.new_entries(snaps, polls_per_block=2)
    assert wide.exceptAll(narrow).count() == 0
    assert narrow.exceptAll(wide).count() == 0


def test_resume_from_cursors_equals_model(spark, odd):
    reg = model.registry(model.load(odd, "cluster_configs"))
    seeds = model.imported_cursors(model.load(odd, "exporter_state"), reg)
    new, _, _ = model.cursor_rule(model.load(odd, "slowlog_snapshots"), seeds)
    got = [r.asDict() for r in jobs.resume_from_cursors(spark, odd).collect()]
    assert _keys(got) == _keys(new)


def test_advance_cursors_equals_model(spark, odd):
    reg = model.registry(model.load(odd, "cluster_configs"))
    seeds = model.imported_cursors(model.load(odd, "exporter_state"), reg)
    _, _, final = model.cursor_rule(model.load(odd, "slowlog_snapshots"))
    expected = {k: (v[0], v[1]) for k, v in final.items()}
    for k, v in seeds.items():
        expected.setdefault(k, (v, -1))
    got = {(r.endpoint, r.node): (r.last_id, r.last_poll_seq) for r in jobs.advance_cursors(spark, odd).collect()}
    assert got == expected
