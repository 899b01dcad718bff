"""Archive parsing and writing, and log-table maintenance jobs."""

import collections

import pytest

from slowlens import jobs
from slowlens.schemas import LOG_COLUMNS

import model


def _valid_lines(tables):
    out = []
    for r in model.load(tables, "archive_lines"):
        obj = model.valid_archive_line(r["line"])
        if obj is not None:
            out.append((r, obj))
    return out


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_archive_scan_keeps_exactly_the_valid_lines(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    expected = {(r["source_file"], r["line_no"]) for r, _ in _valid_lines(tables)}
    got = jobs.archive_scan(spark, tables).collect()
    assert {(r.source_file, r.line_no) for r in got} == expected
    by_key = {(r["source_file"], r["line_no"]): obj for r, obj in _valid_lines(tables)}
    for r in got:
        obj = by_key[(r.source_file, r.line_no)]
        assert r.id == obj["id"] and r.command == obj["command"] and r.node == obj.get("node")
        assert r.exported_at == model.parse_iso(obj["exported_at"]).replace(tzinfo=None)


def test_to_log_rows_fill_node(spark, sf_small):
    rows = jobs.to_log_rows(spark, sf_small).collect()
    assert rows and all(r.Node is not None for r in rows)
    assert list(jobs.to_log_rows(spark, sf_small).columns) == ["source_file", "line_no", *LOG_COLUMNS]


def test_archive_append_round_trip(spark, odd):
    lab = model.labels(model.registry(model.load(odd, "cluster_configs")))
    new, _, _ = model.cursor_rule(model.load(odd, "slowlog_snapshots"))
    expected = sorted(tuple(model.archive_record(r, lab).values()) for r in new)
    got = sorted(tuple(r) for r in jobs.archive_append(spark, odd).collect())
    assert got == expected


def test_log_table_append_keeps_every_row(spark, odd):
    df = jobs.log_table_append(spark, odd)
    expected = collections.Counter(
        tuple(_naive(v) for v in (dict(r, ClusterName=r["ClusterName"] or "")[c] for c in LOG_COLUMNS))
        for r in model.load(odd, "slow_log")
    )
    assert collections.Counter(tuple(r) for r in df.select(*LOG_COLUMNS).collect()) == expected
    assert df.where("event_date <> to_date(TimeGenerated)").count() == 0


def _naive(v):
    return v.replace(tzinfo=None) if getattr(v, "tzinfo", None) is not None else v


def test_log_compaction_keeps_least_export_time(spark, odd):
    groups = collections.defaultdict(list)
    for r in model.load(odd, "slow_log"):
        r = {k: _naive(v) for k, v in r.items()}
        r["ClusterName"] = r["ClusterName"] or ""
        groups[tuple(r[c] for c in LOG_COLUMNS if c != "ExportedAt")].append(r["ExportedAt"])
    got = jobs.log_compaction(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        key = tuple(r[c] for c in LOG_COLUMNS if c != "ExportedAt")
        assert r.ExportedAt == min(groups[key])


def test_archive_backfill_rows_are_absent_from_log(spark, sf_small):
    missing = jobs.archive_backfill(spark, sf_small)
    log = jobs.conform_log_schema(spark, sf_small)
    assert missing.join(log, LOG_COLUMNS, "left_semi").count() == 0
    assert missing.count() == missing.distinct().count()


def test_sink_reconcile_counts(spark, sf_small):
    for r in jobs.sink_reconcile(spark, sf_small).collect():
        assert 0 < r.missing_entries <= r.archive_entries


def test_log_upsert_is_idempotent(spark, odd):
    inserted = jobs.log_upsert(spark, odd)
    keys = ["RedisHost", "Node", "SlowlogId", "TimeGenerated", "Duration_us"]
    assert inserted.count() == inserted.select(*keys).distinct().count()
    log = jobs.conform_log_schema(spark, odd)
    assert inserted.join(log, keys, "left_semi").count() == 0


def test_reports_on_partitioned_table_prune_days(spark, sf_small):
    from slowlens.operators.filters import Filters
    from slowlens.plans import reports as R
    from slowlens.sources import log_table as LT
    from slowlens.session import fresh_dir

    path = fresh_dir(spark, "log-table-test")
    LT.append_log(jobs.conform_log_schema(spark, sf_small), path)
    table = LT.read_log_table_for_reports(spark, path)
    f = jobs.default_filters(table)
    plan = f.apply(table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    # The last whole day ends at midnight: only that day's partition is read.
    bounds = plan.split("PartitionFilters: ")[1].split("], ")[0]
    day = f.start.date().isoformat()
    assert f">= {day})" in bounds and f"<= {day})" in bounds
    flat = jobs.conform_log_schema(spark, sf_small)
    got = R.top_commands(table, f).collect()
    expected = R.top_commands(flat, Filters.last("24h", as_of=f.end)).collect()
    assert got == expected


def _archive_log_rows(tables):
    out = set()
    for _, obj in _valid_lines(tables):
        out.add(
            (
                model.parse_iso(obj["timestamp"]).replace(tzinfo=None),
                obj["id"],
                obj["duration_us"],
                float(obj["duration_ms"]),
                obj["command"],
                obj["redis_host"],
                obj["cluster_name"],
                obj.get("node", ""),
                model.parse_iso(obj["exported_at"]).replace(tzinfo=None),
            )
        )
    return out


def _table_rows(tables):
    return {
        tuple(_naive(v) for v in (dict(r, ClusterName=r["ClusterName"] or "")[c] for c in LOG_COLUMNS))
        for r in model.load(tables, "slow_log")
    }


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_archive_backfill_equals_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    expected = _archive_log_rows(tables) - _table_rows(tables)
    got = [tuple(r) for r in jobs.archive_backfill(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_sink_reconcile_equals_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    records, present = _archive_log_rows(tables), _table_rows(tables)
    batches = collections.defaultdict(lambda: [0, 0])
    for rec in records:
        b = batches[(rec[5], rec[8])]
        b[0] += 1
        b[1] += rec not in present
    expected = {k: tuple(v) for k, v in batches.items() if v[1] > 0}
    got = {(r.RedisHost, r.ExportedAt): (r.archive_entries, r.missing_entries) for r in jobs.sink_reconcile(spark, tables).collect()}
    assert got == expected


def test_compact_into_leaves_source_and_is_idempotent(spark, odd):
    from slowlens.session import fresh_dir
    from slowlens.sources import log_table as LT

    source, target, again = (fresh_dir(spark, n) for n in ("src", "dst", "dst2"))
    LT.append_log(jobs.conform_log_schema(spark, odd), source)
    before = LT.read_log_table(spark, source).count()
    LT.compact_into(spark, source, target)
    assert LT.read_log_table(spark, source).count() == before
    kept = LT.read_log_table(spark, target)
    assert kept.count() == jobs.log_compaction(spark, odd).count()
    LT.compact_into(spark, target, again)
    assert LT.read_log_table(spark, again).count() == kept.count()


def test_merging_or_backfilling_again_adds_nothing(spark, odd):
    from slowlens.session import fresh_dir
    from slowlens.sources import log_table as LT

    path = fresh_dir(spark, "log-table-test")
    log = jobs.conform_log_schema(spark, odd)
    LT.append_log(log, path)
    records, _ = jobs.archive_of(spark, odd)
    added = jobs.merge_landed(spark, odd, path).count() + jobs.backfill(spark, records, path).count()
    assert added > 0
    assert jobs.merge_landed(spark, odd, path).count() == jobs.backfill(spark, records, path).count() == 0
    assert LT.read_log_table(spark, path).count() == log.count() + added
