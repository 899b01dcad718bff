"""Streaming jobs: landing-order cursor state, restarts, chained ingestion, live trends."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slowlens import jobs
from slowlens.operators.normalize import label_clusters, log_rows_from_entries
from slowlens.plans import reports as R
from slowlens.schemas import LOG_COLUMNS, SNAPSHOT
from slowlens.streaming import cursor_state as CS
from slowlens.streaming import ingest as SI

import model


def _rows(rows):
    """Rows as comparable text, times without their zone."""
    def plain(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else bytes(v) if isinstance(v, bytearray) else v

    return sorted(repr([plain(r[c]) for c in model.ENTRY]) for r in rows)


@pytest.mark.parametrize("tables_fixture", ["sf_tiny", "odd"])
def test_stream_new_entries_equal_landing_order_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    emitted, alerts = model.stream_rule(model.load(tables, "slowlog_snapshots"))
    got = [r.asDict() for r in jobs.stream_new_entries(spark, tables).collect()]
    assert _rows(got) == _rows(emitted)
    got_alerts = sorted(tuple(r) for r in jobs.stream_reset_alerts(spark, tables).collect())
    assert got_alerts == sorted(alerts)


def _land_in_files(tables: str, folder: str, parts: int) -> list[str]:
    """Split the landed snapshots into files by landing time, oldest first."""
    table = pq.read_table(os.path.join(tables, "slowlog_snapshots.parquet"))
    table = table.sort_by([("landed_at", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"landing-{i:03d}.parquet")
        pq.write_table(chunk, path)
        # The file source takes files oldest first; make the order explicit.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_stream_restart_continues_without_repeats_or_gaps(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    staged = os.path.join(work, "staged")
    landing = os.path.join(work, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = _land_in_files(odd, staged, 6)

    def run(out, chk):
        SI.start_new_entries(SI.snapshot_stream(spark, landing, max_files_per_trigger=1), out, chk).awaitTermination()

    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, os.path.basename(f)))
        if i in (1, 3, 5):
            run(out, chk)  # a stop and a restart from the same checkpoint
    restarted = CS.read_batches(spark, out, "entries", CS.ENTRY_SCHEMA)

    once_out, once_chk = os.path.join(work, "once"), os.path.join(work, "once-chk")
    SI.start_new_entries(SI.snapshot_stream(spark, landing, max_files_per_trigger=1), once_out, once_chk).awaitTermination()
    once = CS.read_batches(spark, once_out, "entries", CS.ENTRY_SCHEMA)
    assert restarted.count() == once.count()
    assert restarted.exceptAll(once).count() == 0
    assert once.exceptAll(restarted).count() == 0


def test_stream_ingest_holds_the_log_row_of_every_entry(spark, odd):
    labelled = label_clusters(jobs.stream_new_entries(spark, odd), jobs.registry_of(spark, odd))
    expected = log_rows_from_entries(labelled).select(*LOG_COLUMNS)
    table = jobs.stream_ingest(spark, odd)
    assert table.exceptAll(expected).count() == 0
    assert expected.exceptAll(table).count() == 0


def test_stream_count_trend_equals_batch_aggregation(spark, odd):
    log = jobs.conform_log_schema(spark, odd)
    batch = R.count_trend(log, None, grain_s=300)
    live = jobs.stream_count_trend(spark, odd)
    assert live.count() == batch.count()
    assert live.exceptAll(batch.select(*live.columns)).count() == 0


def test_stream_duration_trend_equals_batch_aggregation(spark, odd):
    log = jobs.conform_log_schema(spark, odd)
    batch = R.duration_trend(log, None, grain_s=300)
    live = jobs.stream_duration_trend(spark, odd)
    assert live.exceptAll(batch.select(*live.columns)).count() == 0
    assert batch.exceptAll(live).count() == 0


def test_table_query_catches_up_from_the_archive(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-catchup-")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = _land_in_files(odd, staged, 4)
    registry = jobs.registry_of(spark, odd)
    archive, table = os.path.join(work, "archive"), os.path.join(work, "table")
    archive_chk, table_chk = os.path.join(work, "archive-chk"), os.path.join(work, "table-chk")

    def archive_run():
        SI.start_archive(SI.snapshot_stream(spark, landing), registry, archive, archive_chk).awaitTermination()

    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    archive_run()
    SI.start_table(spark, archive, table, table_chk).awaitTermination()
    # The table query is down while more polls land and are archived.
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    archive_run()
    SI.start_table(spark, archive, table, table_chk).awaitTermination()

    from slowlens.sources import log_table as LT
    from slowlens.sources.archive import read_archive

    rows = LT.read_log_table(spark, table)
    once_out, once_chk = os.path.join(work, "once"), os.path.join(work, "once-chk")
    SI.start_new_entries(SI.snapshot_stream(spark, landing), once_out, once_chk).awaitTermination()
    expected = CS.read_batches(spark, once_out, "entries", CS.ENTRY_SCHEMA).count()
    assert read_archive(spark, SI.archive_files(archive)).count() == expected
    assert rows.count() == expected
    keys = ["RedisHost", "Node", "SlowlogId", "ExportedAt"]
    assert rows.select(*keys).distinct().count() == expected


def test_trend_restart_does_not_double_count(spark, odd):
    from slowlens.streaming import trends as ST

    work = tempfile.mkdtemp(prefix="trend-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(odd, "slow_log.parquet"))
    half = table.num_rows // 2
    first, second = os.path.join(landing, "a.parquet"), os.path.join(landing, "b.parquet")
    pq.write_table(table.slice(0, half), first)
    os.utime(first, (1_700_000_000, 1_700_000_000))
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    ST.start_trend(ST.live_counts(ST.log_stream(spark, landing)), out, chk).awaitTermination()
    pq.write_table(table.slice(half), second)
    os.utime(second, (1_700_000_001, 1_700_000_001))
    ST.start_trend(ST.live_counts(ST.log_stream(spark, landing)), out, chk).awaitTermination()
    live = ST.read_trend(spark, out, "ClusterName string, TimeGenerated timestamp, Count bigint")
    batch = R.count_trend(jobs.conform_log_schema(spark, odd), None, grain_s=300)
    assert live.count() == batch.count()
    assert live.exceptAll(batch.select(*live.columns)).count() == 0


def _arrow_snapshot_schema():
    ts = pa.timestamp("us", tz="UTC")
    return pa.schema(
        [("endpoint", pa.string()), ("node", pa.string()), ("poll_seq", pa.int64()), ("polled_at", ts),
         ("landed_at", ts), ("id", pa.int64()), ("start_time", pa.int64()), ("duration", pa.int64()),
         ("command", pa.binary()), ("client_addr", pa.string()), ("client_name", pa.string()), ("error", pa.string())]
    )


def _land(folder, polls):
    """Write invented polls, one file each: (poll_seq, ids, seconds to landing, seconds to the file's own time)."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    os.makedirs(folder, exist_ok=True)
    for seq, ids, landed_s, file_s in polls:
        at = t0 + dt.timedelta(seconds=landed_s)
        rows = [("c:1", "", seq, at, at, i, 1_700_000_000 + i, 100, b"GET k", "a", "", None) for i in ids]
        path = os.path.join(folder, f"p{seq}.parquet")
        table = pa.Table.from_pylist([dict(zip(SNAPSHOT.names, r)) for r in rows], schema=_arrow_snapshot_schema())
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + file_s, 1_700_000_000 + file_s))


def _streamed(spark, work, limit=None):
    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    landed = SI.snapshot_stream(spark, os.path.join(work, "landing"), max_files_per_trigger=limit)
    SI.start_new_entries(landed, out, chk).awaitTermination()
    return sorted((r.poll_seq, r.id) for r in CS.read_batches(spark, out, "entries", CS.ENTRY_SCHEMA).collect())


@pytest.mark.parametrize("limit", [None, 1])
def test_late_poll_adds_nothing(spark, limit):
    work = tempfile.mkdtemp(prefix="late-")
    _land(os.path.join(work, "landing"), [(1, [2, 1], 1, 1), (3, [6, 5, 4], 3, 3), (2, [4, 3, 2], 5, 5)])
    assert _streamed(spark, work, limit) == [(1, 1), (1, 2), (3, 4), (3, 5), (3, 6)]


def test_files_with_misleading_times_lose_no_entry(spark):
    work = tempfile.mkdtemp(prefix="copied-")
    _land(os.path.join(work, "landing"), [(1, [2, 1], 1, 5), (2, [4, 3], 60, 1), (3, [6, 5], 7200, 3)])
    assert _streamed(spark, work) == [(1, 1), (1, 2), (2, 3), (2, 4), (3, 5), (3, 6)]


def test_repeated_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="repeated-")
    _land(os.path.join(work, "landing"), [(1, [2, 1], 1, 1)])
    first = _streamed(spark, work)
    step = CS.cursor_step(os.path.join(work, "out"), lambda *a: pytest.fail("the batch was written again"))
    step(spark.read.schema(SNAPSHOT).parquet(os.path.join(work, "landing")), 0)
    assert first == [(1, 1), (1, 2)]


def test_leftovers_and_damaged_lines_add_no_table_rows(spark):
    work = tempfile.mkdtemp(prefix="damaged-")
    _land(os.path.join(work, "landing"), [(1, [3, 2, 1], 1, 1)])
    archive, table, aside = (os.path.join(work, x) for x in ("archive", "table", "aside"))
    landed = SI.snapshot_stream(spark, os.path.join(work, "landing"))
    registry = jobs.registry_of(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    SI.start_archive(landed, registry, archive, os.path.join(work, "archive-chk")).awaitTermination()
    good = [line for name in os.listdir(os.path.join(archive, "batch=000000000", "archive")) if name.endswith(".json")
            for line in open(os.path.join(archive, "batch=000000000", "archive", name), encoding="utf-8")]
    assert len(good) == 3
    # Made up: a failed attempt's file, and a line cut short in a published one.
    os.makedirs(os.path.join(archive, "_staged", "failed", "archive"), exist_ok=True)
    for folder, text in (("_staged/failed/archive", "".join(good)), ("batch=000000000/archive", good[0][:40])):
        with open(os.path.join(archive, folder, "part-extra.json"), "w", encoding="utf-8") as f:
            f.write(text)
    SI.start_table(spark, archive, table, os.path.join(work, "table-chk")).awaitTermination()
    SI.start_quarantine(spark, archive, aside, os.path.join(work, "aside-chk")).awaitTermination()
    assert sorted(r.SlowlogId for r in spark.read.parquet(table).collect()) == [1, 2, 3]
    assert [r.line for r in spark.read.parquet(aside).collect()] == [good[0][:40]]
