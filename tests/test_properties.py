"""Properties: streaming equals batch for any split of in-order landings; plans stay JVM-side."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slowlens import jobs
from slowlens.operators import cursor_rule as CR
from slowlens.schemas import SNAPSHOT
from slowlens.streaming import cursor_state as CS
from slowlens.streaming import ingest as SI

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _synthetic_landing(rng: random.Random, shards: int = 3, polls: int = 40):
    """Made-up poll replies: overlapping windows, bursts, resets, failed polls."""
    files = []
    counters = {s: 0 for s in range(shards)}
    for seq in range(1, polls + 1):
        rows = []
        for s in range(shards):
            node = f"10.0.0.{s}:6379"
            if rng.random() < 0.05:
                rows.append(("c:1", node, seq, T0, T0, None, None, None, None, None, None, "Timeout"))
                continue
            if rng.random() < 0.05:
                counters[s] = 0  # server restart
            counters[s] += rng.choice([0, 0, 1, 2, 5, 12])
            top = counters[s] - 1
            for ident in range(top, max(-1, top - 8), -1):
                rows.append(("c:1", node, seq, T0, T0, ident, 1_700_000_000 + ident, 1000 + ident, b"GET k", "a", "", None))
        at = T0 + dt.timedelta(seconds=seq)
        rows = [r[:3] + (at, at) + r[5:] for r in rows]
        files.append(rows)
    return files


def _write(rows, path):
    table = pa.Table.from_pylist([dict(zip(SNAPSHOT.names, r)) for r in rows], schema=_arrow_schema())
    pq.write_table(table, path)


def _arrow_schema():
    return pa.schema(
        [
            ("endpoint", pa.string()),
            ("node", pa.string()),
            ("poll_seq", pa.int64()),
            ("polled_at", pa.timestamp("us", tz="UTC")),
            ("landed_at", pa.timestamp("us", tz="UTC")),
            ("id", pa.int64()),
            ("start_time", pa.int64()),
            ("duration", pa.int64()),
            ("command", pa.binary()),
            ("client_addr", pa.string()),
            ("client_name", pa.string()),
            ("error", pa.string()),
        ]
    )


@pytest.mark.parametrize("seed", [11, 12])
def test_stream_equals_batch_for_any_split(spark, seed):
    rng = random.Random(seed)
    polls = _synthetic_landing(rng)
    work = tempfile.mkdtemp(prefix="prop-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Group consecutive polls into files of random size, in landing order;
    # the last file is landed a second time, later.
    cuts = sorted(rng.sample(range(1, len(polls)), 6))
    groups = [polls[a:b] for a, b in zip([0, *cuts], [*cuts, len(polls)])]
    # The file source takes files oldest first by modification time; stamp
    # them a second apart so the landing order is the one intended.
    stamp = 1_700_000_000
    for i, g in enumerate(groups):
        path = os.path.join(landing, f"f{i:03d}.parquet")
        _write([r for poll in g for r in poll], path)
        os.utime(path, (stamp + i, stamp + i))
    again = os.path.join(landing, "f999-again.parquet")
    _write([r for poll in groups[-1] for r in poll], again)
    os.utime(again, (stamp + len(groups), stamp + len(groups)))

    out, chk = os.path.join(work, "out"), os.path.join(work, "chk")
    SI.start_new_entries(SI.snapshot_stream(spark, landing, max_files_per_trigger=1), out, chk).awaitTermination()
    streamed = CS.read_batches(spark, out, "entries", CS.ENTRY_SCHEMA)
    batch = CR.new_entries(spark.read.schema(SNAPSHOT).parquet(landing))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


REPORTS = [
    "overview_kpis",
    "cluster_comparison",
    "top_commands",
    "cluster_commands",
    "duration_histogram",
    "shard_distribution",
    "slow_query_details",
    "count_trend",
    "ingestion_check",
    "export_lag",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_python_udf_and_push_filters(spark, sf_tiny, name):
    plan = getattr(jobs, name)(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    if name not in ("export_lag",):
        assert "PushedFilters: [IsNotNull(TimeGenerated)" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_rule_moves_full_rows_once(spark, sf_tiny):
    plan = _plan(jobs.new_entries(spark, sf_tiny))
    # Rows are gathered per poll once (map-side partial, then one exchange) ...
    assert plan.count("partial_collect_set") == 1
    # ... and never deduplicated by a shuffle keyed on every column.
    assert "hashpartitioning(landed_at" not in plan and "hashpartitioning(command" not in plan


def test_exact_percentiles_share_one_histogram_shuffle(spark, sf_tiny):
    df = jobs.top_commands(spark, sf_tiny)
    df.collect()
    # After execution the adaptive plan shows its final form first.
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "Reused" in final


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_batch_cursor_rule_equals_sequential_model(spark, seed):
    import model

    rng = random.Random(seed)
    rows = [r for poll in _synthetic_landing(rng, shards=4, polls=60) for r in poll]
    rows += rng.sample(rows, 40)  # some rows landed twice
    df = spark.createDataFrame(rows, SNAPSHOT)
    as_dicts = [dict(zip(SNAPSHOT.names, r)) for r in rows]
    new, resets, final = model.cursor_rule(as_dicts)
    assert resets  # the generated histories include counter restarts
    expected = sorted((r["node"], r["poll_seq"], r["id"]) for r in new)
    for block in (1024, 3):
        got = sorted((r.node, r.poll_seq, r.id) for r in CR.new_entries(df, polls_per_block=block).collect())
        assert got == expected
    assert sorted(tuple(r)[1:] for r in CR.counter_resets(df).collect()) == sorted(t[1:] for t in resets)
    cursors = {r.node: (r.last_id, r.last_poll_seq) for r in CR.advance_cursors(df).collect()}
    assert cursors == {k[1]: v for k, v in final.items()}
