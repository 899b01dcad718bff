"""Hand-built cases for the cursor rule, shards and report edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slowlens.operators import cursor_rule as CR
from slowlens.operators import polls as PL
from slowlens.operators.filters import Filters
from slowlens.plans import reports as R
from slowlens.schemas import CURSOR, LOG, SNAPSHOT

import model

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
EP = "c.example.net:10000"


def snaps(spark, polls, endpoint=EP):
    """polls: list of (node, poll_seq, [ids] or error text, optional start times)."""
    rows = []
    for poll in polls:
        node, seq, ids = poll[0], poll[1], poll[2]
        starts = poll[3] if len(poll) > 3 else None
        at = T0 + dt.timedelta(seconds=seq)
        if isinstance(ids, str):
            rows.append((endpoint, node, seq, at, at, None, None, None, None, None, None, ids))
            continue
        for i, ident in enumerate(ids):
            start = starts[i] if starts else 1_700_000_000 + ident
            rows.append((endpoint, node, seq, at, at, ident, start, 12345, b"GET k", "10.0.0.1:1", "", None))
    return spark.createDataFrame(rows, SNAPSHOT)


def cursor(spark, node, last_id, endpoint=EP):
    return spark.createDataFrame([(endpoint, node, last_id, -1)], CURSOR)


def boundary_histories():
    """Invented histories around every edge of the rule, one endpoint each.

    A saved cursor ``c``, then a poll whose highest id ``m`` lies below, at or
    above it, holding ids on both sides, then a failed or empty poll, then one
    that goes on, repeats or restarts.
    """
    histories = {}
    for c in (-1, 0, 12):
        for m in sorted({max(0, c - 5), max(0, c - 1), max(0, c), c + 1, c + 9}):
            for width in (1, 4):
                for follow in (m + 2, m, 0):
                    held = [i for i in range(m, m - width, -1) if i >= 0]
                    after = [i for i in range(follow, follow - 3, -1) if i >= 0]
                    polls = [("", 4, held), ("", 5, "no answer"), ("", 9, after)]
                    if width == 4:
                        polls += [("shard:1", 4, held[:2]), ("shard:1", 9, "no answer")]
                    histories[f"h{len(histories)}.example.net:10000"] = (c, polls)
    return histories


def test_cursor_rule_at_every_boundary(spark):
    rows, seeds = None, {}
    for endpoint, (c, polls) in boundary_histories().items():
        part = snaps(spark, polls, endpoint).collect()
        rows = part if rows is None else rows + part
        seeds |= {(endpoint, node): c for node, *_ in polls}
    landed = spark.createDataFrame(rows, SNAPSHOT)
    saved = spark.createDataFrame([(e, n, c, -1) for (e, n), c in seeds.items()], CURSOR)
    new, resets, final = model.cursor_rule([r.asDict() for r in rows], seeds)

    def keys(found):
        return sorted((r["endpoint"], r["node"], r["poll_seq"], r["id"]) for r in found)

    assert keys(CR.new_entries(landed, saved).collect()) == keys(new)
    assert sorted(map(tuple, CR.counter_resets(landed, saved).collect())) == sorted(resets)
    after = {(r.endpoint, r.node): (r.last_id, r.last_poll_seq) for r in CR.advance_cursors(landed, saved).collect()}
    assert after == final
    assert PL.skip_failed_polls(landed).count() == sum(r["error"] is None for r in rows)


def test_shards_without_polls_keep_their_cursors(spark):
    saved = cursor(spark, "shard:8", 41)
    for polls in ([], [("", 6, "discovery failed")]):
        landed = snaps(spark, polls)
        assert CR.new_entries(landed, saved).count() == 0
        assert [(r.node, r.last_id, r.last_poll_seq) for r in CR.advance_cursors(landed, saved).collect()] == [("shard:8", 41, -1)]


def test_merged_shards_follow_time_then_id_then_node(spark):
    landed = snaps(spark, [("s:2", 3, [8, 4], [1700000300, 1700000200]), ("s:1", 3, [8, 6], [1700000300, 1700000100])])
    got = [(r.node, r.id) for r in PL.merge_shards(CR.new_entries(landed)).orderBy("merge_rank").collect()]
    assert got == [("s:1", 6), ("s:2", 4), ("s:1", 8), ("s:2", 8)]


def test_landed_twice_counts_once(spark):
    s = snaps(spark, [("", 1, [2, 1])])
    doubled = s.unionByName(s)
    assert CR.new_entries(doubled).count() == 2
    assert PL.snapshot_scan(doubled).count() == 2


def test_missed_reset_detected_and_skipped_counted(spark):
    s = snaps(
        spark,
        [
            ("", 1, [2, 1, 0], [1700000002, 1700000001, 1700000000]),
            ("", 2, [3, 2, 1, 0], [1700000103, 1700000102, 1700000101, 1700000100]),
        ],
    )
    got = [tuple(r) for r in CR.missed_resets(s).collect()]
    assert got == [(EP, "", 2, 2, 3, 3)]


def test_capture_loss(spark):
    s = snaps(spark, [("", 1, [3, 2, 1]), ("", 2, [9, 8, 7])])
    assert [tuple(r) for r in CR.capture_loss(s).collect()] == [(EP, "", 2, 3, 7, 3)]


def test_newest_per_poll_caps(spark):
    s = snaps(spark, [("", 1, [5, 4, 3, 2, 1])])
    assert sorted(r.id for r in PL.newest_per_poll(s, 2).collect()) == [4, 5]


def test_block_boundaries_carry_the_cursor(spark):
    polls = [("", seq, [seq * 2, seq * 2 - 1]) for seq in range(1, 12)]
    s = snaps(spark, polls)
    assert CR.new_entries(s, polls_per_block=3).count() == 22
    polls_with_reset = polls + [("", 12, [1, 0])]
    s2 = snaps(spark, polls_with_reset)
    resets = [tuple(r) for r in CR.counter_resets(s2).collect()]
    assert resets == [(EP, "", 12, 1, 22)]


# Report edge cases: eight rows inside the range.
EDGE = [
    (1, "a", "", 9999, "GET k1"),
    (2, "a", "", 10000, "GET k2"),
    (3, "a", "", 49999, "get k3"),
    (4, "a", "", 50000, "SET target 1"),
    (5, "b", "s0:1", 100000, "PING"),
    (6, "b", "s0:1", 500000, "HGETALL a_b"),
    (7, "b", "s1:1", 1000000, "SET axb 1"),
    (8, "b", "s1:1", 1005, ""),
]


@pytest.fixture
def edge_log(spark):
    at = T0 - dt.timedelta(hours=1)
    rows = [(at, i, us, us / 1000, cmd, "h", cl, node, at) for i, cl, node, us, cmd in EDGE]
    return spark.createDataFrame(rows, LOG)


DAY = Filters.last("24h", as_of=T0)


def test_overview_edge_figures(edge_log):
    got = {r.Metric: r.Value for r in R.overview_kpis(edge_log, DAY).collect()}
    assert got == {
        "Total Queries": "8",
        "Active Clusters": "2",
        "Avg Duration (ms)": "215.13",
        "P99 Duration (ms)": "1000.00",
        "Unique Commands": "6",
    }


def test_overview_on_no_rows(edge_log):
    empty = Filters.last("24h", as_of=T0 - dt.timedelta(days=30))
    got = {r.Metric: r.Value for r in R.overview_kpis(edge_log, empty).collect()}
    assert got["Total Queries"] == "0" and got["Active Clusters"] == "0" and got["Unique Commands"] == "0"
    assert got["Avg Duration (ms)"] is None and got["P99 Duration (ms)"] is None


def test_histogram_edges(edge_log):
    got = [(r.DurationBucket, r.Count) for r in R.duration_histogram(edge_log, DAY).collect()]
    assert [c for _, c in got] == [2, 2, 1, 1, 1, 1]
    assert got[-1][0] == "6: > 1s"


def test_shard_distribution_edges(edge_log):
    got = [tuple(r) for r in R.shard_distribution(edge_log, DAY).collect()]
    assert got == [("b", "s0:1", 2, 300.0), ("b", "s1:1", 2, 500.5)]


def test_filter_edges(edge_log):
    def ids(f):
        return sorted(r.SlowlogId for r in f.apply(edge_log).collect())

    assert ids(Filters.last("24h", as_of=T0, min_duration_ms=10)) == [2, 3, 4, 5, 6, 7]
    assert ids(Filters.last("24h", as_of=T0, keyword="get")) == [1, 2, 3, 4, 6]
    assert ids(Filters.last("24h", as_of=T0, keyword="a_b")) == [6]
    assert ids(Filters.last("24h", as_of=T0, cluster="b")) == [5, 6, 7, 8]


def test_rounding_is_half_up(spark):
    at = T0 - dt.timedelta(hours=1)
    rows = [(at, i, us, us / 1000, "GET x", "h", "c", "", at) for i, us in enumerate([1005, 1015, 1025])]
    log = spark.createDataFrame(rows, LOG)
    got = R.top_commands(log, DAY).collect()[0]
    assert (got.AvgDuration_ms, got.P95Duration_ms, got.MaxDuration_ms) == (1.02, 1.03, 1.03)


def test_missed_reset_needs_a_changed_known_start_time(spark):
    same = snaps(spark, [("", 1, [2, 1], [10, 11]), ("", 2, [3, 2, 1], [12, 10, 11])])
    assert CR.missed_resets(same).count() == 0
    unknown = snaps(spark, [("", 1, [2, 1], [None, 11]), ("", 2, [3, 2], [12, 99])])
    assert CR.missed_resets(unknown).count() == 0
    changed = snaps(spark, [("", 1, [2, 1], [None, 11]), ("", 2, [3, 2, 1], [12, 99, 98])])
    assert [tuple(r) for r in CR.missed_resets(changed).collect()] == [(EP, "", 2, 2, 3, 2)]


def test_cursor_documents_shapes(spark):
    from slowlens.sources.cursors import cursor_documents

    rows = [("one:1", "", 7, -1), ("two:1", "b:1", 5, 3), ("two:1", "a:1", 9, 3), ("two:1", "", 4, 3)]
    docs = {r.endpoint: r.body for r in cursor_documents(spark.createDataFrame(rows, CURSOR)).collect()}
    assert docs == {"one:1": '{"last_id": 7}', "two:1": '{"nodes": {"a:1": 9, "b:1": 5}}'}


def test_identity_auth_needs_no_key(spark):
    from slowlens.sources.registry import cluster_registry, validate_registry

    # Made-up cluster list for the test.
    doc = '[{"CACHE_HOST": "h.example.net"}, {"CACHE_HOST": ""}, {"CACHE_HOST": "p.example.net", "CACHE_ACCESS_KEY": "k", "CACHE_PORT": "x"}]'
    configs = spark.createDataFrame([("d", None, doc)], "deployment string, updated_at timestamp, clusters_json string")
    reg = cluster_registry(configs)
    without = {r.ordinal: r.problem for r in validate_registry(reg).collect()}
    with_identity = {r.ordinal: r.problem for r in validate_registry(reg, identity_auth=True).collect()}
    assert without == {0: "missing access key", 1: "missing host", 2: "bad setting"}
    assert with_identity == {0: None, 1: "missing host", 2: "bad setting"}


def test_state_bodies_in_either_shape(spark):
    from slowlens.sources.cursors import import_cursors
    from slowlens.sources.registry import cluster_registry

    # Made-up cluster list and state files for the test.
    doc = '[{"CACHE_HOST": "a.example.net"}, {"CACHE_HOST": "b.example.net"}, {"CACHE_HOST": "c.example.net"}]'
    configs = spark.createDataFrame([("d", None, doc)], "deployment string, updated_at timestamp, clusters_json string")
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(hours=1)
    state = spark.createDataFrame(
        [
            ("p0", "d", 0, t, '{"last_id": 5}'),
            ("p0", "d", 0, later, '{"last_id": 6}'),  # the later copy wins
            ("p1", "d", 1, t, '{"nodes": {"s2:1": 4, "s1:1": 9}}'),
            ("p2", "d", 2, t, '{"nodes": {"s:1": 1, "x:1": "7"}}'),  # not of the shape
            ("p3", "d", 7, t, '{"last_id": 1}'),  # no cluster at that position
            ("p4", "d", 2, t, '{"last_id": 3'),  # cut short
        ],
        "state_path string, deployment string, ordinal int, saved_at timestamp, body string",
    )
    got = {(r.endpoint, r.node): r.last_id for r in import_cursors(state, cluster_registry(configs)).collect()}
    assert got == {
        ("a.example.net:10000", ""): 6,
        ("b.example.net:10000", "s1:1"): 9,
        ("b.example.net:10000", "s2:1"): 4,
    }


def test_archive_line_validation(spark):
    from slowlens.sources.archive import archive_scan

    # Made-up archive lines for the test, valid and damaged.
    good = '"timestamp": "2026-03-01T00:00:00+00:00", "duration_us": 1500, "duration_ms": 1.5, "command": "GET k", "redis_host": "h", "cluster_name": "c"'
    lines = [
        ("f", 1, '{"id": 1, ' + good + ', "exported_at": "2026-03-01T00:00:02.5+00:00"}'),
        ("f", 2, '{"id": 2, ' + good + ', "exported_at": "2026-03-01T05:30:02+05:30", "node": "n:1", "extra": [1]}'),
        ("f", 3, '{"id": 3, ' + good + ', "exported_at": "2026-03-01T00:00:02Z", "node": null}'),
        ("f", 4, '{"id": 4.0, ' + good + ', "exported_at": "2026-03-01T00:00:02+00:00"}'),
        ("f", 5, '{"id": "5", ' + good + ', "exported_at": "2026-03-01T00:00:02+00:00"}'),
        ("f", 6, '{"id": 6, ' + good + ', "exported_at": "2026-03-01 00:00:02"}'),
        ("f", 7, "   "),
        ("f", 8, '{"id": 8, "timestamp": "2026-03-01T00:0'),
        ("f", 9, '{"id": 9, ' + good + ', "exported_at": "2026-03-01T00:00:02+00:00", "node": "n:2"}'),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    records, quarantine = archive_scan(df)
    got = {r.line_no: (r.exported_at, r.node) for r in records.collect()}
    assert got == {
        1: (dt.datetime(2026, 3, 1, 0, 0, 2, 500000), None),
        2: (dt.datetime(2026, 3, 1, 0, 0, 2), "n:1"),
        9: (dt.datetime(2026, 3, 1, 0, 0, 2), "n:2"),
    }
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 4, 5, 6, 8]


def test_labels_resolve_by_least_deployment_and_fall_back_to_host(spark):
    from slowlens.operators.normalize import label_clusters
    from slowlens.sources.registry import cluster_registry

    # Made-up cluster lists for the test.
    configs = spark.createDataFrame(
        [
            ("b-deploy", None, '[{"CACHE_HOST": "x.example.net", "CACHE_CLUSTER_NAME": "from-b"}]'),
            ("a-deploy", None, '[{"CACHE_HOST": "y.example.net"}, {"CACHE_HOST": "x.example.net", "CACHE_CLUSTER_NAME": ""}]'),
        ],
        "deployment string, updated_at timestamp, clusters_json string",
    )
    rows = spark.createDataFrame(
        [("x.example.net:10000",), ("y.example.net:10000",), ("X.example.net:10000",), ("z.example.net:6380",)], "endpoint string"
    )
    got = {r.endpoint: (r.redis_host, r.cluster_name) for r in label_clusters(rows, cluster_registry(configs)).collect()}
    assert got == {
        "x.example.net:10000": ("x.example.net", ""),
        "y.example.net:10000": ("y.example.net", "y.example.net"),
        "X.example.net:10000": ("X.example.net", "X.example.net"),
        "z.example.net:6380": ("z.example.net", "z.example.net"),
    }


def test_trend_bins_follow_the_range_length():
    def grain(span):
        return R.default_grain(Filters.last(span, as_of=T0))

    assert [grain(s) for s in ("1h", "4h", "12h", "24h", "48h", "7d")] == [60, 300, 900, 1800, 3600, 21600]
    assert grain(dt.timedelta(days=30)) == 86400
    assert R.default_grain(None) == 1800
