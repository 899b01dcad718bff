"""Registry, saved cursors and labels against plain-Python models of the settings rules."""

import json

import pytest

from slowlens import jobs

import model


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_cluster_registry_matches_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    expected = model.registry(model.load(tables, "cluster_configs"))
    got = [r.asDict() for r in jobs.cluster_registry(spark, tables).collect()]
    def key(r):
        return (r["deployment"], r["ordinal"])

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_registry_never_outputs_access_keys(spark, odd):
    df = jobs.cluster_registry(spark, odd)
    assert not any("KEY" in c.upper() and c != "has_access_key" for c in df.columns)


def test_validate_registry_first_problem(spark, odd):
    reg = {(r["deployment"], r["ordinal"]): r for r in model.registry(model.load(odd, "cluster_configs"))}
    for row in jobs.validate_registry(spark, odd).collect():
        r = reg[(row.deployment, row.ordinal)]
        if r["redis_host"] == "":
            expected = "missing host"
        elif not r["has_access_key"]:
            expected = "missing access key"
        elif r["port"] is None or r["poll_interval_s"] is None or r["batch_size"] is None:
            expected = "bad setting"
        else:
            expected = None
        assert row.problem == expected, (row, r)


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_cursor_table_matches_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    reg = model.registry(model.load(tables, "cluster_configs"))
    expected = model.imported_cursors(model.load(tables, "exporter_state"), reg)
    got = {(r.endpoint, r.node): r.last_id for r in jobs.cursor_table(spark, tables).collect()}
    assert got == expected
    assert {r.last_poll_seq for r in jobs.cursor_table(spark, tables).collect()} <= {-1}


def test_cursor_export_shapes(spark, odd):
    docs = {r.endpoint: r.body for r in jobs.cursor_export(spark, odd).collect()}
    cursors = {(r.endpoint, r.node): r.last_id for r in jobs.advance_cursors(spark, odd).collect()}
    for endpoint, body in docs.items():
        nodes = {n: v for (e, n), v in cursors.items() if e == endpoint}
        if set(nodes) == {""}:
            assert body == json.dumps({"last_id": nodes[""]})
        else:
            shards = {n: v for n, v in sorted(nodes.items()) if n != ""}
            assert body == json.dumps({"nodes": shards})
    assert set(docs) == {e for e, _ in cursors}


@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_normalize_entries_matches_model(spark, request, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    lab = model.labels(model.registry(model.load(tables, "cluster_configs")))
    rows = [r for r in model.distinct(model.load(tables, "slowlog_snapshots")) if r["error"] is None]
    expected = sorted(
        (r["endpoint"], r["poll_seq"], *model.archive_record(r, lab).values()) for r in rows
    )
    got = sorted(tuple(r) for r in jobs.normalize_entries(spark, tables).collect())
    assert got == expected


def test_label_clusters_unknown_endpoint_uses_host(spark, sf_small):
    lab = model.labels(model.registry(model.load(sf_small, "cluster_configs")))
    for r in jobs.label_clusters(spark, sf_small).collect():
        assert (r.redis_host, r.cluster_name) == model.label_of(r.endpoint, lab)


def test_unregistered_endpoints(spark, odd):
    reg = model.registry(model.load(odd, "cluster_configs"))
    known = {r["endpoint"] for r in reg if r["redis_host"]}
    rows = model.distinct(model.load(odd, "slowlog_snapshots"))
    expected = {}
    for r in rows:
        if r["endpoint"] not in known:
            n, lo, hi = expected.get(r["endpoint"], (0, r["polled_at"], r["polled_at"]))
            expected[r["endpoint"]] = (n + 1, min(lo, r["polled_at"]), max(hi, r["polled_at"]))
    got = {
        r.endpoint: (r.snapshot_rows, r.first_polled_at, r.last_polled_at)
        for r in jobs.unregistered_endpoints(spark, odd).collect()
    }
    naive = {k: (n, lo.replace(tzinfo=None), hi.replace(tzinfo=None)) for k, (n, lo, hi) in expected.items()}
    assert got == naive
