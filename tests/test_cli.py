"""The command-line entry writes a job's result and refuses to overwrite."""

import pytest
from pyspark.sql import functions as F

from slowlens.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "new_entries" in names and "top_commands" in names and "stream_ingest" in names
    assert "log_of" not in names and "default_filters" not in names and "report" not in names


def test_cli_writes_result_once(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "result")
    assert main(["cluster_counts", sf_tiny, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["cluster_counts", sf_tiny, out])


def test_cli_leaves_no_intermediate_folders(spark, sf_tiny, tmp_path):
    import os

    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "slowlens")

    def cuts():
        return {name for name in os.listdir(folder) if name.startswith("lineage-")} if os.path.isdir(folder) else set()

    before, out = cuts(), str(tmp_path / "result")
    assert main(["log_upsert", sf_tiny, out]) == 0
    assert cuts() == before
    assert spark.read.parquet(out).count() > 0


def test_report_parameters(spark, sf_tiny, tmp_path):
    from slowlens import jobs
    from slowlens.session import fresh_dir
    from slowlens.sources.log_table import append_log

    table, out = fresh_dir(spark, "test-log-table"), str(tmp_path / "result")
    log = jobs.log_of(spark, sf_tiny)
    append_log(log, table)
    cluster = log.where("ClusterName != ''").first().ClusterName
    given = ["--last", "48h", "--as-of", "2026-03-01T12:00:00", "--min-duration-ms", "12", "--keyword", "get",
             "--cluster", cluster, "--log-table", table]
    assert main(["slow_query_details", sf_tiny, out, *given]) == 0
    expected = log.where(F.col("TimeGenerated").between("2026-02-27 12:00:00", "2026-03-01 11:59:59.999999")
                         & (F.col("Duration_ms") >= 12) & F.lower("Command").contains("get") & (F.col("ClusterName") == cluster))
    assert spark.read.parquet(out).count() == expected.count() > 0
    with pytest.raises(SystemExit):
        main(["new_entries", sf_tiny, str(tmp_path / "other"), "--cluster", cluster])


def test_report_opens_only_the_files_it_needs(spark, sf_tiny, capsys):
    from slowlens import jobs
    from slowlens.session import fresh_dir
    from slowlens.sources.log_table import append_log

    table = fresh_dir(spark, "test-log-table")
    append_log(jobs.log_of(spark, sf_tiny), table)
    jobs.cluster_counts(spark, sf_tiny, log_table=table, cluster="some-cluster").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "EqualTo(ClusterName,some-cluster)" in plan


def test_a_future_entry_leaves_a_dated_report_as_it_is(spark):
    import datetime as dt

    from slowlens import jobs
    from slowlens.schemas import LOG
    from slowlens.session import fresh_dir
    from slowlens.sources.log_table import append_log

    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    table = fresh_dir(spark, "test-log-table")
    append_log(spark.createDataFrame([(t, 1, 1000, 1.0, "GET k", "h", "c", "", t) for t in (at, at.replace(year=2027))], LOG), table)
    (row,) = jobs.cluster_counts(spark, "", log_table=table, as_of=at + dt.timedelta(hours=12)).collect()
    assert row.Count == 1
