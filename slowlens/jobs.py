"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs with their declared schemas, runs one
operator or report of the library over the whole of them, and returns the
result as a DataFrame without collecting it. Jobs that write (archive, log
table, cursor table) write into a fresh folder under the shared root the
session names in ``spark.checkpoint.dir`` and return what they wrote, read
back.

Report jobs take the dashboard's parameters by name (see ``report``). By default
they cover the 24 hours ending at the first UTC midnight after the newest
entry, with no duration, keyword or cluster filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.operators import cursor_rule as CR
from slowlens.operators import filters as flt
from slowlens.operators import normalize as NZ
from slowlens.operators import polls as PL
from slowlens.operators import restart_cursors as RC
from slowlens.operators import restarts as RS
from slowlens.operators.filters import Filters, day_end_after_newest, hour_end_after_newest
from slowlens.plans import coverage as CV
from slowlens.plans import diagnostics as DG
from slowlens.plans import ingest as IN
from slowlens.plans import reports as R
from slowlens.plans import fleet as FL
from slowlens.plans import latency_history as LH
from slowlens.plans import poll_plan as PP
from slowlens.plans import presets as PS
from slowlens.plans import storms as SS
from slowlens.plans import templates as TP
from slowlens.plans import turnover as TO
from slowlens.plans.dashboard import refresh_as_rows
from slowlens.schemas import LOG_COLUMNS
from slowlens.schemas import REGISTRY as RG_SCHEMA
from slowlens.schemas import RESET as RESET_SCHEMA
from slowlens.session import cut_lineage, fresh_dir, use_utc
from slowlens.sources import archive as AR
from slowlens.sources import cursors as CU
from slowlens.sources import keyword_index as KI
from slowlens.sources import log_layout as LL
from slowlens.sources import log_table as LT
from slowlens.sources import registry as RG
from slowlens.sources.tables import (
    conform_log,
    read_archive_lines,
    read_cluster_configs,
    read_exporter_state,
    read_log,
    read_snapshots,
    read_table,
    rows_of_cluster,
    table_path,
)
from slowlens.streaming import cursor_state as CS
from slowlens.streaming import hot_commands as HC
from slowlens.streaming import ingest as SI
from slowlens.streaming import silence as SL
from slowlens.streaming import trends as ST


def log_of(spark: SparkSession, tables: str, cluster: str | None = None) -> DataFrame:
    """The shared log table of ``tables`` (or one cluster's part of it), conformed to its nine columns."""
    use_utc(spark)
    return conform_log(rows_of_cluster(read_log(spark, tables), cluster))


def default_filters(log: DataFrame, last: str = "24h", as_of: dt.datetime | None = None, **kwargs) -> Filters:
    """The range ``last`` before ``as_of``; by default the last whole day of data.

    That is the 24 hours before the midnight after the newest entry. Name
    ``as_of`` where an entry may carry a time in the future.
    """
    return Filters.last(last, as_of=as_of or day_end_after_newest(log), **kwargs)


def report(
    spark: SparkSession,
    tables: str,
    build: Callable[[DataFrame, Filters], DataFrame],
    log_table: str | None = None,
    **chosen,
) -> DataFrame:
    """A report with chosen parameters: ``last``, ``as_of``, ``min_duration_ms``, ``keyword`` and ``cluster``.

    With ``log_table``, it reads the log table at that path, partitioned by event date,
    instead of the one in ``tables``, and opens only the days of its range.
    """
    use_utc(spark)
    log = LT.read_log_table(spark, log_table) if log_table else read_log(spark, tables)
    filters = default_filters(log, **chosen)
    return build(conform_log(rows_of_cluster(log, filters.cluster), keep_partition=True), filters)


# ---------------------------------------------------------------- reports


def overview_kpis(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Five headline figures (entries, clusters, mean and P99 duration, verbs) as text rows."""
    return report(spark, tables, R.overview_kpis, **chosen)


def overview_kpis_approx(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """The headline figures in one row, with sketch-based distinct counts and P99."""
    return report(spark, tables, R.overview_kpis_approx, **chosen)


def cluster_comparison(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Per cluster: entries, mean, P95, P99 and max duration, distinct verbs."""
    return report(spark, tables, R.cluster_comparison, **chosen)


def cluster_comparison_approx(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Per cluster volume and latency with sketch-based percentiles and verb counts."""
    return report(spark, tables, R.cluster_comparison_approx, **chosen)


def cluster_counts(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Entries per cluster, busiest first."""
    return report(spark, tables, R.cluster_counts, **chosen)


def count_trend(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Entries per cluster in 30-minute bins."""
    return report(spark, tables, R.count_trend, **chosen)


def duration_trend(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Mean duration per cluster in 30-minute bins."""
    return report(spark, tables, R.duration_trend, **chosen)


def top_commands(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """The 20 most frequent verbs with mean, P95 and max duration."""
    return report(spark, tables, R.top_commands, **chosen)


def top_commands_approx(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """The 20 most frequent verbs with a sketch-based P95."""
    return report(spark, tables, R.top_commands_approx, **chosen)


def command_distribution(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """The 10 most frequent verbs and their counts."""
    return report(spark, tables, R.command_distribution, **chosen)


def cluster_commands(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Every (cluster, verb) pair with count, mean and max duration."""
    return report(spark, tables, R.cluster_commands, **chosen)


def duration_histogram(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Entries per fixed duration bucket."""
    return report(spark, tables, R.duration_histogram, **chosen)


def cluster_duration_histogram(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Entries per duration bucket and cluster."""
    return report(spark, tables, R.cluster_duration_histogram, **chosen)


def shard_distribution(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Entries and mean duration per shard of sharded clusters."""
    return report(spark, tables, R.shard_distribution, **chosen)


def slow_query_details(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Every matching entry, slowest first."""
    return report(spark, tables, R.slow_query_details, **chosen)


def cluster_names(spark: SparkSession, tables: str) -> DataFrame:
    """Every cluster name in the table, for the cluster picker."""
    return R.cluster_names(log_of(spark, tables))


def ingestion_check(spark: SparkSession, tables: str) -> DataFrame:
    """Entries per cluster in 5-minute bins over the hour before the end of the data."""
    log = log_of(spark, tables)
    return R.ingestion_check(log, as_of=day_end_after_newest(log))


def slowest_entries(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 slowest entries of the whole table, ranked."""
    return R.slowest_entries(log_of(spark, tables))


def export_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster: how late entries reach the table (median, P95, max, late count)."""
    return R.export_lag(log_of(spark, tables))


def hourly_tail_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster and hour over the whole table: entries, exact P95 and P99."""
    return DG.hourly_tail_latency(log_of(spark, tables))


def key_prefix_hotspots(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Per verb and keyspace over the last whole day of data."""
    return report(spark, tables, DG.key_prefix_hotspots, **chosen)


def shard_imbalance(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """Busiest-shard share per sharded cluster over the last whole day of data."""
    return report(spark, tables, DG.shard_imbalance, **chosen)


def latency_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster hours whose P95 is over twice the median of the previous 24 hourly P95s."""
    return DG.latency_regressions(log_of(spark, tables))


def client_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Per endpoint and caller: new entries of the landed snapshots and their durations."""
    return DG.client_hotspots(snapshots_of(spark, tables))


def verb_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster and verb: share of entries on the last two whole days of data."""
    return DG.verb_shift(log_of(spark, tables))


# ---------------------------------------------------------------- filters

# Each part of the shared report filter on its own, and all four together.


def filter_time_range(
    spark: SparkSession, tables: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Rows in ``[start, end)``; by default the last whole day of data."""
    log = log_of(spark, tables)
    if start is None and end is None:
        f = default_filters(log)
        start, end = f.start, f.end
    return flt.time_range(log, start, end)


def filter_min_duration(spark: SparkSession, tables: str, minimum_ms: int = 50) -> DataFrame:
    """Rows at least ``minimum_ms`` milliseconds slow."""
    return flt.min_duration(log_of(spark, tables), minimum_ms)


def filter_command(spark: SparkSession, tables: str, keyword: str = "USER:") -> DataFrame:
    """Rows whose whole command contains ``keyword``, ignoring case."""
    return flt.command_contains(log_of(spark, tables), keyword)


def filter_cluster(spark: SparkSession, tables: str, cluster: str | None = "hub-cache-prod") -> DataFrame:
    """Rows of one cluster (``None`` for all)."""
    return flt.cluster_is(log_of(spark, tables, cluster), cluster)


def filter_combined(
    spark: SparkSession,
    tables: str,
    min_duration_ms: int = 10,
    keyword: str = "get",
    cluster: str | None = "hub-cache-prod",
) -> DataFrame:
    """The last whole day of data, at least 10 ms, commands containing 'get', one cluster."""
    chosen = {"min_duration_ms": min_duration_ms, "keyword": keyword, "cluster": cluster}
    return report(spark, tables, lambda log, filters: filters.apply(log), **chosen)


def conform_log_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The log rows with exactly the nine declared columns; missing names become ''."""
    return log_of(spark, tables)


def dashboard_refresh(spark: SparkSession, tables: str, **chosen) -> DataFrame:
    """The twelve filtered reports of the last whole day of data, as (report, row) lines."""
    return report(spark, tables, refresh_as_rows, **chosen)


def dashboard_presets(spark: SparkSession, tables: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Headline figures for every range and cluster of the pickers, ending at ``as_of``.

    By default that is the first midnight after the newest entry.
    """
    log = log_of(spark, tables)
    return PS.dashboard_presets(log, as_of or day_end_after_newest(log))


def slow_storms(spark: SparkSession, tables: str) -> DataFrame:
    """Storms of slow commands on one shard in the whole history, with length, cost and leading verb."""
    return SS.slow_storms(log_of(spark, tables))


def command_templates(spark: SparkSession, tables: str) -> DataFrame:
    """The whole history's commands grouped by shape, with count, total duration and P95."""
    return TP.command_templates(log_of(spark, tables))


def rolling_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster and hour, P95 and P99 of the trailing seven days, from stored hourly summaries."""
    path = fresh_dir(spark, "latency-summaries")
    LH.append_summaries(log_of(spark, tables), path)
    return LH.rolling_latency(LH.read_summaries(spark, path))


def keyword_index(spark: SparkSession, tables: str) -> DataFrame:
    """The clusters and days in which each word of a command occurs, written as an index and read back."""
    path = fresh_dir(spark, "keyword-index")
    KI.append_index(log_of(spark, tables), path)
    return KI.read_index(spark, path)


def command_turnover(
    spark: SparkSession,
    tables: str,
    first_day: dt.date = dt.date(2026, 2, 16),
    change: dt.date = dt.date(2026, 2, 23),
    end: dt.date = dt.date(2026, 3, 2),
) -> DataFrame:
    """Per cluster, the estimated numbers of commands that vanished, appeared or stayed from one week to the next."""
    path = fresh_dir(spark, "command-sets")
    TO.append_command_sets(log_of(spark, tables), path)
    return TO.command_turnover(TO.read_command_sets(spark, path), first_day, change, end)


# ---------------------------------------------------------------- snapshots


def snapshots_of(spark: SparkSession, tables: str) -> DataFrame:
    """The landed poll snapshots of ``tables``, with their declared schema."""
    use_utc(spark)
    return read_snapshots(spark, tables)


def snapshot_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct landed snapshot row (files landed twice collapse)."""
    return PL.snapshot_scan(snapshots_of(spark, tables))


def skip_failed_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct rows of polls that did not fail."""
    return PL.skip_failed_polls(snapshots_of(spark, tables))


def newest_per_poll(spark: SparkSession, tables: str, n: int = PL.DEFAULT_BATCH_SIZE) -> DataFrame:
    """At most the ``n`` newest entries of each poll."""
    return PL.newest_per_poll(snapshots_of(spark, tables), n)


def poll_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One line per landed poll: times, entries, id range, failure."""
    return PL.poll_summary(snapshots_of(spark, tables))


def failed_polls(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard: failure count, first and last failure, latest error."""
    return PL.failed_polls(snapshots_of(spark, tables))


def new_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Each entry of the landed snapshots once, by the cursor rule, without saved cursors."""
    return CR.new_entries(snapshots_of(spark, tables))


def counter_resets(spark: SparkSession, tables: str) -> DataFrame:
    """Polls whose highest id fell below the shard's cursor."""
    return CR.counter_resets(snapshots_of(spark, tables))


def capture_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Polls that skip ids past the cursor: entries lost between polls."""
    return CR.capture_loss(snapshots_of(spark, tables))


def missed_resets(spark: SparkSession, tables: str) -> DataFrame:
    """Resets the cursor rule misses, and the entries it skips there."""
    return CR.missed_resets(snapshots_of(spark, tables))


def upgrade_snapshots_of(spark: SparkSession, tables: str) -> DataFrame:
    """Landed snapshots that also carry the server's log length and start time."""
    use_utc(spark)
    return read_table(spark, tables, "upgrade_snapshots")


def recover_skipped(spark: SparkSession, tables: str) -> DataFrame:
    """Entries the cursor rule never emitted because it missed a server restart."""
    return RS.recover_skipped(upgrade_snapshots_of(spark, tables))


def loss_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Lost entries per late poll: cut off by the batch size, or already dropped by the server."""
    return RS.loss_causes(upgrade_snapshots_of(spark, tables))


def fleet_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster: configured or not, shards answering, new, lost and failed polls, last success."""
    return FL.fleet_health(snapshots_of(spark, tables), registry_of(spark, tables))


def poll_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster, what other poll intervals and batch sizes would have lost."""
    return PP.poll_plan(snapshots_of(spark, tables))


def restart_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per poll, the saved cursor in force and the entries that a restart just before it would repeat or skip."""
    return RC.restart_repeats(snapshots_of(spark, tables), read_exporter_state(spark, tables), registry_of(spark, tables))


def merge_shards(spark: SparkSession, tables: str) -> DataFrame:
    """New entries of each cluster poll numbered across shards by time."""
    return PL.merged_new_entries(snapshots_of(spark, tables))


# ---------------------------------------------------------------- registry and cursors


def registry_of(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster registry built from the deployments' cluster lists."""
    use_utc(spark)
    return RG.cluster_registry(read_cluster_configs(spark, tables))


def imported_cursors_of(spark: SparkSession, tables: str) -> DataFrame:
    """Cursors imported from the latest copy of every exporter state file."""
    return CU.import_cursors(read_exporter_state(spark, tables), registry_of(spark, tables))


def cluster_registry(spark: SparkSession, tables: str) -> DataFrame:
    """The registry, written as a small table and read back."""
    path = fresh_dir(spark, "registry")
    registry_of(spark, tables).coalesce(1).write.parquet(path)
    return spark.read.schema(RG_SCHEMA).parquet(path)


def validate_registry(spark: SparkSession, tables: str, identity_auth: bool = False) -> DataFrame:
    """The first reason each registry entry cannot be polled, or null."""
    return RG.validate_registry(registry_of(spark, tables), identity_auth)


def cursor_table(spark: SparkSession, tables: str) -> DataFrame:
    """Saved cursor files imported into one cursor table, written and read back."""
    root = fresh_dir(spark, "cursors")
    CU.write_cursor_table(imported_cursors_of(spark, tables), root)
    return CU.read_cursor_table(spark, root)


def advance_cursors(spark: SparkSession, tables: str) -> DataFrame:
    """Cursors after all landed polls, from the saved ones; written as a new table version."""
    root = fresh_dir(spark, "cursors")
    cursors = CR.advance_cursors(snapshots_of(spark, tables), imported_cursors_of(spark, tables))
    CU.write_cursor_table(cursors, root)
    return CU.read_cursor_table(spark, root)


def resume_from_cursors(spark: SparkSession, tables: str) -> DataFrame:
    """New entries, each shard resuming from its saved cursor."""
    return CR.new_entries(snapshots_of(spark, tables), imported_cursors_of(spark, tables))


def cursor_export(spark: SparkSession, tables: str) -> DataFrame:
    """Advanced cursors as one state document per endpoint, written and read back."""
    path = fresh_dir(spark, "state-documents")
    cursors = CR.advance_cursors(snapshots_of(spark, tables), imported_cursors_of(spark, tables))
    CU.cursor_documents(cursors).write.parquet(path)
    return spark.read.schema("endpoint string, body string").parquet(path)


def label_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each successful snapshot row with its cluster's configured host and name."""
    return NZ.labelled_rows(snapshots_of(spark, tables), registry_of(spark, tables))


def normalize_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Each successful snapshot row as an archive record."""
    return NZ.normalize_entries(snapshots_of(spark, tables), registry_of(spark, tables))


def unregistered_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Polled endpoints no deployment lists, with landed volume and time span."""
    return PL.unregistered_endpoints(snapshots_of(spark, tables), registry_of(spark, tables))


# ---------------------------------------------------------------- archive and log table


def archive_of(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined lines) of the archive files."""
    use_utc(spark)
    return AR.archive_scan(read_archive_lines(spark, tables))


def archive_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of the archive files; damaged lines go to a quarantine folder."""
    records, quarantine = archive_of(spark, tables)
    quarantine.write.parquet(fresh_dir(spark, "archive-quarantine"))
    return records


def to_log_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Valid archive lines as the nine log columns, with file and line number."""
    records, _ = archive_of(spark, tables)
    return AR.records_to_log_rows(records)


def archive_append(spark: SparkSession, tables: str) -> DataFrame:
    """New entries appended as JSON lines to a fresh archive folder, read back."""
    path = fresh_dir(spark, "archive")
    labelled = NZ.label_clusters(CR.new_entries(snapshots_of(spark, tables)), registry_of(spark, tables))
    AR.append_archive(NZ.archive_records(labelled), path)
    return AR.read_archive(spark, path)


def log_table_append(spark: SparkSession, tables: str) -> DataFrame:
    """Every slow_log row appended to a fresh table partitioned by event date, read back."""
    path = fresh_dir(spark, "log-table")
    LT.append_log(log_of(spark, tables), path)
    return LT.read_log_table(spark, path)


def log_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated deliveries removed: this run's copy of the table is compacted in place.

    The job builds its own table from the log rows, then replaces that
    table's ``event_date`` partitions with the kept rows (dynamic partition
    overwrite, after the kept rows are written out once so the table can be
    both source and target). Only files this run created are replaced.
    """
    path = fresh_dir(spark, "log-table")
    LT.append_log(log_of(spark, tables), path)
    kept = cut_lineage(LT.with_event_date(LT.compact_log(LT.read_log_table(spark, path))), "compacted")
    _replace_own_partitions(kept, path)
    return LT.read_log_table(spark, path).select(*LOG_COLUMNS)


def _replace_own_partitions(rows: DataFrame, path: str) -> None:
    """Dynamic partition overwrite of a table created earlier in the same run."""
    spark = rows.sparkSession
    LT.prepare_parquet_writes(spark)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("event_date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def log_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Newly landed entries merged into a copy of the log table; returns the inserted rows."""
    path = fresh_dir(spark, "log-table")
    LT.append_log(log_of(spark, tables), path)
    return merge_landed(spark, tables, path)


def merge_landed(spark: SparkSession, tables: str, table: str) -> DataFrame:
    """Append the landed entries that a log table lacks; returns them. A second run adds nothing."""
    labelled = NZ.label_clusters(CR.new_entries(snapshots_of(spark, tables)), registry_of(spark, tables))
    inserted = cut_lineage(LT.upsert_candidates(NZ.log_rows_from_entries(labelled), LT.read_log_table(spark, table)))
    LT.append_log(inserted, table)
    return inserted


def id_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per shard and life of its id counter, the id ranges that log table, archive and landing hold, and those lost."""
    landed = NZ.label_clusters(CR.new_entries(snapshots_of(spark, tables), payload=["polled_at"]), registry_of(spark, tables))
    landed = landed.select(F.col("redis_host").alias("RedisHost"), F.col("node").alias("Node"), F.col("id").alias("SlowlogId"),
                           F.col("polled_at").alias("ExportedAt"))
    archived = AR.records_to_log_rows(archive_of(spark, tables)[0], keep_position=False)
    return CV.id_coverage(log_of(spark, tables), archived, landed)


def log_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """The log table rewritten so that a cluster's hour lies in few files of its day, and read back.

    The share of files that such a query opens is written beside the table, per day.
    """
    use_utc(spark)
    path, index = fresh_dir(spark, "clustered-log"), fresh_dir(spark, "clustered-log-files")
    LL.write_clustered(read_log(spark, tables), path)
    LL.index_files(spark, path, index)
    LL.opened_share(LL.read_file_index(spark, index)).coalesce(1).write.parquet(fresh_dir(spark, "clustered-log-opened"))
    return LT.read_log_table(spark, path).select(*LOG_COLUMNS)


def ingest_to_report(spark: SparkSession, tables: str) -> DataFrame:
    """One full cycle: landed entries merged into a log table, then its last 24 hours by cluster."""
    path = fresh_dir(spark, "log-table")
    LT.append_log(log_of(spark, tables), path)
    return merge_and_report(spark, tables, path)


def merge_and_report(spark: SparkSession, tables: str, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Merge the landed entries into a log table and compare its clusters over the 24 hours before ``as_of``.

    ``NewCount`` are the entries this run added. By default the range ends at the first full hour after the
    newest entry, and only the days it touches are read.
    """
    inserted = merge_landed(spark, tables, table)
    log = LT.read_log_table_for_reports(spark, table)
    last_day = Filters.last("24h", as_of=as_of or hour_end_after_newest(log))
    added = R.cluster_counts(conform_log(inserted), last_day).withColumnRenamed("Count", "NewCount")
    report = R.cluster_comparison(log, last_day).join(added, "ClusterName", "left")
    figures = ["AvgDuration_ms", "P95Duration_ms", "P99Duration_ms", "MaxDuration_ms", "UniqueCommands"]
    return report.select("ClusterName", "Count", F.coalesce("NewCount", F.lit(0)).cast("long").alias("NewCount"), *figures)


def archive_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Archived entries the log table never received, appended to a copy of that table."""
    records, quarantine = archive_of(spark, tables)
    quarantine.write.parquet(fresh_dir(spark, "archive-quarantine"))
    path = fresh_dir(spark, "log-table")
    LT.append_log(log_of(spark, tables), path)
    return backfill(spark, records, path)


def backfill(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Append to a log table the archive records it lacks; returns them. A second run adds nothing."""
    rows = AR.records_to_log_rows(records, keep_position=False)
    missing = cut_lineage(LT.missing_records(rows, LT.read_log_table(spark, table)))
    LT.append_log(missing, table)
    return missing


def sink_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Export batches whose archived entries the log table lacks."""
    records, _ = archive_of(spark, tables)
    return LT.reconcile(AR.records_to_log_rows(records, keep_position=False), log_of(spark, tables))


def fleet_ingest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-fleet batch ingestion into fresh archive, table, cursor and reset folders."""
    out = IN.ingest_batch(
        snapshots_of(spark, tables),
        registry_of(spark, tables),
        imported_cursors_of(spark, tables),
        archive_path=fresh_dir(spark, "archive"),
        table_path=fresh_dir(spark, "log-table"),
        cursor_path=fresh_dir(spark, "cursors"),
        resets_path=fresh_dir(spark, "counter-resets"),
    )
    return LT.read_log_table(spark, out.checked().table_path).select(*LOG_COLUMNS)


def resumed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """A landing folder ingested twice while it grows; each row with the run that added it.

    The second run sees the first landing again, with the one that followed it.
    """
    registry, root = registry_of(spark, tables), fresh_dir(spark, "resumed-ingest")
    first = snapshots_of(spark, tables)
    later = read_table(spark, tables, "upgrade_snapshots").select(*first.columns)
    runs = [IN.ingest_new(landed, registry, root).checked() for landed in (first, first.unionByName(later))]
    rows = [NZ.log_rows_from_entries(out.entries).select(F.lit(i).alias("run"), *LOG_COLUMNS) for i, out in enumerate(runs, 1)]
    return rows[0].unionByName(rows[1])


def snapshot_top_commands(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent verbs among new entries, straight from the landed snapshots."""
    return IN.snapshot_top_commands(snapshots_of(spark, tables))


# ---------------------------------------------------------------- streaming


def stream_new_entries(spark: SparkSession, tables: str) -> DataFrame:
    """The landed snapshots replayed as a stream; new entries written, then read back."""
    use_utc(spark)
    out, chk = fresh_dir(spark, "stream-entries"), fresh_dir(spark, "stream-entries-checkpoint")
    q = SI.start_new_entries(SI.snapshot_stream(spark, table_path(tables, "slowlog_snapshots")), out, chk)
    q.awaitTermination()
    return CS.read_batches(spark, out, "entries", CS.ENTRY_SCHEMA)


def stream_reset_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The landed snapshots replayed as a stream; one alert per counter reset."""
    use_utc(spark)
    out, chk = fresh_dir(spark, "stream-resets"), fresh_dir(spark, "stream-resets-checkpoint")
    q = SI.start_reset_alerts(SI.snapshot_stream(spark, table_path(tables, "slowlog_snapshots")), out, chk)
    q.awaitTermination()
    return CS.read_batches(spark, out, "resets", RESET_SCHEMA)


def silent_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The landed snapshots replayed as a stream; one alert per shard that missed three polls in a row."""
    use_utc(spark)
    out, chk = fresh_dir(spark, "silent-shards"), fresh_dir(spark, "silent-shards-checkpoint")
    snapshots = SI.snapshot_stream(spark, table_path(tables, "slowlog_snapshots"))
    SL.start_silence_alerts(snapshots, registry_of(spark, tables), out, chk).awaitTermination()
    return SL.standing_alerts(spark, out)


def stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshots to archive, then archive to log table, as two streaming queries."""
    use_utc(spark)
    archive, table = fresh_dir(spark, "stream-archive"), fresh_dir(spark, "stream-log-table")
    snaps = SI.snapshot_stream(spark, table_path(tables, "slowlog_snapshots"))
    archive_chk = fresh_dir(spark, "stream-archive-checkpoint")
    SI.start_archive(snaps, registry_of(spark, tables), archive, archive_chk).awaitTermination()
    SI.start_table(spark, archive, table, fresh_dir(spark, "stream-table-checkpoint")).awaitTermination()
    SI.start_quarantine(spark, archive, fresh_dir(spark, "stream-quarantine"),
                        fresh_dir(spark, "stream-quarantine-checkpoint")).awaitTermination()
    return LT.read_log_table(spark, table).select(*LOG_COLUMNS)


def stream_count_trend(spark: SparkSession, tables: str) -> DataFrame:
    """The log rows replayed as a stream; live entries per cluster in 5-minute windows."""
    use_utc(spark)
    out = fresh_dir(spark, "stream-count-trend")
    log = ST.log_stream(spark, table_path(tables, "slow_log"))
    ST.start_trend(ST.live_counts(log), out, fresh_dir(spark, "stream-count-trend-checkpoint")).awaitTermination()
    return ST.read_trend(spark, out, "ClusterName string, TimeGenerated timestamp, Count bigint")


def stream_duration_trend(spark: SparkSession, tables: str) -> DataFrame:
    """The log rows replayed as a stream; live mean duration per cluster in 5-minute windows."""
    use_utc(spark)
    out = fresh_dir(spark, "stream-duration-trend")
    log = ST.log_stream(spark, table_path(tables, "slow_log"))
    chk = fresh_dir(spark, "stream-duration-trend-checkpoint")
    ST.start_trend(ST.live_mean_durations(log), out, chk).awaitTermination()
    return ST.read_trend(spark, out, "ClusterName string, TimeGenerated timestamp, AvgDuration_ms double")


def stream_hot_commands(spark: SparkSession, tables: str) -> DataFrame:
    """The log rows replayed as a stream; the 20 most frequent full commands, from a bounded summary."""
    use_utc(spark)
    out, chk = fresh_dir(spark, "hot-commands"), fresh_dir(spark, "hot-commands-checkpoint")
    HC.start_hot_commands(ST.log_stream(spark, table_path(tables, "slow_log")), out, chk).awaitTermination()
    return HC.hot_commands(spark, out)
