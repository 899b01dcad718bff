"""The shared log table: Parquet partitioned by the UTC event date.

Writes only append; compaction writes the kept rows to a new table. Reads
use the declared schema, and a time-range filter also bounds ``event_date``
so whole days are pruned before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.functions.columns import digest, event_date
from slowlens.schemas import LOG_COLUMNS, LOG_PARTITIONED
from slowlens.session import cut_lineage
from slowlens.sources.tables import conform_log

# Columns that identify one delivered entry when upserting (the export time and
# the derived milliseconds are left out).
UPSERT_KEY = ["RedisHost", "Node", "SlowlogId", "TimeGenerated", "Duration_us"]


def prepare_parquet_writes(spark: SparkSession) -> None:
    """Write standard INT64 microsecond timestamps that every reader understands."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def with_event_date(log_rows: DataFrame) -> DataFrame:
    rows = conform_log(log_rows)
    return rows.withColumn("event_date", event_date("TimeGenerated"))


def append_log(log_rows: DataFrame, path: str) -> None:
    """Append rows to the table, partitioned by event date; earlier files remain."""
    prepare_parquet_writes(log_rows.sparkSession)
    with_event_date(log_rows).write.mode("append").partitionBy("event_date").parquet(path)


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The table with its nine columns plus ``event_date``."""
    return spark.read.schema(LOG_PARTITIONED).parquet(path)


def read_log_table_for_reports(spark: SparkSession, path: str) -> DataFrame:
    """The conformed nine columns plus ``event_date``, for filtered reports.

    Report filters bound ``event_date`` as well as the event time, so only the
    partitions of the requested days are listed and read.
    """
    return conform_log(read_log_table(spark, path), keep_partition=True)


def compact_log(log: DataFrame, shown: list[Column | str] | None = None) -> DataFrame:
    """One row per delivered entry: exact repeats and later re-sends collapse.

    Rows equal in every column but ``ExportedAt`` form a group that keeps the
    least ``ExportedAt``. A grouping with partial aggregation, so a batch sent
    many times is reduced before the shuffle. Running it again changes
    nothing.

    A caller that needs little of an entry names it in ``shown``. The groups
    stay the same, but a digest stands for their columns in the shuffle, and
    the rows have only what is shown and ``ExportedAt``.
    """
    rows = conform_log(log)
    keys = [c for c in LOG_COLUMNS if c != "ExportedAt"]
    if shown is None:
        return rows.groupBy(*keys).agg(F.min("ExportedAt").alias("ExportedAt")).select(*LOG_COLUMNS)
    alike = digest(*keys)
    rows = rows.select(*shown, "ExportedAt", *alike)
    groups = rows.groupBy(*[c for c in rows.columns if c != "ExportedAt"]).agg(F.min("ExportedAt").alias("ExportedAt"))
    return groups.select(*rows.columns[:-len(alike)])


def compact_into(spark: SparkSession, source: str, target: str, dates: list | None = None) -> None:
    """Write the compacted rows of ``source`` into the table at ``target``.

    Repeats never span days (``TimeGenerated`` is part of the group), so only
    the given days are read; ``None`` compacts every day. The source is left
    as it is; readers move to the target once it is written.
    """
    table = read_log_table(spark, source)
    if dates is not None:
        table = rows_on_dates(table, dates)
    append_log(compact_log(table), target)


def event_dates(rows: DataFrame) -> list:
    """Distinct UTC event dates of ``rows`` (a handful of values: one per day)."""
    return [r[0] for r in rows.select(event_date("TimeGenerated").alias("d")).distinct().collect()]


def rows_on_dates(table: DataFrame, dates: list) -> DataFrame:
    """Only the table's partitions for ``dates`` (pruned at planning time)."""
    if "event_date" not in table.columns:
        return table
    if not dates:
        return table.where(F.lit(False))
    return table.where(F.col("event_date").isin(dates))


def upsert_candidates(new_rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``new_rows`` whose upsert key the table lacks, one per key.

    Within the new rows, a key seen twice keeps the row with the least
    ``ExportedAt``. Only the table partitions of the new rows' dates are read;
    the new rows are materialised once, since both the date list and the join
    need them.
    """
    rows = cut_lineage(conform_log(new_rows))
    first = rows.groupBy(*UPSERT_KEY).agg(F.min_by(F.struct(*LOG_COLUMNS), F.col("ExportedAt")).alias("_r"))
    first = first.select("_r.*")
    # Distinct keys first: repeated deliveries in the table collapse map-side
    # instead of piling onto one join task.
    existing = rows_on_dates(table, event_dates(rows)).select(*UPSERT_KEY).distinct()
    return first.join(existing, UPSERT_KEY, "left_anti").select(*LOG_COLUMNS)


def missing_records(records: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct log rows of ``records`` that the table lacks (equal in all nine columns)."""
    rows = cut_lineage(conform_log(records).distinct())
    present = conform_log(rows_on_dates(table, event_dates(rows))).distinct()
    return rows.join(present, LOG_COLUMNS, "left_anti")


def reconcile(records: DataFrame, table: DataFrame) -> DataFrame:
    """Export batches (RedisHost, ExportedAt) whose entries the table lacks.

    ``archive_entries`` counts a batch's distinct records and
    ``missing_entries`` those with no equal row in the table.
    """
    rows = cut_lineage(conform_log(records).distinct())
    present = conform_log(rows_on_dates(table, event_dates(rows))).distinct().withColumn("_present", F.lit(1))
    marked = rows.join(present, LOG_COLUMNS, "left")
    per_batch = marked.groupBy("RedisHost", "ExportedAt").agg(
        F.count(F.lit(1)).alias("archive_entries"),
        F.sum(F.when(F.col("_present").isNull(), 1).otherwise(0)).cast("long").alias("missing_entries"),
    )
    return per_batch.where(F.col("missing_entries") > 0)
