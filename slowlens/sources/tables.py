"""Readers for the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.schemas import LOG, TABLE_SCHEMAS


def table_path(tables: str, name: str) -> str:
    """A table ``name`` stored as Parquet under the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source only takes folders or globs; this lets a stream
    read a landing folder or a single landed file alike.
    """
    p = path.rstrip("/")
    special = set("[]{}*?\\")
    if not p or any(ch in special for ch in p[-1:]):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def read_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "slowlog_snapshots")


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "slow_log")


def read_archive_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "archive_lines")


def read_cluster_configs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cluster_configs")


def read_exporter_state(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "exporter_state")


def conform_log(df: DataFrame, keep_partition: bool = False) -> DataFrame:
    """Exactly the nine log columns with their declared types.

    A missing or null ``ClusterName`` (early rows, older files) and a null
    ``Node`` become ``''`` so that every report groups and filters them the
    same way. Extra columns are dropped; with ``keep_partition`` the table's
    ``event_date`` is kept last, so time filters can prune whole days.
    """
    present = set(df.columns)
    cols = []
    for field in LOG.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in ("ClusterName", "Node"):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(field.name))
    if keep_partition and "event_date" in present:
        cols.append(F.col("event_date"))
    return df.select(*cols)


def rows_of_cluster(log: DataFrame, cluster: str | None) -> DataFrame:
    """One named cluster's rows of a raw log; all rows for ``None`` or ``''``.

    Conforming fills in missing names, which keeps a later filter from
    reaching the files; this one does reach them.
    """
    return log.where(F.col("ClusterName") == cluster) if cluster else log


def read_log_conformed(spark: SparkSession, tables: str) -> DataFrame:
    return conform_log(read_log(spark, tables))


__all__ = [
    "conform_log",
    "read_archive_lines",
    "read_cluster_configs",
    "read_exporter_state",
    "read_log",
    "read_log_conformed",
    "read_snapshots",
    "read_table",
    "rows_of_cluster",
    "table_path",
]
