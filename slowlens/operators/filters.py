"""The shared four-part report filter: time range, minimum duration, keyword, cluster.

Every dashboard report applies the same filter first. Parameters are bound as
literals (never spliced into query text), unset parts are left out of the
predicate entirely, and time bounds are literal instants so that Parquet row
groups and ``event_date`` partitions outside the range are skipped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DAY_US = 86_400_000_000

# Preset report ranges of the dashboard.
PRESET_SPANS = {
    "1h": dt.timedelta(hours=1),
    "4h": dt.timedelta(hours=4),
    "12h": dt.timedelta(hours=12),
    "24h": dt.timedelta(hours=24),
    "48h": dt.timedelta(hours=48),
    "7d": dt.timedelta(days=7),
}


def as_utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def time_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows with ``start <= TimeGenerated < end`` (either bound may be open)."""
    pred = _time_predicate(start, end, "event_date" in df.columns)
    return df if pred is None else df.where(pred)


def min_duration(df: DataFrame, minimum_ms: int) -> DataFrame:
    """Rows with ``Duration_ms >= minimum_ms`` (whole milliseconds, inclusive)."""
    if not minimum_ms:
        return df
    return df.where(F.col("Duration_ms") >= F.lit(int(minimum_ms)))


def command_contains(df: DataFrame, keyword: str) -> DataFrame:
    """Rows whose whole command contains ``keyword`` literally, ignoring case.

    ``_``, ``%`` and ``*`` are ordinary characters here; an empty keyword passes
    every row.
    """
    if not keyword:
        return df
    return df.where(F.contains(F.lower(F.col("Command")), F.lit(keyword.lower())))


def cluster_is(df: DataFrame, cluster: str | None) -> DataFrame:
    """Rows of one cluster, compared exactly; ``None`` passes every row.

    A null ``ClusterName`` counts as ``''``.
    """
    if cluster is None:
        return df
    return df.where(F.coalesce(F.col("ClusterName"), F.lit("")) == F.lit(cluster))


def _time_predicate(
    start: dt.datetime | None, end: dt.datetime | None, partitioned: bool
) -> Column | None:
    preds = []
    t = F.col("TimeGenerated")
    if start is not None:
        s = as_utc(start)
        preds.append(t >= F.lit(s))
        if partitioned:
            preds.append(F.col("event_date") >= F.lit(s.date()))
    if end is not None:
        e = as_utc(end)
        preds.append(t < F.lit(e))
        if partitioned:
            # A range ending exactly at midnight holds nothing of that day.
            at_midnight = e == dt.datetime.combine(e.date(), dt.time(), tzinfo=UTC)
            last_day = e.date() - dt.timedelta(days=1) if at_midnight else e.date()
            preds.append(F.col("event_date") <= F.lit(last_day))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


@dataclass(frozen=True)
class Filters:
    """Report parameters. ``cluster=None`` means all clusters."""

    start: dt.datetime | None = None
    end: dt.datetime | None = None
    min_duration_ms: int = 0
    keyword: str = ""
    cluster: str | None = None

    @classmethod
    def last(
        cls,
        span: dt.timedelta | str = "24h",
        as_of: dt.datetime | None = None,
        **kwargs,
    ) -> Filters:
        """The range ``[as_of - span, as_of)``; ``as_of`` defaults to now (UTC)."""
        if isinstance(span, str):
            span = PRESET_SPANS[span]
        end = as_utc(as_of) if as_of is not None else dt.datetime.now(UTC)
        return cls(start=end - span, end=end, **kwargs)

    def apply(self, log: DataFrame) -> DataFrame:
        """The passing rows of a conformed log (a partitioned table also prunes by date)."""
        df = time_range(log, self.start, self.end)
        df = min_duration(df, self.min_duration_ms)
        df = command_contains(df, self.keyword)
        return cluster_is(df, self.cluster)


def hour_end_after_newest(log: DataFrame) -> dt.datetime:
    """The first full UTC hour after the newest entry of ``log``."""
    return _end_after_newest(log, DAY_US // 24)


def day_end_after_newest(log: DataFrame) -> dt.datetime:
    """The first UTC midnight after the newest entry of ``log``.

    Used as the default end of a report range over a historical table, so the
    default report covers the last whole day of data. One small aggregate over
    a single column; on a table partitioned by ``event_date`` only the newest
    partition is read.
    """
    return _end_after_newest(log, DAY_US)


def _end_after_newest(log: DataFrame, unit_us: int) -> dt.datetime:
    if "event_date" in log.columns:
        day = log.select(F.max("event_date").alias("d")).first()["d"]
        if day is None:
            return dt.datetime.now(UTC)
        log = log.where(F.col("event_date") == F.lit(day))
    newest = log.select(F.max(F.unix_micros(F.col("TimeGenerated"))).alias("m")).first()["m"]
    if newest is None:
        return dt.datetime.now(UTC)
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=(newest // unit_us + 1) * unit_us)


# DuckDB statements stating what the filter jobs return with their default
# parameters (the last whole UTC day of data for the time range).
_NINE = """TimeGenerated, SlowlogId, Duration_us, Duration_ms, Command, RedisHost,
       coalesce(ClusterName, '') AS ClusterName, Node, ExportedAt"""
_LAST_DAY = """TimeGenerated >= (SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400)
                                 - INTERVAL 24 HOUR FROM slow_log)
  AND TimeGenerated < (SELECT to_timestamp(((epoch_us(max(TimeGenerated)) // 86400000000) + 1) * 86400) FROM slow_log)"""

FILTER_TIME_RANGE_SQL = f"SELECT {_NINE} FROM slow_log WHERE {_LAST_DAY}"
FILTER_MIN_DURATION_SQL = f"SELECT {_NINE} FROM slow_log WHERE Duration_ms >= 50"
FILTER_COMMAND_SQL = f"SELECT {_NINE} FROM slow_log WHERE contains(lower(Command), lower('USER:'))"
FILTER_CLUSTER_SQL = f"SELECT {_NINE} FROM slow_log WHERE coalesce(ClusterName, '') = 'hub-cache-prod'"
FILTER_COMBINED_SQL = f"""SELECT {_NINE} FROM slow_log
WHERE {_LAST_DAY} AND Duration_ms >= 10 AND contains(lower(Command), 'get')
  AND coalesce(ClusterName, '') = 'hub-cache-prod'"""
CONFORM_LOG_SCHEMA_SQL = f"SELECT {_NINE} FROM slow_log"
