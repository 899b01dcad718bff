"""The exporter archive: JSON lines, one record per exported entry.

Reading parses each line once into a VARIANT and checks the JSON type of every
field, so a number written as text, a float id or a cut-short line is caught
without a Python UDF. Writing appends JSON lines and never overwrites; a
null ``node`` is left out of the line, as the exporter does for single
endpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.functions.columns import END_MARK, with_end_mark
from slowlens.schemas import ARCHIVE_COLUMNS, ARCHIVE_RECORD

# ISO-8601 date-time with an explicit offset (or Z), optional fraction.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

INTEGER_FIELDS = ["id", "duration_us"]
STRING_FIELDS = ["timestamp", "command", "redis_host", "cluster_name", "exported_at"]


def _type_of(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, ``blank`` and the typed record fields.

    A valid line is a JSON object with integer ``id`` and ``duration_us``,
    numeric ``duration_ms``, string ``timestamp``, ``command``, ``redis_host``,
    ``cluster_name`` and ``exported_at`` (both times ISO-8601 with an offset),
    and ``node`` either absent or a string. Other keys are ignored. Text after
    the object makes the line invalid.
    """
    # Inlined from an array of one, a line is parsed once, and later filters are not pushed below the parse.
    line = F.transform(F.array(with_end_mark(F.col("line"))), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == END_MARK, F.try_variant_get(v, "$[0]", "variant")))
    record = F.transform(line, _record)
    return lines.select("source_file", "line_no", "line", F.col("line").rlike(r"^\s*$").alias("blank"), F.inline_outer(record))


def _record(v: Column) -> Column:
    """A parsed line as ``valid`` and the typed fields."""
    times = {}
    for field in ("timestamp", "exported_at"):
        text = F.try_variant_get(v, f"$.{field}", "string")
        times[field] = F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))
    node_type = _type_of(v, "node")
    checks = [F.schema_of_variant(v).startswith("OBJECT")]
    checks += [_type_of(v, f).isin(*INTEGER_TYPES) for f in INTEGER_FIELDS]
    checks += [_type_of(v, f) == "STRING" for f in STRING_FIELDS]
    checks += [_is_number(_type_of(v, "duration_ms")), node_type.isNull() | (node_type == "STRING")]
    checks += [t.isNotNull() for t in times.values()]
    valid = F.lit(True)
    for check in checks:
        valid = valid & F.coalesce(check, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.try_variant_get(v, "$.id", "bigint").alias("id"),
        times["timestamp"].alias("timestamp"),
        F.try_variant_get(v, "$.duration_us", "bigint").alias("duration_us"),
        F.try_variant_get(v, "$.duration_ms", "double").alias("duration_ms"),
        F.try_variant_get(v, "$.command", "string").alias("command"),
        F.try_variant_get(v, "$.redis_host", "string").alias("redis_host"),
        F.try_variant_get(v, "$.cluster_name", "string").alias("cluster_name"),
        times["exported_at"].alias("exported_at"),
        F.try_variant_get(v, "$.node", "string").alias("node"),
    )


RECORD_COLUMNS = [
    "source_file",
    "line_no",
    "id",
    "timestamp",
    "duration_us",
    "duration_ms",
    "command",
    "redis_host",
    "cluster_name",
    "exported_at",
    "node",
]


def archive_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): typed records of valid lines, and damaged lines.

    Blank lines are neither; every other invalid line is quarantined with its
    file, line number and text.
    """
    parsed = parse_archive_lines(lines)
    records = parsed.where(F.col("valid")).select(*RECORD_COLUMNS)
    quarantine = parsed.where(~F.col("valid") & ~F.col("blank")).select("source_file", "line_no", "line")
    return records, quarantine


def records_to_log_rows(records: DataFrame, keep_position: bool = True) -> DataFrame:
    """Typed archive records to the nine log columns (``Node`` '' when absent)."""
    lead = ["source_file", "line_no"] if keep_position else []
    return records.select(
        *lead,
        F.col("timestamp").alias("TimeGenerated"),
        F.col("id").alias("SlowlogId"),
        F.col("duration_us").alias("Duration_us"),
        F.col("duration_ms").alias("Duration_ms"),
        F.col("command").alias("Command"),
        F.col("redis_host").alias("RedisHost"),
        F.col("cluster_name").alias("ClusterName"),
        F.coalesce(F.col("node"), F.lit("")).alias("Node"),
        F.col("exported_at").alias("ExportedAt"),
    )


def append_archive(records: DataFrame, path: str) -> None:
    """Append records as UTF-8 JSON lines; existing files are never touched.

    Non-ASCII text is written as is, and a null ``node`` is left out of the
    line. Each run adds new part files, so running twice writes the lines
    twice.
    """
    records.select(*ARCHIVE_COLUMNS).write.mode("append").option("ignoreNullFields", "true").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive records written by ``append_archive``, with the declared schema."""
    return spark.read.schema(ARCHIVE_RECORD).json(path)


__all__ = [
    "append_archive",
    "archive_scan",
    "parse_archive_lines",
    "read_archive",
    "records_to_log_rows",
]
