"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen;
none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Duration buckets of the histogram reports: (label, exclusive upper bound in ms).
# Anything at or above the last bound (so exactly 1000 ms too) is '6: > 1s'.
DURATION_BUCKETS = [
    ("1: < 10ms", 10),
    ("2: 10-50ms", 50),
    ("3: 50-100ms", 100),
    ("4: 100-500ms", 500),
    ("5: 500ms-1s", 1000),
]
LAST_BUCKET = "6: > 1s"

#: Stands behind a JSON text to show that all of it was read.
END_MARK = "end of text"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def verb(command: Column | str = "Command") -> Column:
    """The command's first word, case kept: text before the first space.

    ``'CONFIG GET x'`` gives ``'CONFIG'``; an empty command or one starting
    with a space gives ``''``; a command without a space is its own verb.
    """
    return F.substring_index(col_(command), " ", 1)


def duration_bucket(duration_ms: Column | str = "Duration_ms") -> Column:
    c = col_(duration_ms)
    expr = None
    for label, bound in DURATION_BUCKETS:
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(LAST_BUCKET)


def us_to_ms_2dp(us: Column | str) -> Column:
    """Microseconds to milliseconds rounded half-up to two places.

    Done in integers, ``((us + 5) div 10) / 100``, so that the result never
    depends on how a double happens to round (durations are non-negative).
    """
    c = col_(us).cast("decimal(38,0)")
    return (F.floor((c + 5) / 10).cast("decimal(38,0)") / F.lit(100)).cast("double")


def mean_us_to_ms_2dp(sum_us: Column | str, n: Column | str) -> Column:
    """Mean of microsecond durations as milliseconds, rounded half-up to 2 places.

    ``floor((sum + 5 n) / (10 n)) / 100`` in decimal arithmetic: exact for
    any realistic sum, with no double rounding on the way.
    """
    s = col_(sum_us).cast("decimal(38,0)")
    cnt = col_(n).cast("decimal(38,0)")
    return F.when(
        cnt > 0,
        (F.floor((s + cnt * 5) / (cnt * 10)).cast("decimal(38,0)") / F.lit(100)).cast("double"),
    )


def decode_command(command: Column | str = "command") -> Column:
    """Command bytes as UTF-8 text.

    Each maximal invalid byte sequence becomes one U+FFFD; a missing command
    becomes ``''``. Text input passes through unchanged.
    """
    return F.coalesce(F.make_valid_utf8(col_(command).cast("string")), F.lit(""))


def digest(*columns: str) -> list[Column]:
    """Two 64-bit hashes that stand for the values of ``columns`` where rows are only compared, not shown.

    Rows are equal in ``columns`` exactly when both hashes are; 128 bits leave no chance of a mix-up among the few
    rows that are equal in all else. Hashing skips nulls, so each value goes with a mark for whether it is there.
    """
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(i), *values).alias(f"_digest_{i}") for i in range(2)]


def one_json_value(text: Column | str) -> Column:
    """The text if it is exactly one JSON value, else null.

    JSON functions stop reading after the first value. Read as an array with a known last item, a text that is cut
    short or followed by anything gives another array, or none.
    """
    c = col_(text)
    return F.when(F.try_variant_get(with_end_mark(c), "$[1]", "string") == END_MARK, c)


def with_end_mark(text: Column) -> Column:
    """A text parsed as the first item of an array of two, of which the second is ``END_MARK``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds (null as 0) to a timestamp."""
    return F.timestamp_seconds(F.coalesce(col_(seconds), F.lit(0)).cast("long"))


def iso_seconds(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS+00:00`` in UTC (the session zone must be UTC)."""
    return F.concat(F.date_format(col_(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def iso_micros(ts: Column | str) -> Column:
    """ISO text with ``.ffffff`` only when the microseconds are not zero."""
    c = col_(ts)
    frac = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_SECOND))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(frac == 0, F.lit("")).otherwise(F.date_format(c, ".SSSSSS")),
            F.lit("+00:00"),
        )
    )


def time_bin(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a bin of ``seconds``, aligned to the Unix epoch."""
    c = col_(ts)
    width = seconds * MICROS_PER_SECOND
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def event_date(ts: Column | str = "TimeGenerated") -> Column:
    """UTC calendar date of an instant (the session zone must be UTC)."""
    return F.to_date(col_(ts))
