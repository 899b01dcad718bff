"""Column expressions on hand-built values, odd ones included."""

import datetime as dt

from slowlens.functions import columns as C

UTC = dt.timezone.utc


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_iso_formats(spark):
    got = _one(spark, C.iso_seconds(C.epoch_seconds_to_ts("s")), "s long", [(0,), (None,), (1772411429,)])
    assert got == ["1970-01-01T00:00:00+00:00", "1970-01-01T00:00:00+00:00", "2026-03-02T00:30:29+00:00"]
    stamps = [(dt.datetime(2026, 3, 1, 0, 0, 1, tzinfo=UTC),), (dt.datetime(2026, 3, 1, 0, 0, 1, 500, tzinfo=UTC),), (None,)]
    assert _one(spark, C.iso_micros("t"), "t timestamp", stamps) == [
        "2026-03-01T00:00:01+00:00",
        "2026-03-01T00:00:01.000500+00:00",
        None,
    ]


def test_time_bins_align_to_the_epoch_before_and_after_1970(spark):
    stamps = [(dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),), (dt.datetime(2026, 3, 1, 0, 29, 59, tzinfo=UTC),)]
    got = _one(spark, C.time_bin("t", 1800), "t timestamp", stamps)
    assert got == [dt.datetime(1969, 12, 31, 23, 30), dt.datetime(2026, 3, 1, 0, 0)]


def test_duration_bucket_boundaries(spark):
    values = [9.999, 10.0, 49.999, 50.0, 99.999, 100.0, 499.999, 500.0, 999.999, 1000.0, 0.0]
    got = _one(spark, C.duration_bucket("d"), "d double", [(v,) for v in values])
    assert [g[0] for g in got] == list("12233445561")


def test_half_up_rounding(spark):
    got = _one(spark, C.us_to_ms_2dp("u"), "u long", [(12345,), (12344,), (5,), (4,), (0,)])
    assert got == [12.35, 12.34, 0.01, 0.0, 0.0]
    df = spark.createDataFrame([(1721003, 8), (3, 2), (0, 0)], "s long, n long")
    assert [r[0] for r in df.select(C.mean_us_to_ms_2dp("s", "n")).collect()] == [215.13, 0.0, None]


def test_decode_and_verb(spark):
    # Made-up command bytes, including an invalid UTF-8 byte, for the test.
    rows = [(b"G\xff x",), (None,), (b"  HGETALL k",), (b"PING",), ("CONFIG GET x".encode(),), (b"\xe2\x82",)]
    decoded = _one(spark, C.decode_command("c"), "c binary", rows)
    assert decoded == ["G� x", "", "  HGETALL k", "PING", "CONFIG GET x", "�"]
    verbs = _one(spark, C.verb(C.decode_command("c")), "c binary", rows)
    assert verbs == ["G�", "", "", "PING", "CONFIG", "�"]


def test_event_date_is_utc(spark):
    got = _one(spark, C.event_date("t"), "t timestamp", [(dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=UTC),)])
    assert got == [dt.date(2026, 3, 1)]
