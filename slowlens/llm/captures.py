"""Web archives and their merged capture index.

Pages are written as WARC records, each archive is read back and indexed by
itself, and the sorted indexes are merged into one history ordered by URL key
and time.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import math
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import read_table
from slowlens.session import cut_lineage, fresh_dir

#: Captures merged in one task, about.
RANGE_ROWS = 200_000
_BREAK = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, letters)


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime, least_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to compressed archives in ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id holds the payload; the others are revisits that refer to it.
    Smaller payloads and rows without an id are always held. A null page is
    empty, and a null URL is left out of its record.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    page = page.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    held = page.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    page = page.join(held, "digest", "left")
    revisit = F.coalesce((F.col("page_id") != F.col("first")) & (F.col("bytes") >= least_bytes), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_BREAK * 2), F.when(revisit, "").otherwise(F.col("html")))
    address = F.regexp_replace("url", "[\\x00-\\x20]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_BREAK}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.coalesce(F.concat(F.lit(f"{_BREAK}WARC-Target-URI: "), address), F.lit("")),
        F.lit(f"{_BREAK}WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}{_BREAK}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{_BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       f"{_BREAK}WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit(f"{_BREAK}Content-Type: application/http;msgtype=response{_BREAK}Content-Length: "),
        F.octet_length("http").cast("string"), F.lit(_BREAK * 2), F.col("http"))
    page.withColumn("http", http).select(record.alias("value")).write.option("lineSep", _BREAK * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", 20_000).text(folder)


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline().strip()):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(archive: bytes) -> Iterator[dict]:
    """The captures of one compressed archive, with the digest of what it really holds."""
    lines = gzip.GzipFile(fileobj=io.BytesIO(archive))
    while True:
        offset = lines.tell()
        if not lines.readline():
            return
        head = _headers(lines)
        block = io.BytesIO(lines.read(int(head["content-length"])))
        lines.read(2 * len(_BREAK))
        block.readline()
        length = int(_headers(block)["content-length"])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response":
            payload = block.read()
            length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        page, target = (head.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("warc-record-id", "warc-refers-to"))
        yield {"url_key": url_key(head.get("warc-target-uri")), "captured_at": head["warc-date"],
               "page_id": int(page) if page else None, "payload_bytes": length, "payload_digest": digest,
               "record_type": head["warc-type"], "refers_to": int(target) if target else None, "offset": offset}


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that the pages of a site and its subdomains sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there. After the winner's next
    item is read, only the nodes on its way to the root are played again: one comparison per level.
    """
    sources = [iter(run) for run in runs]
    heads = [next(s, None) for s in sources]
    n = len(runs)

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return (heads[a], a) < (heads[b], b)

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


_INDEX = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("offset", pa.int64()), ("archive", pa.string())])
_INDEX_DDL = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, offset long, archive string")


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0, row["archive"], row["offset"]


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index all archives of a folder and merge the indexes into one, ordered by URL key, time and id.

    Every archive gives one sorted run. The runs are cut into ranges of the
    whole order, which also splits a URL with very many captures, and each
    range is merged in one task. Partitions follow one another in that order.
    ``offset`` is a record's place in the uncompressed ``archive``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                run = sorted(({**r, "archive": path} for r in read_records(archive.as_py())), key=_order)
                if run:
                    yield pa.RecordBatch.from_pylist(run, schema=_INDEX)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                runs.setdefault(row["archive"], []).append((_order(row), tuple(row.values())))
        merged = merge_runs([sorted(run) for _, run in sorted(runs.items())])
        while rows := [row for _, row in zip(range(10_000), merged)]:
            columns = zip(*(values for _, values in rows), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _INDEX, strict=True)], schema=_INDEX)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = cut_lineage(archives.mapInArrow(index, _INDEX_DDL), "capture-runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(runs.count() / RANGE_ROWS))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(merge, _INDEX_DDL)


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, equal ones once, and return the capture history read back from the archives."""
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder, dt.datetime.now(dt.UTC))
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
