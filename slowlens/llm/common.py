"""Helpers the corpus operators share: table readers, hashing, Arrow batches, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.session import cut_lineage

#: Rows in one Arrow batch; texts may be long, so batches stay short.
TEXT_BATCH_ROWS = 512


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder, with Arrow batches short enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(count: int, start: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit numbers."""
    steps = np.arange(start + 1, start + count + 1, dtype=np.uint64)
    return mix64(steps * np.uint64(0x9E3779B97F4A7C15))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array end to end, and where each text starts (and the last one ends)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text each (one row at least)."""
    _, starts = utf8_buffers(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + max_bytes, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def connected_components(links: DataFrame) -> DataFrame:
    """Group nodes joined by links: one row ``(node, component)`` for each node of a link.

    ``links`` has the columns ``a`` and ``b``. A component is named by its
    smallest node. Neighbours are moved to smaller nodes by alternating large
    and small stars until every node hangs on its component's smallest node;
    each round is written to the shared folder, so no plan grows and a lost
    executor costs one round at most. Groups are only ever reduced to their
    minimum, never gathered.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        joined = edges.join(smallest, "a")
        if large:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                               F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    now = state(edges)
    while now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = star(both, large=True).where("a != b").distinct()
        edges = cut_lineage(star(moved, large=False).where("a != b").distinct(), "links")
        before, now = now, state(edges)
        if now == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def usable_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers.

    Vectors of another length than most are left out too, as nothing can be
    compared with them.
    """
    sized = df.where(f"size({column}) > 0").groupBy(F.size(column).alias("n")).count()
    usual = sized.orderBy(F.desc("count"), "n").first()
    return df.where(
        (F.size(column) == (usual.n if usual else 0))
        & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(column, lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a double-precision matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def groups_in_order(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches, sorted by integer keys, into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(columns[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
