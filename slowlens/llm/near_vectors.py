"""Near-duplicate embeddings: lattice hashing finds candidates, cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import connected_components, groups_in_order, matrix, mix64, read_table, seeds, usable_vectors
from slowlens.session import cut_lineage

#: Hash tables, and lattice points that together make a cell of a table.
TABLES = 28
LATTICES = 2
#: Length of a unit vector in lattice units; larger makes finer cells.
SCALE = 2.0
#: Vectors of one cell or component compared in one task; larger groups are compared block by block.
BLOCK = 1000


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row, doubled to be whole, and the best point of the other coset.

    E8 is the points of D8 (whole coordinates, even sum) and the same points
    moved by one half; each half is decoded by rounding and, where the sum is
    odd, rounding the worst coordinate the other way.
    """

    def d8(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = d8(x), d8(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """Keys of each unit vector's own cell and the probed neighbouring cells in every table."""
    rng = np.random.default_rng(8)
    weights = seeds(8 * LATTICES, start=500).reshape(LATTICES, 8) | np.uint64(1)
    keys = []
    for table in range(TABLES):
        cells = np.full((len(vectors), 1), mix64(np.uint64([table + 1]))[0])
        for part in range(LATTICES):
            projected = vectors @ rng.normal(scale=SCALE / np.sqrt(8), size=(vectors.shape[1], 8)) + rng.random(8) * 2
            points = np.stack(nearest_e8(projected), axis=1).astype(np.uint64)
            names = mix64((points * weights[part]).sum(axis=2) + np.uint64(part))
            cells = mix64(cells[:, :, None] * np.uint64(3) + names[:, None, :]).reshape(len(vectors), -1)
        keys.append(cells)
    return np.concatenate(keys, axis=1).view(np.int64)


def _in_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """Deal the members of each key into groups ``(key, low, high)`` in which every pair meets.

    A key with up to ``block`` members is one group. A larger one is cut into
    blocks, and each pair of blocks is a group.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    return (
        members.join(sizes.select(key, F.ceil(F.col("n") / block).cast("int").alias("blocks")), key)
        .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "rep"))


def _compared(groups: DataFrame, classes: DataFrame, key: str, function, schema: str) -> DataFrame:
    """Give each group its vectors and apply a function to the table of each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_in_order(batches, [key, "low", "high"]):
            if group.num_rows > 1 and (found := function(group)) is not None:
                yield found

    keys = [key, "low", "high"]
    return groups.join(classes, "rep").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _cosines(group: pa.Table) -> np.ndarray:
    vectors = matrix(group.column("embedding"))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return vectors @ vectors.T


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, in double precision.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vector reachable over links, itself included)
    and ``kept``. Vectors that are null, zero, of unusual length or not finite
    link with nothing, and so do rows without an id, which have a null
    component and are kept.

    Equal vectors are reduced to one first. Vectors that share a lattice cell
    in any table are compared there, and a cell reports only enough links to
    join its members. All pairs within a component are then counted, block by
    block, and never written out.
    """
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                            .where("vec_id IS NOT NULL"))
    classes = cut_lineage(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                unit = matrix(part.column("embedding"))
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                keys = lattice_cells(unit)
                reps = np.repeat(part.column("rep").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(reps)], ["cell", "rep"])

    def forest(group: pa.Table) -> pa.RecordBatch | None:
        linked = _cosines(group) >= threshold
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        reps, left = group.column("rep").to_numpy(), linked.any(axis=1)
        a, b = [], []
        while left.any():
            queue = [int(left.argmax())]
            left[queue[0]] = False
            while queue:
                at = queue.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                queue.extend(new.tolist())
                a.append(np.full(len(new), reps[at]))
                b.append(reps[new])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def count(group: pa.Table) -> pa.RecordBatch:
        own, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
        linked = _cosines(group) >= threshold
        np.fill_diagonal(linked, False)
        if group.column("low")[0] != group.column("high")[0]:
            linked &= own[:, None] != own[None, :]
        return pa.RecordBatch.from_arrays([group.column("rep").combine_chunks(), pa.array(linked @ copies)], ["rep", "links"])

    found = _compared(_in_blocks(classes.mapInArrow(cells, "cell long, rep long"), "cell", block),
                      classes, "cell", forest, "a long, b long")
    components = connected_components(found).select(F.col("node").alias("rep"), "component")
    links = _compared(_in_blocks(components, "component", block), classes, "component", count, "rep long, links long")
    links = links.groupBy("rep").agg(F.sum("links").alias("links"))
    named = classes.join(components, "rep", "left").join(links, "rep", "left").where(
        "copies > 1 OR component IS NOT NULL").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component"))
    ids = F.col("vec_id").cast("long")
    return vectors.select(ids.alias("vec_id"), "embedding").join(named, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
