"""Near-duplicate documents by fast similarity sketches, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import connected_components, map_batches, mix64, read_table, seeds, text_slices
from slowlens.llm.shingles import shingle_sets
from slowlens.session import cut_lineage

#: Chance that two documents exactly at the threshold share no band.
MISSED = 1e-4
#: Shingles compared in one task at a time; larger candidate groups are split.
GROUP_SHINGLES = 1_000_000

_VALUE_BITS = np.uint64(44)
_VALUE_MASK = np.uint64((1 << 44) - 1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes.

    Each round places every item into a hashed bin, and a bin keeps the
    smallest value of the first round that reached it, so large sets are done
    after one or two rounds. After ``bins`` rounds, the next ``bins`` rounds
    fill one given bin each, so that no coordinate stays empty. Two sets agree
    in a coordinate with a chance equal to their Jaccard similarity.
    """
    filled = np.full(bins, _EMPTY)
    done = 0
    while done < bins and (filled == _EMPTY).any():
        rounds = min(bins - done, max(1, math.ceil(8 * bins / len(items))), max(1, 2_000_000 // len(items)))
        hashed = mix64(items[None, :] ^ seeds(rounds, start=10_000 + done)[:, None])
        value = (hashed & _VALUE_MASK) | (np.arange(done, done + rounds, dtype=np.uint64)[:, None] << _VALUE_BITS)
        place = ((hashed >> _VALUE_BITS) * np.uint64(bins)) >> np.uint64(20)
        np.minimum.at(filled, place.ravel().astype(np.int64), value.ravel())
        done += rounds
    for bin_ in np.flatnonzero(filled == _EMPTY):
        hashed = mix64(items ^ seeds(1, start=10_000 + bins + int(bin_)))
        filled[bin_] = (hashed & _VALUE_MASK).min() | np.uint64(bins + bin_) << _VALUE_BITS
    return filled


def band_shape(threshold: float) -> tuple[int, int]:
    """Coordinates per band and number of bands, so that a pair at the threshold is missed once in ``1 / MISSED``."""
    rows = max(1, int(1.35 / -math.log(threshold))) if threshold < 1 else 8
    return rows, math.ceil(math.log(MISSED) / math.log(1 - min(threshold, 0.99) ** rows))


def sketch_documents(docs: DataFrame, threshold: float) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, a 128-bit name of its shingle set, band keys."""
    rows, bands = band_shape(threshold)
    weights = seeds(rows * bands, start=90_000).reshape(bands, rows) | np.uint64(1)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second, keys = [], [], [], []
        for part in text_slices(batch, "text"):
            for items in shingle_sets(part.column("text")):
                sizes.append(len(items))
                first.append(int(items.sum().view(np.int64)) if len(items) else 0)
                second.append(int(mix64(items + np.uint64(1)).sum().view(np.int64)) if len(items) else 0)
                if len(items):
                    coordinates = sketch(items, rows * bands).reshape(bands, rows)
                    keys.append(mix64((mix64(coordinates) * weights).sum(axis=1)).view(np.int64))
                else:
                    keys.append(None)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
             pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                       run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def linked_groups(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the index of the first set reachable by links of at least ``threshold``.

    Searches outwards from one set at a time and compares it only with sets
    not reached yet, so a group of near copies costs about one comparison each.
    """
    percent = round(threshold * 100)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root = np.full(len(sets), -1)
    member = np.zeros(int(codes.max()) + 1 if len(codes) else 0, bool)
    left, flat = np.arange(len(sets)), codes
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        queue = [first]
        while queue:
            at = queue.pop()
            keep = root[left] < 0
            if not keep.all():
                flat = flat[np.repeat(keep, sizes[left])]
                left = left[keep]
            if not len(left):
                return root
            own = codes[bounds[at] : bounds[at + 1]]
            member[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            shared = np.add.reduceat(member[flat], starts, dtype=np.int64)
            member[own] = False
            near = left[100 * shared >= percent * (sizes[left] + sizes[at] - shared)]
            root[near] = first
            queue.extend(near.tolist())
    return root


def _verified(grouped, threshold: float) -> DataFrame:
    """Links ``(a, b)`` from each text of a group to the smallest document it is linked with there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "text"]).sort_by("doc_id").combine_chunks()
        ids = table.column("doc_id").to_numpy()
        sets = [s for batch in table.to_batches() for part in text_slices(batch, "text")
                for s in shingle_sets(part.column("text"))]
        root = linked_groups(sets, threshold)
        return pa.table({"a": ids, "b": ids[root]})

    return grouped.applyInArrow(run, "a long, b long")


def _verify(members: DataFrame, threshold: float) -> DataFrame:
    """Confirm candidate groups on full shingle sets; returns ``(doc_id, component)`` of linked documents.

    ``members`` has ``doc_id``, ``text``, ``n_shingles`` and ``candidate``,
    the smallest document of its candidate group. A group too large for one
    task is split into blocks that each also hold the group's first document,
    which joins the blocks. Documents that their block does not link to it
    are then compared with every block, so no link is lost.
    """
    sizes = members.groupBy("candidate").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.select("candidate", F.ceil(F.col("total") / GROUP_SHINGLES).cast("int").alias("blocks"))
    members = cut_lineage(members.join(sizes, "candidate").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "members")
    split = members.where("blocks > 1")
    leaders = split.where("doc_id = candidate").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    leaders = leaders.where("other != block").withColumn("block", F.col("other")).drop("other")
    links = cut_lineage(_verified(members.unionByName(leaders).groupBy("candidate", "block"), threshold), "verified")
    if not split.isEmpty():
        groups = split.select("candidate", F.col("doc_id").alias("a"), "blocks")
        apart = links.join(groups, "a").where("b != candidate").select("candidate", F.col("a").alias("doc_id")).distinct()
        apart = split.join(apart, ["candidate", "doc_id"], "left_semi")
        shares = apart.groupBy("candidate").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("shares"))
        apart = apart.join(shares, "candidate").withColumn(
            "share", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("shares")).cast("int"))
        rows = apart.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("shares").unionByName(
            split.join(shares, "candidate").withColumn("share", F.explode(F.expr("sequence(0, shares - 1)"))).drop("shares"))
        links = links.unionByName(_verified(rows.groupBy("candidate", "block", "share"), threshold))
        return connected_components(links).select(F.col("node").alias("doc_id"), "component")
    return links.where("a != b").select(F.col("a").alias("doc_id"), F.col("b").alias("component")).distinct()


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (size of the whole text's set),
    ``component_id`` (smallest document reachable over links, itself
    included) and ``kept`` (it is that document). Null, empty and blank texts
    have no shingles and link with nothing. Rows without an id link with
    nothing, have a null component and are kept. Rows that share an id count
    as one document.

    Texts with equal sets are reduced to one representative first, so a group
    of copies of any size costs one row per map task. Sketches then propose
    candidates, and full sets confirm them.
    """
    sketches = cut_lineage(sketch_documents(docs, threshold), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(usable.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "classes")
    keyed = classes.select("rep", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        keyed.join(shared, "band").select(F.col("rep").alias("a"), F.col("first").alias("b")))
    candidates = candidates.select(F.col("node").alias("rep"), F.col("component").alias("candidate"))
    chosen = classes.select("rep", "n_shingles").dropDuplicates(["rep"]).join(candidates, "rep")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
    members = texts.join(chosen, "rep").withColumnRenamed("rep", "doc_id")
    components = _verify(members, threshold).select(F.col("doc_id").alias("rep"), "component")
    named = classes.join(components, "rep", "left").where("copies > 1 OR component IS NOT NULL").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(component, F.col("doc_id"))).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables, "documents"), threshold=0.85)
