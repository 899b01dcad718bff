"""Approximate nearest neighbours by inner product over a low-dimensional kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlens.llm.common import matrix, read_table, usable_vectors
from slowlens.session import cut_lineage

#: Dimensions of the projection (even, for the closed form of the chi-square test).
PROJECTED = 8
#: A search stops when an unseen neighbour would have shown itself nearer with this chance.
CONFIDENCE = 0.98
#: Vectors indexed in one task, most cells of the top tree, and vectors its splits are fitted on.
CELL_ROWS, MOST_CELLS, FIT_ROWS = 25_000, 1000, 20_000
#: Queries searched in one task.
QUERY_ROWS = 50_000
LEAF_ROWS = 512


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``chance``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


def split_space(points: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of kd-tree cells that hold about equally many of the points."""
    dimensions = points.shape[1]
    done, open_ = [], [(np.full(dimensions, -np.inf), np.full(dimensions, np.inf), points, cells)]
    while open_:
        low, high, inside, parts = open_.pop()
        spread = np.ptp(inside, axis=0) if len(inside) > 1 else np.zeros(dimensions)
        if parts == 1 or not spread.any():
            done.append((low, high))
            continue
        axis = int(spread.argmax())
        cut = float(np.quantile(inside[:, axis], (parts // 2) / parts))
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        side = inside[:, axis] < cut
        open_ += [(low, below, inside[side], parts // 2), (above, high, inside[~side], parts - parts // 2)]
    return np.array([x[0] for x in done]), np.array([x[1] for x in done])


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        total += np.maximum(np.maximum(low[None, :, axis] - x, x - high[None, :, axis]), 0) ** 2
    return total


class Space:
    """Turns largest inner product into nearest neighbour, and projects it.

    A vector gets one more coordinate that brings it to the largest norm; a
    query is stretched to that norm and gets a zero. Distances then fall as
    inner products rise. Normal (2-stable) weights project both.
    """

    def __init__(self, norm: float, dimensions: int):
        self.norm = norm
        self.weights = np.random.default_rng(2).normal(size=(dimensions + 1, PROJECTED))

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (x**2).sum(axis=1), 0))
        return x @ self.weights[:-1] + rest[:, None] * self.weights[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return self.stretched(q) @ self.weights[:-1]

    def stretched(self, q: np.ndarray) -> np.ndarray:
        return q * (self.norm / np.linalg.norm(q, axis=1))[:, None]

    def squared_distance(self, product: np.ndarray) -> np.ndarray:
        return np.maximum(2 * self.norm**2 - 2 * product, 0)


def search(space: Space, x: np.ndarray, q: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` rows of ``x`` for each query, as (products with the stretched query, row or -1).

    ``x`` is indexed by a kd-tree over its projection. Queries visit its
    leaves in order of projected distance, a growing number at a time, and
    stop when the next leaf fails the chi-square test against the ``k``-th
    best distance so far. ``least`` is a product each query has ``k`` times already.
    """
    points = space.vectors(x)
    low, high = split_space(points, max(1, math.ceil(len(x) / LEAF_ROWS)))
    leaf = np.concatenate([box_distances(points[i : i + 5000], low, high).argmin(axis=1) for i in range(0, len(x), 5000)])
    order = np.argsort(leaf, kind="stable")
    ends = np.searchsorted(leaf[order], np.arange(len(low) + 1))
    x, points = x[order], points[order]
    full = np.flatnonzero(np.diff(ends))
    low = np.array([points[ends[i] : ends[i + 1]].min(axis=0) for i in full])
    high = np.array([points[ends[i] : ends[i + 1]].max(axis=0) for i in full])
    far = box_distances(space.queries(q), low, high)
    nearest = np.argsort(far, axis=1)
    far = np.take_along_axis(far, nearest, axis=1)
    q = space.stretched(q)
    best, rows = np.repeat(least[:, None], k, axis=1), np.full((len(q), k), -1)
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)
    seen, step = 0, 1
    while seen < len(full):
        enough = limit * space.squared_distance(best.min(axis=1))
        asked = far[:, seen : seen + step] <= enough[:, None]
        if not asked.any():
            break
        for i in np.unique(nearest[:, seen : seen + step][asked]):
            who = np.flatnonzero((asked & (nearest[:, seen : seen + step] == i)).any(axis=1))
            a, b = ends[full[i]], ends[full[i] + 1]
            products = np.concatenate([best[who], q[who] @ x[a:b].T], axis=1)
            at = np.concatenate([rows[who], np.broadcast_to(order[a:b], (len(who), b - a))], axis=1)
            top = np.argpartition(-products, k - 1, axis=1)[:, :k]
            best[who], rows[who] = np.take_along_axis(products, top, axis=1), np.take_along_axis(at, top, axis=1)
        seen, step = seen + step, step * 2
    return best, rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product, in double precision.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller id; a vector is no neighbour of the query with its own id.
    Vectors that are null, zero, of unusual length or not finite take no part,
    nor do rows without an id. Of equal vectors only the ``k + 1`` smallest ids can
    be among the nearest, so no more are indexed.

    The projected space is cut into cells. Each query first searches its own
    cell and then, with the distance it has, every other cell that the
    chi-square test does not rule out.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    usable = usable_vectors(vectors.select(*columns).where("vec_id IS NOT NULL"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    data = cut_lineage(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                       .drop("copy"), "indexed")
    asked = usable_vectors(queries.select(*columns).where("vec_id IS NOT NULL"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    rows, norm, dimensions = data.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], schema)
    space = Space(norm, dimensions)
    cells = min(MOST_CELLS, math.ceil(rows / CELL_ROWS))
    parts = math.ceil(rows / cells / CELL_ROWS)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, FIT_ROWS / rows)) + 1
    fit = matrix(data.where(share).select("embedding").toArrow().column(0)) if cells > 1 else np.zeros((1, dimensions))
    low, high = split_space(space.vectors(fit), cells)
    wide = 2 * k + 3

    def located(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column("embedding"))
                    at = box_distances(space.queries(x) if query else space.vectors(x), low, high).argmin(axis=1)
                    yield batch.append_column("cell", pa.array(at.astype(np.int32)))
        return run

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = chi_square_quantile(CONFIDENCE, PROJECTED)
        for batch in batches:
            if not batch.num_rows:
                continue
            far = box_distances(space.queries(matrix(batch.column("embedding"))), low, high)
            least = batch.column("least").to_numpy()
            query, cell = np.nonzero(far <= limit * space.squared_distance(least)[:, None])
            query, cell, part = np.repeat(query, parts), np.repeat(cell, parts), np.tile(np.arange(parts), len(cell))
            new = (cell != batch.column("cell").to_numpy()[query]) | (part != batch.column("part").to_numpy()[query])
            taken = batch.select(["vec_id", "embedding", "least"]).take(pa.array(query[new]))
            yield taken.append_column("cell", pa.array(cell[new].astype(np.int32))).append_column(
                "part", pa.array(part[new].astype(np.int32)))

    def found(table: pa.Table) -> pa.Table:
        is_query = table.column("least").is_valid()
        inside, outside = table.filter(is_query), table.filter(is_query.to_pandas().eq(False).to_numpy())
        ids, q = outside.column("vec_id").to_numpy(), matrix(inside.column("embedding"))
        least = inside.column("least").to_numpy()
        if not len(ids) or not len(q):
            hits, least = [[] for _ in range(len(q))], np.maximum(least, -norm**2)
        else:
            x = matrix(outside.column("embedding"))
            best, at = search(space, x, q, least, wide)
            least = np.partition(best, wide - k - 1, axis=1)[:, wide - k - 1] - 1e-9 * norm**2
            hits = [[{"vec_id": int(ids[j]), "score": float((x[j] * q[i]).sum())} for j in at[i] if j >= 0]
                    for i in range(len(q))]
        return inside.select(["vec_id", "embedding", "cell", "part"]).append_column("least", pa.array(least)).append_column(
            "hits", pa.array(hits, pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))))

    hits_schema = ("vec_id long, embedding array<double>, cell int, part int, least double, "
                   "hits array<struct<vec_id: long, score: double>>")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    indexed = data.mapInArrow(located(False), "vec_id long, embedding array<double>, cell int").select("*", part)
    home = asked.mapInArrow(located(True), "vec_id long, embedding array<double>, cell int").select("*", part)

    def searched(visiting: DataFrame, shares: int) -> DataFrame:
        visiting = visiting.withColumn("share", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shares)).cast("int"))
        held = indexed.withColumn("least", F.lit(None).cast("double")).withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        return held.unionByName(visiting).groupBy("cell", "part", "share").applyInArrow(found, hits_schema)

    shares = math.ceil(asked.count() / QUERY_ROWS) or 1
    first = cut_lineage(searched(home.withColumn("least", F.lit(-(norm**2) * 1.001)), shares), "first-hits")
    second = first.mapInArrow(visits, "vec_id long, embedding array<double>, least double, cell int, part int")
    hits = first if cells * parts == 1 else first.unionByName(searched(second, shares))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.select(F.col("vec_id").alias("query_id"), F.inline("hits"))
        .where("query_id != vec_id")
        .select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
