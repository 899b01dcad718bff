"""Mixing overlapping sources to target weights by min-cost flow."""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from slowlens.llm.common import read_table
from slowlens.session import cut_lineage

WORD = "[^\\x20\\x09-\\x0D]+"
#: Most times a document is taken.
MOST_REPEATS = 3


def capped_targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight; no target passes ``most`` times its size, and the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else left * weights[i] / total
        if not above:
            break
        open_ -= above
        left -= sum(targets[i] for i in above)
    return targets


def route(patterns: list[tuple[int, list[int]]], quotas: list[int], most: int = MOST_REPEATS) -> list[int]:
    """Min-cost flow from membership patterns to source quotas; returns the words taken of each pattern.

    ``patterns`` holds (size, sources). Every further repetition of a pattern
    costs more than the one before, whichever pattern it is. Cheapest paths
    therefore use up one repetition of all patterns before the next one opens,
    and each level is a maximum flow whose augmenting paths may reroute
    earlier flow.
    """
    flow = [dict.fromkeys(sources, 0) for _, sources in patterns]
    holders: dict[int, list[int]] = {}
    for p, (_, sources) in enumerate(patterns):
        for s in sources:
            holders.setdefault(s, []).append(p)
    need = list(quotas)
    taken = [0] * len(patterns)
    for level in range(1, most + 1):
        free = [level * size - used for (size, _), used in zip(patterns, taken, strict=True)]
        for start in range(len(patterns)):
            while free[start] > 0:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    steps = ([("s", s) for s in flow[at]] if kind == "p"
                             else [("p", p) for p in holders[at] if flow[p][at] > 0])
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                            if step[0] == "s" and need[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[b[1]][a[1]] for a, b in zip(path[:-1], path[1:], strict=True) if a[0] == "s"]
                amount = min([free[start], need[end[1]], *back])
                for a, b in zip(path[:-1], path[1:], strict=True):
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                free[start] -= amount
                taken[start] += amount
                need[end[1]] -= amount
    return taken


def mix(docs: DataFrame, quotas: dict[str | None, int], seed: int = 0, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``taken``, the words a mix takes of each document, repetitions counted.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (the sources that
    hold the document, null being a source too); other columns pass through. ``quotas`` gives each
    source's words. Documents with equal memberships form a pattern; patterns
    are few, and only their sums reach the driver. A pattern takes as many
    whole rounds as its share holds, then documents in the order of a seeded
    hash; the one that crosses the share is taken in part. Empty documents are taken zero
    times, and equal rows are taken alike.
    """
    spark = docs.sparkSession
    pattern, place = F.to_json(F.array_sort(F.array_distinct("sources"))), F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = cut_lineage(docs.select(pattern.alias("pattern"), place.alias("place"), F.col("size").cast("long").alias("size"))
                        .groupBy("pattern", "place").agg(F.sum("size").alias("size")), "sizes")
    totals = [tuple(r) for r in sized.groupBy("pattern").agg(F.sum("size")).orderBy("pattern").collect()]
    names = list(quotas)
    held = [(size, [names.index(s) for s in json.loads(p) if s in quotas]) for p, size in totals]
    taken = route(held, [quotas[n] for n in names], most)
    shares = [(p, used // size if size else 0, used % size if size else 0)
              for (p, size), used in zip(totals, taken, strict=True)]
    fields = [StructField("pattern", StringType()), StructField("rounds", LongType()), StructField("rest", LongType())]
    share = spark.createDataFrame(shares, StructType(fields))
    edge = share.where("rest > 0").select("pattern", F.lit(None).cast("long").alias("prefix"), "rest")
    for shift in (52, 40, 0):
        # Sum by ever longer prefixes of the hash inside the prefix where the share ends.
        prefix = F.shiftright("place", shift)
        inside = sized.join(F.broadcast(edge), "pattern")
        if shift < 52:
            inside = inside.where(F.shiftright("place", 52 if shift == 40 else 40) == F.col("prefix"))
        sums = inside.groupBy("pattern", prefix.alias("next"), "rest").agg(F.sum("size").alias("here"))
        before = F.sum("here").over(Window.partitionBy("pattern").orderBy("next")) - F.col("here")
        edge = (sums.withColumn("before", before).where("before < rest AND rest <= before + here")
                .select("pattern", F.col("next").alias("prefix"), (F.col("rest") - F.col("before")).alias("rest"), "here"))
    edge = edge.select("pattern", F.col("prefix").alias("end"), F.col("rest").alias("part"), "here")
    share = share.drop("rest").join(edge, "pattern", "left").select(
        F.col("pattern").alias("_pattern"), F.struct("rounds", "end", "part", "here").alias("_share"))
    last = (F.when(place < F.col("_share.end"), F.col("size"))
            .when(place == F.col("_share.end"), F.floor(F.col("size") * F.col("_share.part") / F.col("_share.here"))).otherwise(0))
    return (docs.withColumn("_pattern", pattern).join(F.broadcast(share), "_pattern", "left")
            .withColumn("taken", F.coalesce((F.col("size") * F.col("_share.rounds") + last).cast("long"), F.lit(0).cast("long")))
            .drop("_pattern", "_share"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Mix documents of one source each to weights that repeat over the sources in code-point order.

    Reads ``doc_id``, ``text`` and ``source``. Adds ``size`` (words of the text, 0 if
    null), ``source_size``, ``target`` (words the mix wants of the source) and
    ``taken``. Together the targets are as large as the documents.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    targets = capped_targets([r.n for r in totals], [weights[i % len(weights)] for i in range(len(totals))])
    rows = [(r.source, r.n, t) for r, t in zip(totals, targets, strict=True)]
    known = docs.sparkSession.createDataFrame(rows, "_source string, source_size long, target double")
    mixed = mix(sized.withColumn("sources", F.array("source")), {s: round(t) for s, _, t in rows})
    return mixed.drop("sources").join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    sized = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return mix_documents(sized).select("doc_id", "size", "source_size", "target", "taken")
