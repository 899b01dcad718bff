"""As-of join: each row with the newest row of another table that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.functions.columns import MICROS_PER_SECOND

BLOCK_S = 3600


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], at: str, known_at: str, block_s: int = BLOCK_S) -> DataFrame:
    """Add a struct ``found``: the row of ``right`` with equal ``keys`` and the latest ``known_at`` up to ``at``, or null.

    Both tables are merged in time order instead of being paired. That happens within blocks of time, and the
    newest row of each block is carried on to later ones, so one key's long history is spread over its blocks. Keys and
    times must not be null.
    """
    columns = F.struct(*[F.col(c) for c in right.columns])
    rows = left.select(*keys, F.unix_micros(at).alias("_t"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"))
    marks = right.select(*keys, F.unix_micros(known_at).alias("_t"), F.lit(0).alias("_kind"), columns.alias("_mark"))
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn(
        "_block", F.floor(F.col("_t") / F.lit(block_s * MICROS_PER_SECOND)).cast("long"))
    block = [*keys, "_block"]
    before = Window.partitionBy(*block).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    newest = both.groupBy(*block).agg(F.max_by("_mark", F.when(F.col("_kind") == 0, F.col("_t"))).alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(*block, F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    found = both.withColumn("_here", F.last("_mark", ignorenulls=True).over(before)).where(F.col("_kind") == 1)
    return found.join(carried, block).select("_row.*", F.coalesce("_here", "_carried").alias("found"))
