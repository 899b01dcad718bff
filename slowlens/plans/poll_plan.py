"""What other poll intervals and batch sizes would have lost on each cluster."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlens.operators import cursor_rule as CR
from slowlens.session import cut_lineage

EVERY = (1, 2, 5, 10)
BATCH_SIZES = (32, 64, 128, 256, 512)


def poll_plan(snapshots: DataFrame, every: Sequence[int] = EVERY, batch_sizes: Sequence[int] = BATCH_SIZES) -> DataFrame:
    """Entries that arrived, and those lost, had only every n-th poll run and returned at most ``batch_size`` entries.

    A poll's arrivals are the ids since the shard's previous kept poll, or all since 0 after a counter reset; those beyond the
    batch size are lost. Every cluster with a non-empty poll gets a row per combination.
    """
    polls = cut_lineage(CR.poll_stats(snapshots), "polls")

    def kept(n: int) -> DataFrame:
        chosen = CR.with_previous_poll(polls.where(F.col("poll_seq") % n == 0)).where(~F.col("is_first"))
        arrived = F.when(F.col("is_reset"), F.col("max_id") + 1).otherwise(F.col("max_id") - F.col("last_id"))
        none = polls.select("endpoint").distinct().withColumn("_n", F.lit(0).cast("long"))
        return chosen.select("endpoint", arrived.alias("_n")).unionByName(none).withColumn("every", F.lit(n))

    rows = reduce(DataFrame.unionByName, map(kept, every))
    sizes = F.explode(F.array(*[F.lit(size) for size in batch_sizes])).alias("batch_size")
    return rows.select("endpoint", "every", sizes, "_n").groupBy("endpoint", "every", "batch_size").agg(
        F.sum("_n").alias("arrivals"), F.sum(F.greatest(F.col("_n") - F.col("batch_size"), F.lit(0))).alias("lost"),
        F.max("_n").alias("largest"))


# DuckDB statement stating what the report returns with its default parameters.
POLL_PLAN_SQL = """
WITH p AS (SELECT endpoint, node, poll_seq, max(id) AS m FROM slowlog_snapshots WHERE error IS NULL AND id IS NOT NULL GROUP BY ALL),
k AS (
  SELECT endpoint, every, m, lag(m) OVER (PARTITION BY endpoint, node, every ORDER BY poll_seq) AS c
  FROM p, (SELECT unnest([1, 2, 5, 10])::INT AS every) WHERE poll_seq % every = 0),
a AS (
  SELECT endpoint, every, CASE WHEN m < c THEN m + 1 ELSE m - c END AS n FROM k WHERE c IS NOT NULL
  UNION ALL SELECT DISTINCT endpoint, every, 0 FROM p, (SELECT unnest([1, 2, 5, 10])::INT AS every))
SELECT endpoint, every, batch_size, CAST(sum(n) AS BIGINT) AS arrivals, CAST(sum(greatest(n - batch_size, 0)) AS BIGINT) AS lost,
       max(n) AS largest
FROM a, (SELECT unnest([32, 64, 128, 256, 512])::INT AS batch_size) GROUP BY ALL
"""
