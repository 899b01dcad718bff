"""Whether each cluster's slow log is being captured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlens.operators.cursor_rule import POLL, with_previous_poll


def fleet_health(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """One line per endpoint that was polled or is configured.

    Says whether the registry has it, how many of its shards answered, its new and lost
    entries, counter resets and failed polls, and the last successful poll. A
    configured cluster that never answered is a line of zeros. Rows are reduced
    to one per poll before anything else, so a busy shard is never gathered.
    """
    failed = F.col("error").isNotNull()
    per_poll = snapshots.groupBy(*POLL).agg(
        F.max(failed.cast("int")).alias("_failed"),
        F.max(F.when(~failed, F.col("polled_at"))).alias("_answered_at"),
        F.max(F.when(~failed, F.col("id"))).alias("max_id"),
        F.min(F.when(~failed, F.col("id"))).alias("min_id"),
        # A poll holds one reply of the server, so its ids are few; copies collapse here.
        F.collect_set(F.when(~failed, F.col("id"))).alias("_ids"),
    )
    answers = (
        per_poll.groupBy("endpoint", "node")
        .agg(F.sum("_failed").alias("_failed"), F.max("_answered_at").alias("_answered_at"))
        .groupBy("endpoint")
        .agg(F.count("_answered_at").alias("shards"), F.sum("_failed").alias("failed_polls"), F.max("_answered_at").alias("last_success_at"))
    )
    polls = with_previous_poll(per_poll.where("max_id IS NOT NULL"))
    fresh = F.when(F.col("is_reset"), F.size("_ids")).otherwise(F.size(F.filter("_ids", lambda i: i > F.col("last_id"))))
    gap = F.when(~F.col("is_first") & ~F.col("is_reset"), F.greatest(F.col("min_id") - F.col("last_id") - 1, F.lit(0)))
    taken = polls.groupBy("endpoint").agg(
        F.sum(fresh).alias("new_entries"), F.sum(gap).alias("lost_entries"), F.sum(F.col("is_reset").cast("int")).alias("resets")
    )
    known = registry.where("redis_host != '' AND port IS NOT NULL AND endpoint IS NOT NULL").select("endpoint").distinct()
    out = answers.join(taken, "endpoint", "left").join(known.withColumn("_known", F.lit(True)), "endpoint", "full")

    def count(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return out.select(
        "endpoint",
        F.coalesce("_known", F.lit(False)).alias("registered"),
        *[count(c) for c in ("shards", "new_entries", "lost_entries", "resets", "failed_polls")],
        "last_success_at",
    )
