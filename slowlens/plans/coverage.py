"""Audit of a whole capture: which entry ids of each shard every store holds, and which none of them ever got.

A server numbers its slow-log entries without gaps and starts again at 0 after a
restart. Within one life of that counter, an id that no store holds is therefore a lost entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowlens.session import cut_lineage
from slowlens.sources.log_table import UPSERT_KEY
from slowlens.sources.tables import conform_log

SHARD = ["RedisHost", "Node"]
LIFE = [*SHARD, "life"]
STORES = ["in_table", "in_archive", "in_landing"]
#: Successive ids that are joined to ranges in one step before ranges are joined across blocks.
IDS_PER_BLOCK = 1 << 16


def captured_entries(table: DataFrame, archived: DataFrame, landed: DataFrame) -> DataFrame:
    """Shard, export time and id of every entry, with the stores that hold it. All inputs are log rows; ``landed`` needs no times or values.

    An entry that table and archive share, or that either holds repeatedly, counts once, with its first export time.
    """
    def held_by(rows: DataFrame, store: str) -> DataFrame:
        return conform_log(rows).select(*UPSERT_KEY, "ExportedAt", *[F.lit(s == store).alias(s) for s in STORES])

    exported = held_by(table, "in_table").unionByName(held_by(archived, "in_archive")).groupBy(*UPSERT_KEY).agg(
        F.min("ExportedAt").alias("ExportedAt"), *[F.max(s).alias(s) for s in STORES])
    entries = exported.unionByName(held_by(landed, "in_landing"))
    return entries.select(*SHARD, "ExportedAt", F.col("SlowlogId").alias("id"), *STORES)


def counter_lives(entries: DataFrame) -> DataFrame:
    """Each export batch of a shard (``ExportedAt``) with the ``life`` of the id counter it belongs to, from 0.

    A new life starts where a batch's highest id is below that of the batch before. Lives are counted within days and
    then carried over the days, so no task sorts a shard's whole history.
    """
    # Batches are joined with their own days. Filtered as a join would do it, both sides read the same shuffled batches.
    dated = entries.where(F.col("RedisHost").isNotNull() & F.col("Node").isNotNull() & F.to_date("ExportedAt").isNotNull())
    batches = dated.groupBy(*SHARD, "ExportedAt").agg(F.max("id").alias("_top")).withColumn("_day", F.to_date("ExportedAt"))
    in_day = Window.partitionBy(*SHARD, "_day").orderBy("ExportedAt")
    fell = F.coalesce(F.col("_top") < F.lag("_top").over(in_day), F.lit(False)).cast("int")
    batches = batches.withColumn("_fell", fell).withColumn("_falls", F.sum("_fell").over(in_day))

    days = batches.groupBy(*SHARD, "_day").agg(
        F.min_by("_top", "ExportedAt").alias("_first"), F.max_by("_top", "ExportedAt").alias("_last"), F.sum("_fell").alias("_in_day"))
    by_day = Window.partitionBy(*SHARD).orderBy("_day")
    fell_overnight = F.coalesce(F.col("_first") < F.lag("_last").over(by_day), F.lit(False)).cast("int")
    days = days.withColumn("_overnight", fell_overnight)
    carried = F.sum(F.col("_overnight") + F.col("_in_day")).over(by_day) - F.col("_in_day")
    days = days.select(*SHARD, "_day", carried.alias("_carried"))
    return batches.join(days, [*SHARD, "_day"]).select(*SHARD, "ExportedAt", (F.col("_carried") + F.col("_falls")).cast("int").alias("life"))


def id_ranges(ids: DataFrame, per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """The longest ranges of successive ids that the same stores hold, and between them those that none holds.

    ``ids`` has a row for each time that stores hold an id of a life. Ranges are built within blocks of ids first; only
    these ranges, not the ids, are then ordered by life.
    """
    in_block, of_one_id = Window.partitionBy(*LIFE, "_block").orderBy("id"), Window.partitionBy(*LIFE, "_block", "id")
    runs = ids.withColumn("_block", F.floor(F.col("id") / F.lit(per_block)))
    # The step to each id is taken first, which shuffles ids by block. What holds an id is then found without a shuffle, in
    # a frame that may spill however often the id occurs.
    runs = runs.withColumn("_step", F.col("id") - F.lag("id").over(in_block)).withColumns({s: F.max(s).over(of_one_id) for s in STORES})
    follows = (F.col("_step") <= 1) & F.struct(*STORES).eqNullSafe(F.lag(F.struct(*STORES)).over(in_block))
    # Rows of one id share a frame, so all of them see the run that one of them begins.
    runs = runs.withColumn("_begins", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_begins").over(in_block))
    runs = runs.groupBy(*LIFE, "_block", *STORES, "_run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))

    in_life = Window.partitionBy(*LIFE).orderBy("first_id")
    # The first life was under way when the capture began; all later ones begin with id 0.
    start = F.when(F.col("life") > 0, F.lit(-1)).otherwise(F.col("first_id") - 1)
    runs = runs.withColumn("_before", F.coalesce(F.lag("last_id").over(in_life), start))
    goes_on = (F.col("_before") == F.col("first_id") - 1) & F.struct(*STORES).eqNullSafe(F.lag(F.struct(*STORES)).over(in_life))
    runs = runs.withColumn("_goes_on", goes_on).withColumn("_range", F.sum(F.when(F.col("_goes_on"), 0).otherwise(1)).over(in_life))
    ranges = runs.groupBy(*LIFE, "_range", *STORES).agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.min("_before").alias("_before"))

    held = F.struct("first_id", "last_id", *STORES)
    lost = F.struct((F.col("_before") + 1).alias("first_id"), (F.col("first_id") - 1).alias("last_id"), *[F.lit(False).alias(s) for s in STORES])
    both = F.when(F.col("_before") < F.col("first_id") - 1, F.array(lost, held)).otherwise(F.array(held))
    return ranges.select(*LIFE, F.inline(both))


def id_coverage(table: DataFrame, archived: DataFrame, landed: DataFrame, per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Per shard and life of its id counter, the id ranges that log table, archive and landing hold, and those lost."""
    entries = cut_lineage(captured_entries(table, archived, landed), "captured-entries")
    ids = entries.join(counter_lives(entries), [*SHARD, "ExportedAt"]).select(*LIFE, "id", *STORES)
    return id_ranges(ids, per_block)
